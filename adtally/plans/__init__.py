"""Ready-made queries: each takes a session and a folder of tables, and returns a DataFrame.

They bind the library's jobs and reports to the tables of a :class:`~adtally.sources.dataset.Dataset`.
Those that store data work on a copy in a scratch folder and return what they read back, so the
input is never changed. Where SQL can state a query's result, ``sql/`` holds that statement.
"""
