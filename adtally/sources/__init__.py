"""Data sources and sinks: tables, topics, the SQL catalog and external databases."""
