"""Batch jobs that read and modify stored data. Each is safe to rerun after a failure."""
