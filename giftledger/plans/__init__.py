"""Idempotent batch jobs that read tables, apply operators and write the results."""
