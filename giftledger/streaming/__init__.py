"""Structured Streaming jobs that update tables incrementally as files arrive.

Filings can arrive years late, so these jobs do not use watermarks, which would drop valid gifts.
Each function starts and returns a query. By default, the query processes all available data and
stops; given an ``interval`` such as "10 minutes", it keeps running.

Each query uses a snapshot of the dimensions taken at startup. If a dimension is replaced while the
query is running, the query fails and resumes from its checkpoint on restart.
"""
