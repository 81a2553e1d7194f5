"""Structured Streaming jobs that incrementally update tables from files, raw rows and API calls.

The jobs do not use watermarks, because corrections can arrive arbitrarily late. Each job resumes from a
checkpoint in the warehouse and writes idempotently, so micro-batches are safe to retry.
"""
