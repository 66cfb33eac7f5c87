"""Structured Streaming jobs that incrementally update tables as data arrives.

Each ``start_*`` function takes a streaming DataFrame, a target table and a checkpoint location,
and returns the running query. Out-of-order and late rows are accepted. A job restarted with the
same paths resumes from its checkpoint.
"""
