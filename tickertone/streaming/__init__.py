"""Structured Streaming jobs that incrementally update stored tables.

Rows that arrive months late must still be processed, so no watermark could safely evict Spark's own state. These jobs
keep their state in their Parquet tables instead, and each batch looks up only the keys and dates it affects.
"""
