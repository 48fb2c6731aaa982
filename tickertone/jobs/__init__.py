"""Batch jobs that read and write files."""
