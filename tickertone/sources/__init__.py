"""Readers, writers and working directories for jobs."""
