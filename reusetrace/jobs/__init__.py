"""Batch jobs that read from storage and write to storage."""
