"""Incremental and streaming versions of the minute, score and run-cleaning jobs."""
