"""Batch jobs that read from the bucket or the store, apply operators and write the results."""
