"""Data sources and sinks: the bucket, the store, datasets and CSV exports."""
