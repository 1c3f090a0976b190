"""Daily retail price indices on Apache Spark."""
