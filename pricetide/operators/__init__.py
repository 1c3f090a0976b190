"""DataFrame transformations for cleaning, price indices, reports and data quality checks."""
