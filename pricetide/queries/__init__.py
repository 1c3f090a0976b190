"""Predefined queries over a dataset directory.

Each query takes ``(spark, data_dir)``, runs one job end to end and returns its result. The dataset
is read-only: jobs that write use a new store in the shared work directory. Where a result can be
expressed in plain SQL, a ``*_SQL`` constant next to the query provides a DuckDB reference
implementation, which the tests compare the query against.
"""
