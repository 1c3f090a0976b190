"""Fault injection for simulating a job crash during a specific table write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from pricetide.schemas import TableSpec
from pricetide.sources.table import Table


@contextmanager
def stopping_at(
    spec: TableSpec, method: str, written_part: Callable[[DataFrame], DataFrame]
) -> Iterator[None]:
    """Fail the first matching call after a partial write, and assert that the block raises."""
    original_write = getattr(Table, method)

    def write_and_fail(table: Table, df: DataFrame, **options):
        if table.spec != spec:
            return original_write(table, df, **options)
        original_write(table, written_part(df), **options)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, method, write_and_fail)
        yield
