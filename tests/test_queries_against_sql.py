"""Check that each query with a SQL equivalent returns the same rows as that SQL."""

import inspect

import pytest

from pricetide.operators import joins
from pricetide.queries import (
    analysis,
    cleaning,
    indices,
    loading,
    methods,
    quality,
    reports,
    streams,
)
from tests.support.rows import assert_matches_sql

QUERY_SQL_PAIRS = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        analysis,
        cleaning,
        indices,
        loading,
        methods,
        quality,
        reports,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS)
def test_query_matches_its_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.screened_indices, quality.SCREENED_INDICES_SQL),
        (analysis.core_index, analysis.CORE_INDEX_SQL),
        (indices.daily_update, indices.DAILY_UPDATE_SQL),
    ],
    ids=["screened_indices", "core_index", "daily_update"],
)
def test_large_data_join_strategies_match_sql(spark, odd_dir, monkeypatch, query, sql):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 5 * joins.NUMERIC_ROW_BYTES)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
