import csv
import math
import re
from pathlib import Path

import pytest

from pricetide.operators import reports, series
from pricetide.plans import exports, reporting
from pricetide.schemas import PRICES, RESULTS, to_ddl
from pricetide.sources.csv_export import read_csv
from tests.support.odd_data import NAMES
from tests.support.rows import assert_same_rows, collect_tuples
from tests.support.tables import (
    BASE_DATE,
    day,
    prices,
    make_result_row,
    results,
    make_price_row,
)


def read_exported_files(export_dir: str) -> list[list[list[str]]]:
    """Return the rows of each CSV file in filename order, preserving any byte-order mark."""
    contents = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            contents.append(list(csv.reader(file)))
    return contents


def test_result_filters_are_optional(spark):
    results_df = results(
        spark,
        make_result_row(0, 1.0),
        make_result_row(1, 2.0, 5),
        make_result_row(2, 3.0, 5, kind="paasche"),
    )

    def get_values(**filters) -> list[float]:
        return sorted(
            row.index_value
            for row in reports.select_results(results_df, **filters).collect()
        )

    assert get_values() == get_values(index_types=[]) == [1, 2, 3]
    assert get_values(category_id=0) == get_values(index_level="total") == [1]
    assert get_values(start_date=day(1), end_date=day(1)) == [2]
    assert get_values(index_types=["paasche"]) == [3]


def test_empty_result_preserves_columns(store):
    store.create_tables()
    fetched_df = reporting.fetch_results(store, category_id=5)
    assert fetched_df.isEmpty() and fetched_df.columns == ["position", *RESULTS.columns]
    assert_same_rows(reporting.result_summary(store), [("all", 0, 0, None, None)])


def test_category_zero_is_distinct_from_total(spark):
    results_df = results(
        spark,
        make_result_row(1, 2.0),
        make_result_row(0, 1.0, kind="paasche"),
        make_result_row(1, 9.0, 0),
    )
    assert collect_tuples(
        reports.build_trend_data(results_df, index_types=["fisher", "paasche"])
    ) == [
        (day(0), BASE_DATE, None, 1.0),
        (day(1), BASE_DATE, 2.0, None),
    ]
    assert collect_tuples(reports.get_index_series(results_df, category_id=0)) == [
        ("category", day(1), 9.0)
    ]


def test_head_and_tail_overlap_on_a_short_series(spark):
    series_df = reports.get_index_series(
        results(
            spark,
            *(make_result_row(day_offset, day_offset + 1.0) for day_offset in range(3)),
        )
    )
    head_tail_df = reports.get_head_and_tail(series_df, points=2).drop("date")
    assert_same_rows(
        head_tail_df,
        [("head", 1, 1.0), ("head", 2, 2.0), ("tail", 1, 2.0), ("tail", 2, 3.0)],
    )


@pytest.mark.parametrize(
    ("top", "ranks"),
    [
        (2, {3: 1, 1: 2}),
        (0, {3: 1, 1: 2, 2: 3, 4: None}),
        (None, {3: 1, 1: 2, 2: 3, 4: None}),
    ],
)
def test_ranks_categories_on_latest_date_and_breaks_ties_by_lowest_id(
    spark, top, ranks
):
    latest_rows = [
        make_result_row(1, 1.5, 1),
        make_result_row(1, 1.5 + 1e-12, 2),
        make_result_row(1, 2.0, 3),
    ]
    results_df = results(
        spark,
        *latest_rows,
        make_result_row(1, 2.0, 3, "second name"),
        make_result_row(0, 9.0, 4),
    )
    ranked_df = reports.get_top_category_series(results_df, top=top)
    assert {row.category_id: row.top_rank for row in ranked_df.collect()} == ranks


def test_weekday_adjustment_removes_weekly_seasonality(spark):
    results_df = results(
        spark,
        *(
            make_result_row(day_offset, 0.5 if day_offset % 7 == 2 else 1.0)
            for day_offset in range(21)
        ),
    )
    adjusted_df = series.weekday_adjusted(results_df).select("adjusted_value")
    assert_same_rows(adjusted_df, [(0.5 ** (1 / 7),)] * 21)


def test_sql_parameters_are_bound_not_interpolated(spark, store):
    # Simulate a SQL injection attempt.
    name = "x' OR '1' = '1"
    store.results.append(
        results(
            spark, make_result_row(0, 1.0, 1, name), make_result_row(0, 1.0, 2, "tea")
        )
    )
    sql = "SELECT category_id FROM index_result WHERE category_name = :name"
    assert collect_tuples(reporting.run_sql(store, sql, {"name": name})) == [(1,)]


def test_result_export_is_spreadsheet_compatible(spark, store, tmp_path):
    rows = [
        make_result_row(day_offset, 1 / 3, n, name)
        for day_offset in range(3)
        for n, name in enumerate(NAMES)
    ]
    store.results.append(results(spark, *reversed(rows)))
    path = exports.export_results(store, str(tmp_path), start_date=day(1))

    assert re.fullmatch(r"index_result_\d{8}_\d{6}", Path(path).name)
    files = read_exported_files(path)
    assert {",".join(lines[0]) for lines in files} == {
        "\ufeff" + ",".join(RESULTS.columns)
    }
    expected = [list(map(str, row)) for row in rows if row[0] >= day(1)]
    assert [line for lines in files for line in lines[1:]] == expected


def test_export_rejects_empty_results_and_unknown_format(spark, store, tmp_path):
    store.results.append(results(spark, make_result_row(0, 1.0)))
    with pytest.raises(ValueError, match="no index rows"):
        exports.export_results(store, str(tmp_path), start_date=day(1))
    with pytest.raises(ValueError, match="format"):
        exports.export_results(store, str(tmp_path), file_format="pdf")


def test_table_export_round_trips_without_loss(spark, store, tmp_path):
    rows = [
        make_price_row(1, price, name=name)
        for name in NAMES
        for price in (1 / 3, -math.inf, None)
    ]
    store.prices.append(prices(spark, *rows))
    path = str(tmp_path / "export")
    exports.export_table(store, PRICES.name, path)
    assert all(lines[0] == list(PRICES.columns) for lines in read_exported_files(path))
    assert_same_rows(
        read_csv(spark, path, to_ddl(PRICES.columns)), [row[:-1] for row in rows]
    )


def test_matrix_export_has_unique_column_per_category(spark, store, tmp_path):
    names = ["tea", "tea", "Tea", "", "a.b `c`", "date"]
    rows = [make_result_row(n % 2, n + 1.0, n, name) for n, name in enumerate(names)]
    store.results.append(results(spark, *rows))
    exports.export_category_matrix(store, str(tmp_path / "matrix"))
    assert read_exported_files(str(tmp_path / "matrix")) == [
        [
            ["\ufeffdate#", "tea#0", "tea#1", "Tea", "#3", "a.b `c`", "date"],
            [str(day(0)), "1.0", "", "3.0", "", "5.0", ""],
            [str(day(1)), "", "2.0", "", "4.0", "", "6.0"],
        ]
    ]


def test_matrix_export_has_no_column_limit(spark, store, tmp_path):
    rows = [make_result_row(0, n + 0.5, n, f'"tea",\n{n}') for n in range(10_001)]
    store.results.append(results(spark, *rows))
    labels = exports.export_category_matrix(store, str(tmp_path / "matrix"))
    ((header, values),) = read_exported_files(str(tmp_path / "matrix"))
    assert list(zip(header, values))[1:] == [(row[3], str(row[5])) for row in rows]
    unpivoted_df = exports.read_category_matrix(spark, str(tmp_path / "matrix"), labels)
    assert_same_rows(
        unpivoted_df, [(BASE_DATE, row[2], row[3], row[5]) for row in rows]
    )


def test_fetch_and_export_log_row_counts_and_stored_date_range(
    spark, store, tmp_path, reported
):
    store.results.append(
        results(
            spark,
            make_result_row(0, 1.0),
            make_result_row(4, 1.0),
            make_result_row(4, 1.0, kind="paasche"),
        )
    )
    reporting.fetch_results(store)
    exports.export_results(store, str(tmp_path), start_date=day(1))
    assert reported("Fetched rows per index type") == [{"fisher": 2, "paasche": 1}]
    assert [log_args[:2] for log_args in reported("The stored indices run")] == [
        (day(0), day(4))
    ]
