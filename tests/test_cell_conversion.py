import datetime as dt

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from pricetide.functions.dates import date_in_key, to_date
from pricetide.functions.numbers import to_double, to_integer
from pricetide.functions.text import is_missing, to_text
from pricetide.session import settings
from tests.support import odd_data, plain
from tests.support.rows import collect_tuples
from tests.support.tables import create_dataframe


def convert_cells(spark, conversion, cells) -> list:
    df = create_dataframe(
        spark, {"cell": "string"}, [(cell,) for cell in cells]
    ).coalesce(1)
    return [value for (value,) in collect_tuples(df.select(conversion(F.col("cell"))))]


def assert_converts(spark, conversion, expected: dict) -> None:
    assert dict(zip(expected, convert_cells(spark, conversion, expected))) == expected


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_text_strips_unicode_whitespace(spark):
    expected = {
        "\t a  b\u3000\u00a0\n": "a  b",
        "\u200ba": "\u200ba",
        " null ": "",
        None: "",
    }
    assert_converts(spark, to_text, expected)


def test_null_markers_are_case_sensitive(spark):
    missing = dict.fromkeys([None, "", " ", "NULL", "None", " nan", "NA", "#N/A"], True)
    assert_converts(
        spark, is_missing, missing | dict.fromkeys(["Null", "na", "N/A", "0"], False)
    )


def test_parses_integers(spark, either_ansi_mode):
    expected = {
        **dict.fromkeys(odd_data.TWELVE_VARIANTS, 12),
        **dict.fromkeys(odd_data.INVALID_NUMBERS),
        **dict(zip(odd_data.BIGINT_BOUNDARIES, [2**63 - 1, -(2**63), None, None])),
        **{
            "-3.9": -3,
            "0.4": 0,
            "1e3": 1000,
            "1e19": None,
            "9007199254740993": 2**53 + 1,
        },
    }
    assert_converts(spark, to_integer, expected)


def test_parses_doubles(spark, either_ansi_mode):
    expected = {
        **dict.fromkeys(odd_data.TWELVE_VARIANTS, 12.0),
        **dict.fromkeys(odd_data.INVALID_NUMBERS),
        **{".5": 0.5, "5.": 5.0, " -3.14 ": -3.14, "1e308": 1e308},
    }
    assert_converts(spark, to_double, expected)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_parses_dates_without_timezone_conversion(spark, either_ansi_mode, zone):
    expected = {
        **dict.fromkeys(odd_data.SEPTEMBER_3_VARIANTS, dt.date(2025, 9, 3)),
        **dict.fromkeys(odd_data.INVALID_DATES),
        "05/06/2025": dt.date(2025, 5, 6),
        "13/6/2025": dt.date(2025, 6, 13),
        "0001-1-1": dt.date.min,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_converts(spark, to_date, expected)


def test_date_in_key_parses_only_first_eight_digit_match(spark):
    expected = {
        "daily_price/daily_prices_20250517.csv": dt.date(2025, 5, 17),
        "v2/202505179.csv": dt.date(2025, 5, 17),
        "20251340_20250517.csv": None,
        "manual.csv": None,
    }
    assert_converts(spark, date_in_key, expected)


@pytest.mark.parametrize("conversion", [to_integer, to_double, to_date])
def test_very_long_cell_does_not_fail_job(spark, conversion):
    cells = ["1_" * 100_000 + "x", " " * 200_000 + "x", "9" * 200_000]
    assert convert_cells(spark, conversion, cells) == [None] * 3


_NUMBER_LIKE_STRINGS = strategies.text("0123456789１._eE+- d", max_size=7)
_DATE_LIKE_STRINGS = strategies.from_regex(
    r"(20[0-9]{2}|[0-3]?[0-9])([-/.]?)[0-3]?[0-9]\2(20[0-9]{2}|[0-3]?[0-9])([ T]2[0-4]:0?5:59)?",
    fullmatch=True,
)


@pytest.mark.parametrize(
    ("conversion", "plain_version", "cells"),
    [
        (to_integer, plain.integer, _NUMBER_LIKE_STRINGS),
        (to_double, plain.double, _NUMBER_LIKE_STRINGS),
        (to_date, plain.day, _DATE_LIKE_STRINGS),
        (to_text, plain.text, strategies.text()),
    ],
    ids=["integer", "double", "date", "text"],
)
@hypothesis.settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=hypothesis.HealthCheck,
)
@hypothesis.given(data=strategies.data())
def test_conversions_match_python_reference(
    spark, conversion, plain_version, cells, data
):
    samples = data.draw(strategies.lists(cells, min_size=60))
    assert_converts(spark, conversion, {cell: plain_version(cell) for cell in samples})
