"""Files and cells read one at a time with Python's standard library, to hold the jobs to."""

import csv
import datetime as dt
import io
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress

import pyarrow.parquet as pq

from pricetide.functions.text import NULL_MARKERS, WHITESPACE
from pricetide.schemas import RAW_CATEGORY_FIELDS, RAW_PRICE_FIELDS, RAW_PRODUCT_FIELDS

_TIME_PATTERN = r"( (?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?))?"
_ISO_TIME_PATTERN = (
    r"T(?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)
_Y = r"(?P<year>\d{4})"
_M = r"(?P<month>\d\d?)"
_D = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = "(?P<month>[A-Za-z]{3})"
_DATE_PATTERNS = (
    f"{_Y}-{_M}-{_D}{_TIME_PATTERN}",
    f"{_Y}/{_M}/{_D}{_TIME_PATTERN}",
    rf"(?=\d{{8}}){_Y}{_M}{_D}",
    rf"{_Y}\.{_M}\.{_D}",
    f"(?=.{{10}}T){_Y}-{_M}-{_D}{_ISO_TIME_PATTERN}",
    f"{_M}/{_D}/{_Y}",
    f"{_D}/{_M}/{_Y}",
    f"{_MONTH_NAME_PATTERN} {_D}, {_Y}",
    f"{_D} {_MONTH_NAME_PATTERN} {_Y}",
)


def text(cell: str | None) -> str:
    stripped = (cell or "").strip(WHITESPACE)
    return "" if stripped in NULL_MARKERS else stripped


def double(cell: str | None) -> float | None:
    with suppress(ValueError):
        if re.fullmatch("[0-9０-９_.eE+-]+", text(cell)) and math.isfinite(
            float(text(cell))
        ):
            return float(text(cell))
    return None


def integer(cell: str | None, bits: int = 64) -> int | None:
    if double(cell) is None:
        return None
    value = math.trunc(double(cell)) if re.search("[.eE]", cell) else int(text(cell))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def day(cell: str | None) -> dt.date | None:
    def number(field: str) -> int:
        return (
            int(field) if field.isdigit() else dt.datetime.strptime(field, "%b").month
        )

    for match in filter(
        None, (re.fullmatch(form, text(cell), re.ASCII) for form in _DATE_PATTERNS)
    ):
        with suppress(ValueError):
            return dt.datetime(
                **{k: number(v) for k, v in match.groupdict().items() if v}
            ).date()
    return None


def parse_key_date(key: str) -> dt.date | None:
    return day("".join(re.findall("[0-9]{8}", key)[:1]))


def detect_charset(content: bytes) -> str:
    for name in (
        "utf-8-sig" if content.startswith(b"\xef\xbb\xbf") else "utf-8",
        "gb18030",
    ):
        with suppress(UnicodeDecodeError):
            content.decode(name)
            return name
    return "none"


def records(content: bytes) -> list[list[str]]:
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(content.decode(detect_charset(content)), newline="")
            ),
        )
    )


def cells(content: bytes, columns: Sequence[str]) -> list[tuple[str, ...]]:
    header, *body = records(content) or [[]]
    padded = (record + [""] * len(header) for record in body)
    return [
        tuple(r[header.index(c)] if c in header else "" for c in columns)
        for r in padded
    ]


def role(key: str) -> str:
    patterns = {
        "categories": r"categories\.csv",
        "products": r"products(_[^/]*)?\.csv",
        "prices": r"daily_price/.*\.csv",
    }
    return next(
        (name for name, keys in patterns.items() if re.fullmatch(keys, key)), "ignored"
    )


def files(data_dir: str, of_role: str | None = None) -> dict[str, bytes]:
    """The content of a dataset's archived objects by key."""
    objects = pq.read_table(f"{data_dir}/store_objects.parquet").to_pydict()
    contents = zip(objects["object_key"], objects["content"])
    return {key: content for key, content in contents if of_role in (None, role(key))}


def categories(contents: Mapping[str, bytes]) -> list[tuple]:
    rows = []
    for content in contents.values():
        for key, name, depth, weight, price, parent in cells(
            content, RAW_CATEGORY_FIELDS
        ):
            numbers = (
                integer(depth, 16) or 0,
                double(weight) or 0.0,
                double(price),
                integer(parent),
            )
            rows.append((integer(key) or 0, text(name), *numbers))
    return [row for row in rows if row[0] > 0]


def products(contents: Mapping[str, bytes]) -> list[tuple]:
    rows = []
    for content in contents.values():
        for key, group, name, weight, price, changes in cells(
            content, RAW_PRODUCT_FIELDS
        ):
            numbers = double(weight) or 0.0, double(price), integer(changes) or 0
            rows.append((integer(key) or 0, integer(group) or 0, text(name), *numbers))
    return [row for row in rows if row[0] > 0]


def parse_price_rows(contents: Mapping[str, bytes]) -> list[tuple]:
    return [
        (file, integer(key), integer(group) or 0, text(name), double(price), day(seen))
        for file, content in contents.items()
        for key, group, name, price, seen in cells(content, RAW_PRICE_FIELDS)
        if (integer(key) or 0) > 0 and day(seen)
    ]
