"""A small synthetic test dataset that consists mostly of edge cases."""

import csv
import datetime as dt
import io
import math
import random
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from pricetide import schemas
from tests.support.tables import BASE_DATE, create_arrow_table

HOT_PRODUCT_ID = 1
LARGE_PRODUCT_ID = 2**53 + 1

NAMES = (
    "乌龙茶 单件",
    'a "quoted", name',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    " padded\u3000",
    "Caf\u00e9",
    "Cafe\u0301",
    "～ below the emoji in code points",
    "\U0001f375 tea",
    "no #7",
    "NaN",
    '"',
    "",
)
UNUSABLE_VALUES = (None, 0.0, -0.0, -3.5, math.nan, math.inf, -math.inf)

# Raw cell values grouped by what they parse to. The invalid ones are intentionally malformed.
TWELVE_VARIANTS = (
    "12",
    "12.0",
    "+12",
    "0012",
    "1.2E+01",
    "1_2",
    "１２",
    " 12\t",
    "\u00a012\u3000",
)
OTHER_NUMBERS = (
    ".5",
    "5.",
    "-3.9",
    "0",
    "-0",
    "1e19",
    "1e-999",
    "1_2.3_4e0_1",
    str(LARGE_PRODUCT_ID),
)
BIGINT_BOUNDARIES = (str(2**63 - 1), str(-(2**63)), str(2**63), f"{2**63 - 1}.0")
INVALID_NUMBERS = (
    *(
        None,
        "",
        "null",
        "#N/A",
        "Null",
        "N/A",
        "inf",
        "Nan",
        "1e999",
        "1d",
        "12f",
        "0x1p3",
        ".",
    ),
    *(
        "1,299.00",
        "12元",
        "SKU12",
        "1__2",
        "_12",
        "12_",
        "1 2",
        "+",
        "e3",
        "1e",
        "\u200b12",
        "١٢",
    ),
)
SEPTEMBER_3_VARIANTS = (
    *(
        "2025-09-03",
        "2025-9-3",
        "2025/9/3",
        "20250903",
        "2025.9.3",
        " 2025-09-03\t",
        "09/03/2025",
    ),
    *(
        "2025-9-3 7:5:9",
        "2025/09/03 23:59:59",
        "Sep 3, 2025",
        "sEP 03, 2025",
        "3 Sep 2025",
    ),
    *("2025-09-03T23:30:00-08:00", "2025-09-03T00:00:00.123456789Z"),
)
OTHER_DATES = (
    "13/7/2025",
    "17 May 2025",
    "2024-02-29",
    "2025-09-04",
    "0001-01-01",
    "1582-10-10",
)
INVALID_DATES = (
    *(
        None,
        "",
        "NA",
        "today",
        "2025-02-30",
        "2025-06",
        "2025517",
        "20251340",
        "0000-01-01",
    ),
    *(
        "2025-9-3 24:0:0",
        "2025-09-03T25:00:00",
        "2025-9-3T01:02:03",
        "31/31/2025",
        "Foo 3, 2025",
    ),
)
NUMBER_CELLS = TWELVE_VARIANTS + OTHER_NUMBERS + BIGINT_BOUNDARIES + INVALID_NUMBERS
DATE_CELLS = SEPTEMBER_3_VARIANTS + OTHER_DATES + INVALID_DATES

_ROOTED_CATEGORY_IDS = (11, 12, 140101, 140102, 1401, 120)
_UNROOTED_CATEGORY_IDS = (0, 31, 33, 34, 36, 99, -4)
_SNAPSHOT_DATES = (
    "2025-05-01",
    "2025-05-17",
    "2025-06-01",
    "2025-07-01",
    "2025-07-13",
    "2025-08-01",
)


def _make_timestamp(day: dt.date, days_later: int = 1, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(2, minute)) + dt.timedelta(days=days_later)


def _generate_days() -> list[dt.date]:
    """Return runs of consecutive dates separated by gaps of varying length."""
    run_lengths = {
        "05-14": 14,
        "05-30": 4,
        "06-17": 3,
        "06-30": 3,
        "07-31": 2,
        "08-14": 2,
    }
    runs = {
        dt.date.fromisoformat(f"2025-{start}"): length
        for start, length in run_lengths.items()
    }
    return [
        start + dt.timedelta(days=n)
        for start, length in runs.items()
        for n in range(length)
    ]


def _generate_categories() -> Iterator[tuple]:
    early_ts = _make_timestamp(BASE_DATE)
    late_ts = _make_timestamp(BASE_DATE, 15)
    yield from [
        (1, "食品", 1, 0.6, None, 0, early_ts),
        (14, "数码", 1, 0.4, None, None, early_ts),
        (11, NAMES[1], 2, 0.2, 9.5, 1, early_ts),
        (11, NAMES[1], 2, 0.2, 9.5, 1, early_ts),
        (12, NAMES[9], 5, math.nan, math.nan, 1, early_ts),
        (12, NAMES[8], 2, 0.1, None, 14, early_ts),
        (1401, "shared", 2, 0.3, None, 14, early_ts),
        (140101, "shared", 3, 0.5, None, 99, early_ts),
        (140101, NAMES[3], 3, 0.7, None, 1401, late_ts),
        (140102, "", 3, 0.0, None, 1401, early_ts),
        (31, NAMES[10], 1, 0.1, None, 32, early_ts),
        (32, "date", 1, 0.1, None, 31, early_ts),
        (33, "Shared", 2, 0.1, None, 32, early_ts),
        (34, NAMES[4], 1, 0.1, None, 34, early_ts),
        (35, "lost", 2, 0.1, None, 98, early_ts),
        (36, NAMES[5], 3, math.inf, None, 35, early_ts),
    ]
    for node_id in range(101, 121):
        yield node_id, f"level {node_id}", 0, 0.25, None, (
            node_id - 1 if node_id > 101 else 1
        ), early_ts


def _get_default_category(product_id: int) -> int:
    category_ids = _ROOTED_CATEGORY_IDS * 3 + _UNROOTED_CATEGORY_IDS
    return category_ids[(product_id + 1) % len(category_ids)]


def _product_ids() -> list[int]:
    return [*range(1, 51), LARGE_PRODUCT_ID]


def _generate_products(rng: random.Random) -> Iterator[tuple]:
    for day in map(dt.date.fromisoformat, _SNAPSHOT_DATES):
        for product_id in _product_ids():
            row_count = (
                1 if product_id == HOT_PRODUCT_ID else rng.choice([0, 1, 1, 1, 1, 1, 2])
            )
            for _ in range(row_count if product_id % 17 else 0):
                weight = rng.choice(
                    [product_id % 7 + 0.5] * 6 + [rng.uniform(0.1, 3)] * 2
                )
                if product_id != HOT_PRODUCT_ID and rng.random() < 0.1:
                    weight = rng.choice(UNUSABLE_VALUES[1:])
                name = NAMES[product_id % len(NAMES)] if rng.random() < 0.8 else ""
                category_id = (
                    _get_default_category(product_id) if rng.random() < 0.9 else 0
                )
                list_price = rng.choice([None, math.nan, 9.9])
                weight = weight if day >= BASE_DATE else 0.0
                yield product_id, category_id, name, weight, list_price, 3, day, _make_timestamp(
                    day
                )


def _generate_price_walks(rng: random.Random) -> Iterator[tuple]:
    for product_id in _product_ids():
        regular_price = round(rng.uniform(2, 300), 1)
        for day in _generate_days():
            if rng.random() < 0.15:
                regular_price = round(regular_price * rng.uniform(0.8, 1.3), 2)
            row_count = (
                40 if product_id == HOT_PRODUCT_ID else rng.choice([0, 1, 1, 1, 2, 3])
            )
            promo_factor = rng.choice([1] * 9 + [0.7])
            for _ in range(row_count):
                price = rng.choice(
                    [regular_price * promo_factor] * 28
                    + [regular_price * 10, regular_price / 10, regular_price * 4]
                )
                row = (
                    product_id,
                    _get_default_category(product_id + (rng.random() < 0.12)),
                    rng.choice(
                        [NAMES[product_id % len(NAMES)]] * 5 + [rng.choice(NAMES)]
                    ),
                    price if rng.random() < 0.92 else rng.choice(UNUSABLE_VALUES),
                    day,
                    _make_timestamp(
                        day, rng.choice([0, 1, 1, 1, 1, 1, 2, 3, 20]), rng.randrange(30)
                    ),
                )
                yield from [row] * rng.choice([1] * 19 + [2])
    yield 2, 11, "last day, nothing usable", math.nan, dt.date(
        2025, 8, 20
    ), _make_timestamp(BASE_DATE, 99)


def _generate_relaunches(rng: random.Random) -> Iterator[tuple]:
    """Yield price rows for short-lived products with near-duplicate titles of 3 to 24 words."""
    for product_id in range(1000, 1200):
        word_count = rng.choice([4, 5, 8, 9, 10, 12, 22])
        words = [f"w{word_count}-{n}" for n in range(word_count) if rng.random() < 0.95]
        words += rng.sample(
            ["new", "large", f"serial{product_id}"], rng.choice([0, 0, 1, 2])
        )
        name = rng.choice([" ", "\t", " \n"]).join(rng.sample(words, len(words)))
        day = rng.choice(_generate_days())
        yield product_id, rng.choice(
            [11, 11, 11, 12, 0]
        ), name, 10.0, day, _make_timestamp(day)


def _generate_raw_rows(
    rng: random.Random, columns: Sequence[str], row_count: int
) -> list[tuple]:
    typical_values = {
        "product_id": [str(product_id) for product_id in _product_ids()],
        "category_id": [
            str(category_id) for category_id in (*_ROOTED_CATEGORY_IDS, 77)
        ],
        "price": ["9.9", "25", "130.5", "260"],
        "weight": ["0.5", "2"],
        "hierarchy": ["1", "32767", "32768"],
        "change_date": ["2025-05-17", "2025-05-18", "2025-05-20"],
    }

    def generate_cell(column: str) -> str | None:
        if column in ("name", "category"):
            return rng.choice([*NAMES, None, " null ", "Null"])
        edge_cases = DATE_CELLS if column == "change_date" else NUMBER_CELLS
        return rng.choice(
            typical_values.get(column, edge_cases) if rng.random() < 0.6 else edge_cases
        )

    rows = [tuple(map(generate_cell, columns)) for _ in range(row_count)]
    return rows + rows[:3]


def to_csv_bytes(
    rows: Sequence[Sequence], charset: str = "utf-8", line_end: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode(charset)


def _generate_objects(rng: random.Random) -> Iterator[tuple]:
    def generate_csv(
        columns: Sequence[str], row_count: int = 40, **csv_options: str
    ) -> bytes:
        return to_csv_bytes(
            [columns, *_generate_raw_rows(rng, columns, row_count)], **csv_options
        )

    price_fields = schemas.RAW_PRICE_FIELDS
    duplicate_csv = generate_csv(price_fields, 150)
    ragged_csv = b'\n\r\nproduct_id,change_date,name,name\n\n7\n7,20250517,5" disk,x,y\n8,20250517,"a"b'
    files = {
        "categories.csv": generate_csv(
            schemas.RAW_CATEGORY_FIELDS[::-1], charset="gb18030"
        ),
        "products.csv": generate_csv(
            schemas.RAW_PRODUCT_FIELDS, 150, charset="utf-8-sig"
        ),
        "products_b.csv": generate_csv(
            ("weight", "product_id", "Name"), line_end="\r\n"
        ),
        "products_old/x.csv": generate_csv(schemas.RAW_PRODUCT_FIELDS),
        "daily_price/daily_prices_20250517.csv": duplicate_csv,
        "daily_price/late/again.csv": duplicate_csv,
        "daily_price/daily_prices_20250520.csv": generate_csv(
            price_fields, charset="gb18030", line_end="\r\n"
        ),
        "daily_price/daily_prices_20250520_b.csv": generate_csv(
            price_fields[::-1], charset="utf-8-sig"
        ),
        "daily_price/daily_prices_202505201.csv": generate_csv(
            ("shop", *price_fields, "price")
        ),
        "daily_price/daily_prices_20250521.csv": generate_csv(price_fields[:-1]),
        "daily_price/daily_prices_20250522.csv": to_csv_bytes([price_fields]),
        "daily_price/daily_prices_20250523.csv": b"",
        "daily_price/daily_prices_20250524.csv": b"\xef\xbb\xbf",
        "daily_price/late/20251340_20250601.csv": generate_csv(("Product_ID", "price")),
        "daily_price/late/ragged.csv": ragged_csv,
        "daily_price/_held/.a b+c%20[1]*:店=2.csv": generate_csv(price_fields),
        "daily_price//.csv": generate_csv(price_fields, 5),
        "daily_price/daily_prices_20250525.CSV": generate_csv(price_fields),
        "daily_price/daily_prices_20250525.csv.gz": b"\x1f\x8b\x08\xff\xff",
        "daily_price/daily_prices_20250525.csv.tmp": b"",
    }
    for i, (key, content) in enumerate(files.items()):
        yield key, _make_timestamp(BASE_DATE, 30 * (i % 2)), content


def _write_parquet(
    folder: Path, table_name: str, columns: Mapping[str, str], rows
) -> None:
    pq.write_table(create_arrow_table(columns, rows), folder / f"{table_name}.parquet")


def write(folder: Path, seed: int = 0) -> None:
    """Generate the dataset's seven tables and write them to `folder` as Parquet files."""
    rng = random.Random(seed)
    price_rows = [*_generate_price_walks(rng), *_generate_relaunches(rng)]
    rng.shuffle(price_rows)
    for spec, rows in zip(
        schemas.CORE_TABLES,
        (_generate_categories(), _generate_products(rng), price_rows),
    ):
        _write_parquet(folder, spec.name, spec.visible_columns, rows)

    fields_by_table = {
        "raw_categories": schemas.RAW_CATEGORY_FIELDS,
        "raw_products": schemas.RAW_PRODUCT_FIELDS,
    }
    for table_name, fields in fields_by_table.items():
        raw_rows = (
            (n, *row) for n, row in enumerate(_generate_raw_rows(rng, fields, 150))
        )
        _write_parquet(
            folder,
            table_name,
            {"row_id": "bigint", **dict.fromkeys(fields, "string")},
            raw_rows,
        )
    numbered_rows = enumerate(_generate_raw_rows(rng, schemas.RAW_PRICE_FIELDS, 900))
    raw_price_rows = ((n, f"delivery-{n // 200}.csv", *row) for n, row in numbered_rows)
    _write_parquet(folder, "raw_prices", schemas.RAW_PRICE_COLUMNS, raw_price_rows)

    object_columns = {
        "object_key": "string",
        "last_modified": "timestamp_ntz",
        "content": "binary",
    }
    _write_parquet(folder, "store_objects", object_columns, _generate_objects(rng))
