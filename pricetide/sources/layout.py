"""Bucket layout and object key filters. All comparisons are case-sensitive."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where suppliers deliver their files.
CATEGORY_FILE = "categories.csv"
PRODUCT_STEM = "products"
PRICE_FOLDER = "daily_price"
PRICE_STEM = "daily_prices_"


@dataclass(frozen=True)
class KeyFilter:
    """A filter on a bucket's object keys.

    Attributes:
        prefix: Common prefix of the matching keys; other directories are never listed.
        condition: The full predicate on ``object_key``.
        exact: Whether the prefix is the only matching key.
    """

    prefix: str
    condition: Column
    exact: bool = False


def _matches_feed_stem(stem: str) -> Column:
    """Match the main feed ``<stem>.csv`` or an additional feed ``<stem>_<feed>.csv``."""
    key = F.col("object_key")
    return (key == f"{stem}.csv") | (key.startswith(f"{stem}_") & key.endswith(".csv"))


def all_files() -> KeyFilter:
    return KeyFilter("", F.lit(True))


def one_file(key: str) -> KeyFilter:
    """Match a single literal key, without glob expansion, and reject path traversal."""
    if not key or ".." in key.split("/"):
        raise ValueError(f"{key!r} is not the key of a file in the bucket")
    return KeyFilter(key, F.col("object_key") == key, exact=True)


def category_file() -> KeyFilter:
    return one_file(CATEGORY_FILE)


def product_files() -> KeyFilter:
    is_top_level = ~F.col("object_key").contains("/")
    return KeyFilter(PRODUCT_STEM, _matches_feed_stem(PRODUCT_STEM) & is_top_level)


def price_files(day: dt.date | None = None) -> KeyFilter:
    """Match all price files recursively, or only those delivered for ``day``."""
    if day is not None:
        stem = f"{PRICE_FOLDER}/{PRICE_STEM}{day:%Y%m%d}"
        return KeyFilter(stem, _matches_feed_stem(stem))
    key = F.col("object_key")
    return KeyFilter(
        f"{PRICE_FOLDER}/", key.startswith(f"{PRICE_FOLDER}/") & key.endswith(".csv")
    )


def is_importable() -> Column:
    """Check whether ``object_key`` matches the category, product or price import."""
    return (
        category_file().condition | product_files().condition | price_files().condition
    )


def extract_daily_feed_name() -> Column:
    """Extract a daily price file's feed name: ``''`` for the main feed, null for other files."""
    regex = rf"\A{PRICE_FOLDER}/{PRICE_STEM}[0-9]{{8}}(?:_([^/]+))?\.csv\z"
    return F.when(
        F.col("object_key").rlike(regex), F.regexp_extract("object_key", regex, 1)
    )
