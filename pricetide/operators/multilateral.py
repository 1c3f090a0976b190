"""Multilateral indices, which avoid chain drift by comparing all periods of a category at once.

Both indices use period-by-period matrices summed over products. Products are partitioned evenly,
each task computes partial sums with two matrix multiplications, and only those sums are shuffled
and merged per category. Their size depends on the number of periods, not the number of products.
"""

import datetime as dt
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.daily import daily_prices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_SCHEMA = (
    "category_id bigint, periods array<int>, links array<double>, gaps array<double>"
)
_LEVEL_SCHEMA = "category_id bigint, period int, support bigint, log_level double"


@dataclass(frozen=True)
class _Overlaps:
    """Weighted sums over the products priced in both periods of each pair ``s`` and ``t``.

    ``links[s, t]`` sums their weights, and ``gaps[s, t]`` their weighted log change from s to t.
    """

    periods: np.ndarray
    links: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of_histories(
        cls, histories: pa.ListArray, per_observation: bool
    ) -> "_Overlaps":
        observations = histories.flatten()
        lengths = histories.value_lengths().to_numpy()
        periods, col_idx = np.unique(
            observations.field("period").to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        presence, log_prices = np.zeros((2, len(lengths), len(periods)))
        presence[row_idx, col_idx] = 1
        log_prices[row_idx, col_idx] = observations.field("log_price").to_numpy()
        weights = presence / lengths[:, None] if per_observation else presence
        log_sums = weights.T @ log_prices
        return cls(periods, weights.T @ presence, log_sums - log_sums.T)

    @classmethod
    def from_rows(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["_Overlaps"]:
        for batch in batches:
            for row in zip(batch["periods"], batch["links"], batch["gaps"]):
                periods, links, gaps = (cell.values.to_numpy() for cell in row)
                yield cls(
                    periods,
                    links.reshape(len(periods), -1),
                    gaps.reshape(len(periods), -1),
                )

    def to_row(self, category_id: int) -> pa.RecordBatch:
        fields = {
            "periods": self.periods,
            "links": self.links.ravel(),
            "gaps": self.gaps.ravel(),
        }
        arrays = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in fields.items()
        }
        return pa.record_batch({"category_id": [category_id], **arrays})

    def merge(self, other: "_Overlaps") -> "_Overlaps":
        periods = np.union1d(self.periods, other.periods)
        links, gaps = np.zeros((2, len(periods), len(periods)))
        for partial in (self, other):
            indices = np.searchsorted(periods, partial.periods)
            links[np.ix_(indices, indices)] += partial.links
            gaps[np.ix_(indices, indices)] += partial.gaps
        return _Overlaps(periods, links, gaps)


def _solve_log_levels(
    panel: DataFrame, per_observation: bool, solve: Callable[[_Overlaps], dict]
) -> DataFrame:
    """Aggregate each category's overlap matrices and solve for the log price level per period."""

    def compute_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, _Overlaps]]:
        for batch in batches:
            runs = np.unique(
                batch["category_id"].to_numpy(), return_index=True, return_counts=True
            )
            for category_id, start, length in zip(*runs):
                histories = batch["history"].slice(start, length)
                yield int(category_id), _Overlaps.of_histories(
                    histories, per_observation
                )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for category_id, runs in groupby(
            compute_overlaps(batches), key=lambda run: run[0]
        ):
            yield reduce(_Overlaps.merge, (partial for _, partial in runs)).to_row(
                category_id
            )

    def solve_category(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        levels = solve(reduce(_Overlaps.merge, _Overlaps.from_rows(batches)))
        yield pa.record_batch(
            {"category_id": pa.repeat(key[0], len(levels["period"])), **levels}
        )

    return (
        panel.groupBy("product_id", "category_id")
        .agg(F.collect_list(F.struct("period", "log_price")).alias("history"))
        .select("category_id", "history")
        .sortWithinPartitions("category_id")
        .mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        .groupBy("category_id")
        .applyInArrow(solve_category, _LEVEL_SCHEMA)
    )


def _build_daily_panel(prices: DataFrame) -> DataFrame:
    """Range-partition daily log prices to colocate small categories and split large ones."""
    return (
        daily_prices(prices)
        .select("category_id", "product_id", "date", F.ln("price").alias("log_price"))
        .repartitionByRange("category_id", "product_id")
    )


def geks_index(prices: DataFrame) -> DataFrame:
    """Compute each category's weekly GEKS-Jevons index, normalized to 1 in its first week.

    A week's value is the geometric mean of all two-step comparisons with the first week;
    ``bridge_weeks`` counts the weeks that can serve as the intermediate period.
    """

    def solve(overlaps: _Overlaps) -> dict:
        has_overlap = overlaps.links > 0
        log_jevons = overlaps.gaps / np.where(has_overlap, overlaps.links, 1)
        is_bridge = has_overlap[0][:, None] & has_overlap
        bridge_counts = is_bridge.sum(axis=0)
        log_sums = ((log_jevons[0][:, None] + log_jevons) * is_bridge).sum(axis=0)
        log_levels = pa.array(
            log_sums / np.maximum(bridge_counts, 1), mask=bridge_counts == 0
        )
        return {
            "period": overlaps.periods,
            "support": bridge_counts,
            "log_level": log_levels,
        }

    weekly_panel = (
        _build_daily_panel(prices)
        .groupBy(
            "category_id",
            "product_id",
            F.unix_date(F.trunc("date", "week")).alias("period"),
        )
        .agg(F.avg("log_price").alias("log_price"))
    )
    return _solve_log_levels(weekly_panel, per_observation=False, solve=solve).select(
        "category_id",
        F.date_from_unix_date("period").alias("week_start"),
        F.col("support").alias("bridge_weeks"),
        F.exp("log_level").alias("index_value"),
    )


def time_product_dummy_index(prices: DataFrame, base_date: dt.date) -> DataFrame:
    """Compute daily category indices by fitting ``ln(price) = product effect + date effect``.

    Eliminating the product fixed effects leaves one linear equation per date. The system is solved
    directly for the dates connected to the base date through shared products.
    """
    base_period = (base_date - dt.date(1970, 1, 1)).days

    def solve(overlaps: _Overlaps) -> dict:
        is_base = overlaps.periods == base_period
        is_connected = is_base
        while (
            is_reachable := overlaps.links @ is_connected > 0
        ).sum() > is_connected.sum():
            is_connected = is_reachable
        product_counts = overlaps.links.sum(axis=0)
        is_unknown = is_connected & ~is_base
        coefficients = (np.diag(product_counts) - overlaps.links)[
            np.ix_(is_unknown, is_unknown)
        ]
        log_levels = np.zeros(len(product_counts))
        log_levels[is_unknown] = np.linalg.solve(
            coefficients, overlaps.gaps.sum(axis=0)[is_unknown]
        )
        return {
            "period": overlaps.periods[is_connected],
            "support": np.rint(product_counts[is_connected]).astype(np.int64),
            "log_level": log_levels[is_connected],
        }

    panel = _build_daily_panel(prices).withColumn("period", F.unix_date("date"))
    return _solve_log_levels(panel, per_observation=True, solve=solve).select(
        "category_id",
        F.date_from_unix_date("period").alias("date"),
        F.col("support").alias("products"),
        F.exp("log_level").alias("index_value"),
    )
