"""Registry of analyses that can be run on a store by name.

Each analysis is an operator or model whose inputs are injected from the store by parameter name.
"""

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from pricetide.models import breaks, classification, clustering, forecasting, hedonic
from pricetide.operators import (
    base_dates,
    basket,
    contributions,
    daily,
    decomposition,
    dynamics,
    fixed_base,
    imputation,
    multilateral,
    outliers,
    quality,
    relaunches,
    sampling,
    series,
    sketches,
    tree,
    unweighted,
    weighted,
)
from pricetide.parameters import DateLike
from pricetide.plans import computation, curation
from pricetide.sources.store import Store

# Parameters that receive the store table of the same name.
TABLE_PARAMETERS = ("prices", "products", "categories", "results")

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    # Index components
    "daily-prices": daily.daily_prices,
    "matched-basket": basket.matched_terms,
    "base-coverage": base_dates.base_coverage,
    "price-range": base_dates.price_date_range,
    "decomposition": decomposition.decompose_changes,
    "category-contributions": contributions.category_contributions,
    "top-product-movers": contributions.top_product_movers,
    # Data quality
    "audit-prices": quality.audit_prices,
    "outliers": outliers.find_outliers,
    "basket-coverage": quality.basket_coverage,
    "revisions": quality.index_revisions,
    "bootstrap-error": sampling.bootstrap_index_error,
    # Stored series
    "movements": series.index_movements,
    "monthly": series.monthly_indices,
    "weekday-adjusted": series.weekday_adjusted,
    "rebased": series.rebase,
    "forecast": forecasting.forecast_indices,
    "breaks": breaks.detect_index_breaks,
    # Other index methods
    "all-bases": fixed_base.indices_for_all_bases,
    "screened": curation.screened_indices,
    "core": contributions.core_index,
    "carry-forward": imputation.carry_forward_index,
    "class-mean": imputation.class_mean_index,
    "relaunch-adjusted": imputation.relaunch_adjusted_index,
    "reweighted": weighted.reweighted_index,
    "current-weights": weighted.current_weight_indices,
    "elementary": unweighted.elementary_indices,
    "chained": unweighted.chained_index,
    "geks": multilateral.geks_index,
    "time-product-dummy": multilateral.time_product_dummy_index,
    "sampled": sampling.sampled_index,
    # Categories
    "category-tree": tree.category_tree,
    "subtrees": tree.subtree_indices,
    "category-weighted": tree.category_weighted_index,
    # Products and their prices
    "product-history": curation.build_product_history,
    "price-changes": dynamics.price_change_statistics,
    "price-spells": dynamics.price_spells,
    "price-survival": dynamics.price_survival,
    "discounts": dynamics.temporary_discounts,
    "relaunches": relaunches.relaunch_chains,
    "price-quantiles": sketches.monthly_price_quantiles,
    "priced-products": curation.trailing_priced_products,
    "classify": classification.classify_products,
    "hedonic": hedonic.hedonic_prices,
    "clusters": clustering.cluster_pricing_behaviour,
}


def run_analysis(
    store: Store, analysis: str, base_date: DateLike | None = None, **options: Any
) -> DataFrame:
    """Run the named analysis on the store, resolving the base date as computation jobs do."""
    if analysis not in ANALYSES:
        raise ValueError(f"unknown analysis {analysis!r}")
    params = inspect.signature(ANALYSES[analysis]).parameters
    inputs = {
        name: getattr(store, name).read() for name in TABLE_PARAMETERS if name in params
    }
    if "store" in params:
        inputs["store"] = store
    if "base_date" in params:
        inputs["base_date"] = computation.settle_base_date(store, base_date)
    return ANALYSES[analysis](**inputs, **options)
