"""Train/holdout split of products, shared by the title-based models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag a fifth of the products as held out, by id, so the split is stable as data grows."""
    return F.col("product_id") % _HOLDOUT_MODULUS == 0
