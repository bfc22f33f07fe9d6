"""Approximate aggregates with stated error bounds.

Both are mergeable sketches that Spark combines map-side, so a group holding a
large share of the rows costs one sketch per task, not one task for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound at five sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group (0 when all null)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(
    df: DataFrame, group: list[str], column: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per group, approximate quantiles of the non-null values; each is a data value."""
    probs = list(quantiles.values())
    agg = df.where(F.col(column).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q")
    )
    return agg.select(*group, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
