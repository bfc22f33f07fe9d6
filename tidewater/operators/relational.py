"""Joins, keyed counts, ranking and de-duplication.

Aggregations are written so that Spark can combine map-side (``count``, ``max_by``,
``min_by``) before the shuffle: a key holding a large share of the rows is reduced
inside each task rather than funnelled whole into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: list[str], name: str = "rows") -> DataFrame:
    """Rows per key; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_having(df: DataFrame, keys: list[str], min_rows: int = 2, name: str = "rows") -> DataFrame:
    """Keys (nulls grouped together) on at least ``min_rows`` rows, with their count."""
    return count_by_key(df, keys, name).where(F.col(name) >= min_rows)


def top_key(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """The most frequent non-null key, ties to the smallest key; no row if none."""
    counts = count_by_key(df.where(F.col(key).isNotNull()), [key], name)
    return counts.orderBy(F.desc(name), F.asc(key)).limit(1)


def first_witness(df: DataFrame, order: list[str]) -> DataFrame:
    """One row: the first by ``order`` ascending with nulls last; none if empty."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(1)


def keep_first(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The first row per key by ``order`` (smallest first), as a partial aggregate.

    ``min_by`` over a struct of all columns keeps a single candidate per key in each
    task before the shuffle, so the plan holds for hot keys. ``dropDuplicates`` would
    keep an arbitrary row instead of the first.
    """
    others = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*others), order)
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def keep_last(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The last row per key by ``order`` (greatest wins), as a partial aggregate."""
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*others), order)
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def last_n_per_key(df: DataFrame, key: str, order_col: str, n: int) -> DataFrame:
    """Rows of each key on its ``n`` latest distinct non-null ``order_col`` values.

    The ranking runs over the distinct (key, value) pairs, not over the rows: a key
    holding a large share of the rows still has only as many pairs as it has
    distinct values (trading days, for prices), and ``row_number`` with a limit is
    planned with a partial ``WindowGroupLimit`` before the exchange. The chosen
    pairs (at most ``n`` per key) are then matched back to the rows by a semi join
    on (key, value), which spreads a hot key over many values.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    pairs = rows.select(key, order_col).distinct()
    ranked = Window.partitionBy(key).orderBy(F.desc(order_col))
    latest = pairs.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= n).drop("_rank")
    return rows.join(latest, [key, order_col], "left_semi").select(*df.columns)


def semi_join(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; never multiplies rows."""
    return df.join(keys_df.select(*keys), keys, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys_df``; null keys never match."""
    return df.join(keys_df.select(*keys), keys, "left_anti").select(*df.columns)


def match_keys(target_keys: DataFrame, source_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys of either side with status matched, source_only or target_only.

    Both key sets are tagged and reduced in one aggregation with ``bit_or``, a single
    shuffle instead of two distincts and a full outer join.
    """
    tagged = target_keys.select(*keys, F.lit(1).alias("_side")).unionByName(
        source_keys.select(*keys, F.lit(2).alias("_side"))
    )
    sides = tagged.groupBy(*keys).agg(F.bit_or("_side").alias("_sides"))
    status = (
        F.when(F.col("_sides") == 3, F.lit("matched"))
        .when(F.col("_sides") == 2, F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )
    return sides.select(*keys, status.alias("status"))


def inner_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join; null keys drop and repeated keys multiply (m by n rows)."""
    return left.where(F.col(key).isNotNull()).join(right.where(F.col(key).isNotNull()), key, "inner")
