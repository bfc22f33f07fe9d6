"""Data-quality checks. Each returns a DataFrame of violations or a one-row verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.relational import count_by_key, count_having, first_witness


class CheckFailed(RuntimeError):
    def __init__(self, check: str, witness: dict | None):
        super().__init__(f"check {check} failed; witness {witness}")
        self.check = check
        self.witness = witness


def primary_key_audit(df: DataFrame, key: str) -> DataFrame:
    """One row: the most frequent key value, its row count and whether it is 1.

    Nulls form one group, ties go to the smallest value and the null group last.
    An empty input gives (null, 0, false). A global ``min_by`` always yields one row.
    """
    counts = count_by_key(df, [key], "rows")
    order = F.struct(-F.col("rows"), F.col(key).isNull(), F.col(key))
    top = counts.agg(F.min_by(F.struct(F.col(key).alias("k"), F.col("rows").alias("n")), order).alias("t"))
    rows = F.coalesce(F.col("t.n"), F.lit(0).cast("bigint"))
    return top.select(F.col("t.k").alias(key), rows.alias("rows"), (rows == 1).alias("passed"))


def composite_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations (nulls grouped) on two or more rows, with the row count."""
    return count_having(df, keys, 2, "rows")


def duplicate_witness(df: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest repeated key combination (nulls last), or no row."""
    return first_witness(composite_duplicates(df, keys).select(*keys), keys)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-null values on more than one row; nulls are ignored as in a unique test."""
    return count_having(df.where(F.col(column).isNotNull()), [column], 2, "rows")


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.where(F.col(column).isNull())


def contract_violations(
    df: DataFrame,
    not_null: list[str] = [],
    max_length: dict[str, int] = {},
    key: list[str] = [],
    prefix: str = "",
    key_rule: str = "key_repeated",
) -> DataFrame:
    """Check a table against its declared contract: one row per rule with its count.

    Rules are ``<col>_null`` for each required column, ``<col>_length`` for each
    length limit (characters, nulls pass) and ``key_rule`` (distinct non-null
    keys on two or more rows). Parquet tables do not enforce any of these. One scan
    answers all: each task first reduces its rows to one per key.
    """
    broken = {f"{c}_null": F.col(c).isNull() for c in not_null}
    broken |= {f"{c}_length": F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in max_length.items()}
    counts = [F.count_if(rule).alias(name) for name, rule in broken.items()]
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in broken]
    if key:
        whole = F.lit(True)
        for k in key:
            whole &= F.col(k).isNotNull()
        counts.append(F.count("*").alias("_rows"))
        totals.append(F.count_if(whole & (F.col("_rows") > 1)).alias(key_rule))
    names = [*broken, *([key_rule] if key else [])]
    return df.groupBy(*key).agg(*counts).agg(*totals).select(F.inline(F.array(*[
        F.struct(F.lit(prefix + name).alias("rule"), F.col(name).alias("violations")) for name in names])))
