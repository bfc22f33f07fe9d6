"""Table maintenance as pure functions that return a table's next contents.

Parquet tables cannot be changed in place, so an upsert or merge computes the
whole next version, and :class:`tidewater.sinks.TableStore` makes it visible in
one step. Keys are parameters; two- and three-column keys are both used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quality import CheckFailed
from tidewater.operators.relational import count_having


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with ``df``'s schema, for staging or a first publish."""
    return df.limit(0)


def conform(df: DataFrame, schema: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Select ``df`` in the target's column order and types.

    Columns the batch lacks get their declared default (or null); a column the
    batch carries keeps its values, so an explicit null stays null.
    """
    target = df.sparkSession.createDataFrame([], schema).schema
    have = {c.lower(): c for c in df.columns}
    defaults = defaults or {}
    cols = []
    for field in target.fields:
        if field.name.lower() in have:
            cols.append(F.col(f"`{have[field.name.lower()]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(target: DataFrame, batch: DataFrame, schema: str | None = None,
                defaults: dict[str, object] | None = None) -> DataFrame:
    """Target plus batch, matched by column name; repeated rows stay repeated."""
    if schema is not None:
        target = conform(target, schema)
        batch = conform(batch, schema, defaults)
    return target.unionByName(batch)


def require_unique_keys(batch: DataFrame, keys: list[str], what: str = "batch") -> None:
    """Fail when a key occurs twice in the batch: a merge would be ambiguous."""
    row = count_having(batch, keys, 2, "rows").first()
    if row is not None:
        raise CheckFailed(f"{what}_unique_key", row.asDict())


def upsert_delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the whole batch.

    Whole rows are replaced. Target rows with a null key never match and stay.
    """
    kept = target.join(batch.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update: list[str],
    stamp: dict[str, object] | None = None,
) -> DataFrame:
    """``MERGE``: matched target rows take the source's ``update`` columns, unmatched
    source rows are inserted, other target rows stay.

    Source nulls overwrite (no ``coalesce``). ``stamp`` sets constant columns, such
    as ``load_ts``, on every written (updated or inserted) row. Every target row with
    a matching key is updated, repeats included. The source must have unique keys;
    check with :func:`require_unique_keys` first.
    """
    stamp = stamp or {}
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update]).withColumn("_in_source", F.lit(True))
    joined = t.join(s, keys, "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(in_source, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c in stamp:
            value = stamp[c] if isinstance(stamp[c], Column) else F.lit(stamp[c])
            cols.append(F.when(in_source, value).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def sorted_for_reading(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in the order of ``keys`` across all files, so that reading one key's rows skips most row groups."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
