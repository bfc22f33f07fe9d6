"""Type-2 history (snapshots) under the timestamp rule.

Each run compares the source rows with the open version (``valid_to`` null) of
their key:

* a key never seen opens a version with ``valid_from = ts`` (``run_ts`` if ts is null);
* a ``ts`` greater than the open version's ``ts`` closes it at the new ts and opens
  one from it (a null on either side is never greater);
* otherwise nothing changes, even if other columns differ;
* with hard deletes, an open key absent from the source closes at ``run_ts``, and a
  key that returns later opens at the greater of its ts and its last ``valid_to``
  so intervals never overlap.

A run with a null or repeated key is rejected before anything changes. Applying
a run is one full outer join of the source with the open versions and one
aggregate of the last ``valid_to`` of closed keys, all shuffled by the key.
Applying the same run twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import ntz_literal

HISTORY_SCHEMA = (
    "userid bigint, sessionid string, channel string, ts timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, closed_by_run bigint"
)


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def apply_snapshot_run(
    history: DataFrame,
    source: DataFrame,
    run_ts,
    run_id: int | None = None,
    key: str = "sessionid",
    values: list[str] = ["userid", "channel"],
    updated_at: str = "ts",
    hard_deletes: bool = True,
) -> DataFrame:
    """The history after one accepted run (see the module rules)."""
    opened = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    newly_closed, still_open = snapshot_changes(
        opened, closed, source, run_ts, run_id, key, values, updated_at, hard_deletes
    )
    columns = history.columns
    return closed.select(*columns).unionByName(newly_closed.select(*columns)).unionByName(still_open.select(*columns))


def snapshot_changes(
    opened: DataFrame,
    closed: DataFrame,
    source: DataFrame,
    run_ts,
    run_id: int | None = None,
    key: str = "sessionid",
    values: list[str] = ["userid", "channel"],
    updated_at: str = "ts",
    hard_deletes: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """What one run changes: (versions it closes, open versions after it).

    Closed versions never change again, so a history can keep them append-only and
    rewrite only the open ones; ``closed`` is only read, for the last close time of
    the source's keys without an open version.
    """
    run_ts_col = ntz_literal(run_ts)
    history = opened
    returning = source.select(key).join(opened, key, "left_anti")
    last_closed = closed.join(returning, key, "left_semi").groupBy(key).agg(F.max("valid_to").alias("_last_valid_to"))

    src = source.select(key, *values, updated_at).select(
        F.col(key), *[F.col(c).alias(f"_s_{c}") for c in [*values, updated_at]], F.lit(True).alias("_in_src")
    )
    j = opened.join(src, key, "full_outer").join(last_closed, key, "left")

    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    has_open = F.col("valid_from").isNotNull()
    s_ts = F.col(f"_s_{updated_at}")
    newer = in_src & has_open & F.coalesce(s_ts > F.col(updated_at), F.lit(False))
    absent = has_open & ~in_src
    close_absent = absent & F.lit(hard_deletes)

    # The open version after this run: closed by a newer row or by absence, else kept.
    kept_open = j.where(has_open).select(
        *[F.col(c) for c in ["userid", key, "channel", updated_at] if c in history.columns],
        "valid_from",
        F.when(newer, s_ts).when(close_absent, run_ts_col).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close_absent, F.lit(run_id).cast("bigint")).otherwise(F.col("closed_by_run")).alias("closed_by_run"),
    )
    # New versions: a newer row of an open key, or a key with no open version.
    returning_from = F.when(s_ts.isNull(), F.col("_last_valid_to")).otherwise(
        F.greatest(s_ts, F.col("_last_valid_to"))
    )
    new_from = (
        F.when(newer, s_ts)
        .when(F.col("_last_valid_to").isNotNull(), returning_from)
        .otherwise(F.coalesce(s_ts, run_ts_col))
    )
    new_versions = j.where(newer | (in_src & ~has_open)).select(
        F.col("_s_userid").alias("userid"),
        F.col(key),
        F.col("_s_channel").alias("channel"),
        s_ts.alias(updated_at),
        new_from.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("bigint").alias("closed_by_run"),
    )
    columns = history.columns
    newly_closed = kept_open.where(F.col("valid_to").isNotNull()).select(*columns)
    still_open = kept_open.where(F.col("valid_to").isNull()).select(*columns).unionByName(new_versions.select(*columns))
    return newly_closed, still_open


def run_checks(runs: DataFrame, key: str = "sessionid") -> DataFrame:
    """Per run: its (latest) run_ts, rows with a null key, repeated keys and the smallest
    repeated key.

    One aggregation over every run at once; only this small frame (one row per run)
    reaches the driver.
    """
    per_key = runs.groupBy("run_id", key).agg(
        F.count(F.lit(1)).alias("rows"), F.max("run_ts").alias("run_ts")
    )
    repeated = F.col(key).isNotNull() & (F.col("rows") > 1)
    return per_key.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).alias("null_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.min(F.when(repeated, F.col(key))).alias("first_repeated"),
    )


def replay_history(runs: DataFrame, hard_deletes: bool = True, key: str = "sessionid") -> DataFrame:
    """The history after applying every accepted run in ``run_id`` order, in one pass.

    Equivalent to folding :func:`apply_snapshot_run` over the runs, but computed
    with windows per key (a key holds at most one row per run, so the windows are
    bounded by the number of runs), which suits backfills over many runs:

    * a key's rows in consecutive accepted runs form a stretch; with hard deletes a
      missing run ends the stretch, closing its last version at that run's run_ts;
    * within a stretch a row opens a new version when its ts is greater than every
      earlier ts of the stretch (the open version's ts), unless the stretch began
      with a null ts, which nothing is greater than;
    * the first version of a key opens at its ts (run_ts if null), a returning key
      at the greater of its ts and the previous stretch's end.
    """
    # One row per run reaches the driver, to number the accepted runs in order.
    checked = run_checks(runs, key).orderBy("run_id").collect()
    numbered = [(r.run_id, r.run_ts, i) for i, r in enumerate(
        (r for r in checked if not r.null_keys and not r.repeated_keys), start=1)]
    accepted = runs.sparkSession.createDataFrame(numbered, "run_id bigint, run_ts timestamp_ntz, seq int")
    rows = runs.select("run_id", key, "userid", "channel", "ts").join(accepted, "run_id")
    by_key = Window.partitionBy(key).orderBy("seq")
    prev_seq = F.lag("seq").over(by_key)
    if hard_deletes:
        starts = prev_seq.isNull() | (F.col("seq") > prev_seq + 1)
    else:
        starts = prev_seq.isNull()
    rows = rows.withColumn("_starts", starts).withColumn(
        "stretch", F.sum(F.col("_starts").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_stretch = Window.partitionBy(key, "stretch").orderBy("seq")
    before = in_stretch.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_stretch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "_first_ts": F.first("ts").over(whole),
            "_max_before": F.max("ts").over(before),
            "_stretch_end_seq": F.max("seq").over(whole),
        }
    )
    opens = F.col("_starts") | (
        F.col("_first_ts").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") > F.col("_max_before"))
    )
    versions = rows.where(opens)
    key_window = Window.partitionBy(key).orderBy("seq")
    if hard_deletes:
        # A stretch ends at the accepted run after its last present run, if any. The
        # run list is the small frame built above (one row per run).
        end_runs = accepted.select(
            F.col("seq").alias("_end_seq"), F.col("run_ts").alias("_end_ts"), F.col("run_id").alias("_end_run")
        )
        versions = versions.join(end_runs, F.col("_stretch_end_seq") + 1 == F.col("_end_seq"), "left")
        # For a stretch's first version, the previous version belongs to the previous
        # stretch and carries that stretch's end.
        versions = versions.withColumn("_prev_end", F.lag("_end_ts").over(key_window))
    else:
        versions = versions.withColumns({"_end_ts": F.lit(None).cast("timestamp_ntz"),
                                         "_end_run": F.lit(None).cast("bigint"),
                                         "_prev_end": F.lit(None).cast("timestamp_ntz")})
    stretch_window = Window.partitionBy(key, "stretch").orderBy("seq")
    first_of_key = F.col("stretch") == 1
    start = (
        F.when(~F.col("_starts"), F.col("ts"))
        .when(first_of_key, F.coalesce(F.col("ts"), F.col("run_ts")))
        .otherwise(F.when(F.col("ts").isNull(), F.col("_prev_end")).otherwise(F.greatest("ts", "_prev_end")))
    )
    versions = versions.withColumn("valid_from", start)
    next_from = F.lead("valid_from").over(stretch_window)
    closed_by_absence = next_from.isNull() & F.col("_end_ts").isNotNull()
    return versions.select(
        "userid",
        key,
        "channel",
        "ts",
        "valid_from",
        F.coalesce(next_from, F.col("_end_ts")).alias("valid_to"),
        F.when(closed_by_absence, F.col("_end_run")).cast("bigint").alias("closed_by_run"),
    )
