"""Type-2 history of the session summary, built from the snapshot job's runs.

``summary_runs`` holds the full source as each run saw it. Runs apply in
``run_id`` order; each accepted run's history is written before the next run
reads it, which also cuts the lineage so the plan stays small however many runs
there are. Several runs are first stored by run, so each reads its own rows only.
Only the list of run ids and times reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import ntz_literal
from tidewater.operators import history
from tidewater.sinks import TableStore, job_store
from tidewater.sinks.history_store import HistoryStore
from tidewater.sources.tables import read_table, table_path
from tidewater.workspace import new_run_folder

OUTPUT = ["userid", "sessionid", "channel", "ts", "valid_from", "valid_to"]


def build_history(
    store: TableStore | HistoryStore,
    runs: DataFrame,
    hard_deletes: bool = True,
    name: str = "snapshot_session_summary",
) -> tuple[DataFrame, list[dict]]:
    """Apply every run not yet applied, in run_id order; return the history and a report.

    With a :class:`HistoryStore` each run appends the versions it closes and
    rewrites only the open ones; with a :class:`TableStore` the whole history is
    written per run.
    """
    spark = runs.sparkSession
    report = []
    run_list = history.run_checks(runs).orderBy("run_id").collect()
    incremental = isinstance(store, HistoryStore)
    applied = store.applied_runs() if incremental else set()
    current = None if incremental else store.ensure(name, history.empty_history(spark))
    runs = runs.select("run_id", "userid", "sessionid", "channel", "ts")
    if len([run for run in run_list if run.run_id not in applied]) > 1:
        by_run = new_run_folder(spark, "snapshot-runs")
        runs.write.partitionBy("run_id").parquet(by_run)
        runs = spark.read.schema(runs.schema).parquet(by_run)
    for run in run_list:
        if run.run_id in applied:
            report.append({"run_id": run.run_id, "status": "already applied"})
            continue
        if run.null_keys or run.repeated_keys:
            report.append({"run_id": run.run_id, "status": "rejected", "null_keys": run.null_keys,
                           "repeated_keys": run.repeated_keys, "sessionid": run.first_repeated})
            continue
        source = runs.where(F.col("run_id") == run.run_id).select("userid", "sessionid", "channel", "ts")
        if incremental:
            newly_closed, still_open = history.snapshot_changes(
                store.open_versions(), store.closed_versions(), source, run.run_ts, run.run_id,
                hard_deletes=hard_deletes,
            )
            store.record_run(run.run_id, newly_closed, still_open)
        else:
            nxt = history.apply_snapshot_run(current, source, run.run_ts, run.run_id, hard_deletes=hard_deletes)
            current = store.replace(name, nxt, note=f"run {run.run_id}")
        applied.add(run.run_id)
        report.append({"run_id": run.run_id, "status": "applied"})
    return (store.read() if incremental else current), report


def session_history(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Full type-2 history: changed sessions close at the new ts, vanished ones at run_ts."""
    folder = tables or new_run_folder(spark, "session_history")
    store = HistoryStore(spark, f"{folder}/session_history", history.HISTORY_SCHEMA)
    final, _ = build_history(store, read_table(spark, data_dir, "summary_runs"), hard_deletes=True)
    return final.select(*OUTPUT)


def backfill_history(store: TableStore, runs: DataFrame, hard_deletes: bool = True,
                     name: str = "snapshot_session_summary") -> DataFrame:
    """Rebuild the history from all runs in one pass and publish it once.

    Gives the same table as :func:`build_history`; use it to backfill many runs,
    where applying them one by one would rewrite the whole history per run.
    """
    return store.replace(name, history.replay_history(runs, hard_deletes), note="backfill")


def timestamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history under the timestamp rule alone; vanished sessions stay open."""
    store = TableStore(spark, new_run_folder(spark, "snapshot_scd2"), fresh=True)
    final = backfill_history(store, read_table(spark, data_dir, "summary_runs"), hard_deletes=False)
    return final.select(*OUTPUT)


def hard_deleted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions closed because their session left the source, with the closing run."""
    store = TableStore(spark, new_run_folder(spark, "snapshot_hard_deletes"), fresh=True)
    final = backfill_history(store, read_table(spark, data_dir, "summary_runs"), hard_deletes=True)
    return final.where(F.col("closed_by_run").isNotNull()).select(
        "sessionid", "valid_from", "valid_to", "closed_by_run"
    )


def next_run_changes(store: HistoryStore, source: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """What a run changes in a stored history, as (versions it closes, open versions after it).

    A session may have several open versions: the latest is compared with the run, and all close together.
    """
    opened = store.open_versions()
    latest = opened.groupBy("sessionid").agg(F.max_by("ts", "valid_from").alias("open_ts"), F.lit(True).alias("is_open"))
    ended = store.closed_versions().groupBy("sessionid").agg(F.max("valid_to").alias("ended"))
    now = source.select("sessionid", F.struct("userid", "channel", "ts").alias("new"))
    both = now.join(latest, "sessionid", "full_outer").join(ended, "sessionid", "left")
    ts = F.col("new.ts")
    replaced = F.col("is_open") & F.coalesce(ts > F.col("open_ts"), F.lit(False))
    starts = F.when(replaced, ts).when(F.col("is_open").isNull(), F.when(F.col("ended").isNotNull(), F.greatest(ts, "ended"))
                                       .otherwise(F.coalesce(ts, ntz_literal(run_ts))))
    states = both.select("sessionid", "new", F.when(F.col("new").isNull(), ntz_literal(run_ts)).when(replaced, ts).alias("closes"), starts.alias("starts"))
    after = opened.join(states.select("sessionid", "closes"), "sessionid", "left").withColumn("valid_to", F.col("closes")).select(*opened.columns)
    new = states.where("starts is not null and new is not null").select(
        "new.userid", "sessionid", "new.channel", "new.ts", F.col("starts").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("long").alias("closed_by_run"))
    return after.where("valid_to is not null"), after.where("valid_to is null").unionByName(new.select(*opened.columns))


def session_history_next_run(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Apply the first snapshot run to the stored session history; only open versions are written anew.

    A run with a null or repeated sessionid is rejected, and one that was applied before changes nothing.
    ``history_report`` keeps the versions opened and closed.
    """
    folder = tables or new_run_folder(spark, "session_history")
    store = HistoryStore(spark, f"{folder}/session_versions", history.HISTORY_SCHEMA)
    if not store.entries():
        store.adopt(table_path(data_dir, "session_versions"))
    runs = read_table(spark, data_dir, "summary_runs")
    run = history.run_checks(runs.where(F.col("run_id") == runs.agg(F.min("run_id")).first()[0])).first()
    if run and not run.null_keys and not run.repeated_keys and run.run_id not in store.applied_runs():
        before = store.open_versions().count()
        closed, opened = next_run_changes(store, runs.where(F.col("run_id") == run.run_id), run.run_ts)
        store.record_run(run.run_id, closed, opened)
        left = store.open_versions().count()
        closed_now = spark.read.parquet(store.entries()[-1].closed_path).count()
        report = [(run.run_id, left - before + closed_now, closed_now)]
        job_store(spark, "session_history", folder).replace("history_report", spark.createDataFrame(report, "run_id long, opened long, closed long"))
    return store.read().select(*OUTPUT)


# What session_history_next_run returns, as plain SQL.
NEXT_RUN_SQL = """
WITH run AS (SELECT * FROM summary_runs WHERE run_id = (SELECT min(run_id) FROM summary_runs)),
moment AS (SELECT max(run_ts) AS run_ts, count(sessionid) = count(*) AND count(DISTINCT sessionid) = count(*) AS good FROM run),
src AS (SELECT * FROM run WHERE (SELECT good FROM moment)),
opened AS (SELECT sessionid, arg_max(coalesce(ts, TIMESTAMP '9999-01-01'), valid_from) AS open_ts FROM session_versions WHERE valid_to IS NULL GROUP BY 1),
ended AS (SELECT sessionid, max(valid_to) AS ended FROM session_versions WHERE valid_to IS NOT NULL GROUP BY 1)
SELECT v.userid, v.sessionid, v.channel, v.ts, v.valid_from,
       CASE WHEN v.valid_to IS NOT NULL OR NOT (SELECT good FROM moment) THEN v.valid_to WHEN s.run_id IS NULL THEN (SELECT run_ts FROM moment)
            WHEN s.ts > o.open_ts THEN s.ts END AS valid_to
FROM session_versions v LEFT JOIN src s ON s.sessionid = v.sessionid LEFT JOIN opened o ON o.sessionid = v.sessionid
UNION ALL
SELECT s.userid, s.sessionid, s.channel, s.ts,
       CASE WHEN o.sessionid IS NOT NULL THEN s.ts WHEN e.ended IS NOT NULL THEN greatest(coalesce(s.ts, e.ended), e.ended)
            ELSE coalesce(s.ts, (SELECT run_ts FROM moment)) END, NULL
FROM src s LEFT JOIN opened o ON o.sessionid = s.sessionid LEFT JOIN ended e ON e.sessionid = s.sessionid
WHERE o.sessionid IS NULL OR s.ts > o.open_ts
"""
