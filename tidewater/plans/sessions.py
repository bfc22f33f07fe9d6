"""Web-session jobs: key audits, the session summary and its publication, CSV loads.

The summary is the inner join of the channel table (user, session, channel) with
the session start times on ``sessionid``. It is audited before publication: not
empty, the most frequent sessionid occurs once, and no (sessionid, ts) repeats.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality, relational
from tidewater.sinks import AuditFailed, TableStore, job_store
from tidewater.sources import csv_files, landed_csv
from tidewater.sources.tables import SESSION_CHANNEL_SCHEMA, SESSION_TIME_SCHEMA, read_table, table_path

log = logging.getLogger(__name__)

# Declared column limits of the raw session tables (VARCHAR(64)).
MAX_TEXT = 64


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_channels")


def times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_times")


# ---------------------------------------------------------------- key audits


def audit_channel_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """sessionid of the channel table audited as a primary key by its most frequent value."""
    return quality.primary_key_audit(channels(spark, data_dir), "sessionid")


def repeated_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sessionid, ts) pairs on two or more session time rows, with the count."""
    return quality.composite_duplicates(times(spark, data_dir), ["sessionid", "ts"])


def repeated_session_time_witness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repeated (sessionid, ts) pair, the smallest with nulls last, or no row."""
    return quality.duplicate_witness(times(spark, data_dir), ["sessionid", "ts"])


def repeated_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null sessionids on two or more channel rows."""
    return quality.unique_violations(channels(spark, data_dir), "sessionid")


def channel_rows_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel rows whose sessionid is null, as stored."""
    return quality.not_null_violations(channels(spark, data_dir), "sessionid")


def session_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the raw session tables' declared 64-character limits and keys."""
    limits = {"sessionid": MAX_TEXT, "channel": MAX_TEXT}
    of_channels = quality.contract_violations(channels(spark, data_dir), max_length=limits, key=["sessionid"],
                                              prefix="user_session_channel.", key_rule="sessionid_repeated")
    of_times = quality.contract_violations(times(spark, data_dir), max_length={"sessionid": MAX_TEXT}, key=["sessionid"],
                                           prefix="session_timestamp.", key_rule="sessionid_repeated")
    return of_channels.unionByName(of_times)


def session_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions in only one of the two raw tables, which the summary join drops."""
    c = channels(spark, data_dir).where(F.col("sessionid").isNotNull()).select("sessionid")
    t = times(spark, data_dir).where(F.col("sessionid").isNotNull()).select("sessionid")
    sides = relational.match_keys(c, t, ["sessionid"])
    side = F.when(F.col("status") == "target_only", F.lit("channel_only")).otherwise(F.lit("time_only"))
    return sides.where(F.col("status") != "matched").select("sessionid", side.alias("side"))


def rows_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-table rows per channel value as stored."""
    return relational.count_by_key(channels(spark, data_dir), ["channel"], "rows")


def heaviest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most channel rows, ties to the smallest userid."""
    return relational.top_key(channels(spark, data_dir), "userid", "rows")


# ---------------------------------------------------------------- the summary


def session_summary(channel_rows: DataFrame, time_rows: DataFrame) -> DataFrame:
    """Inner join on equal non-null sessionid; m channel rows by n time rows give m*n."""
    c = channel_rows.select("userid", "sessionid", "channel")
    t = time_rows.select("sessionid", "ts")
    return relational.inner_join_on_key(c, t, "sessionid").select("userid", "sessionid", "channel", "ts")


def summary_tests(summary: DataFrame) -> DataFrame:
    """The summary model's unique and not-null tests on sessionid, as failing rows."""
    unique = quality.unique_violations(summary, "sessionid").select(
        F.lit("unique").alias("test"), "sessionid", "rows"
    )
    nulls = summary.agg(F.count_if(F.col("sessionid").isNull()).alias("rows")).where(F.col("rows") > 0)
    not_null = nulls.select(F.lit("not_null").alias("test"), F.lit(None).cast("string").alias("sessionid"), "rows")
    return unique.unionByName(not_null)


def session_summary_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary's unique and not-null tests and list the failing values."""
    return summary_tests(session_summary(channels(spark, data_dir), times(spark, data_dir)))


def summary_audits() -> list:
    """The publication audits; each returns None or a witness dict."""

    def not_empty(df: DataFrame):
        return None if df.take(1) else {"rows": 0}

    def primary_key(df: DataFrame):
        row = quality.primary_key_audit(df, "sessionid").first()
        return None if row.passed else {"sessionid": row.sessionid, "rows": row.rows}

    def composite_key(df: DataFrame):
        row = quality.duplicate_witness(df, ["sessionid", "ts"]).first()
        return None if row is None else row.asDict()

    return [("not_empty", not_empty), ("primary_key", primary_key), ("composite_key", composite_key)]


@dataclass
class PublishResult:
    candidate: DataFrame
    published: bool
    failed_audit: str | None
    witness: dict | None


def publish_session_summary(store: TableStore, channel_rows: DataFrame, time_rows: DataFrame,
                            name: str = "session_summary") -> PublishResult:
    """Build the candidate, write it, audit what was written, swap it in on success.

    A failed audit leaves the live summary as it was; earlier versions are kept.
    """
    try:
        written = store.replace(name, session_summary(channel_rows, time_rows), summary_audits())
        return PublishResult(written, True, None, None)
    except AuditFailed as failure:
        candidate = store.spark.read.parquet(failure.candidate_path)
        return PublishResult(candidate, False, failure.audit, failure.witness)


def session_summary_publish(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Publish the session summary when it passes its audits; return the candidate.

    The outcome, with the failed audit and an offending key, is kept as ``session_summary_audit``.
    """
    store = job_store(spark, "session_summary", tables)
    result = publish_session_summary(store, channels(spark, data_dir), times(spark, data_dir))
    witness = None if result.witness is None else {k: str(v) for k, v in result.witness.items()}
    outcome = [(result.published, result.failed_audit, witness)]
    store.replace("session_summary_audit", spark.createDataFrame(
        outcome, "published boolean, failed_audit string, witness map<string,string>"))
    if not result.published:
        log.warning("session_summary not published: audit %s failed, witness %s", result.failed_audit, witness)
    return result.candidate


# ---------------------------------------------------------------- CSV loads


FILES_SCHEMA = "file_path string, kind string, status string, first_bad_line bigint, bad_lines bigint"


@dataclass
class LoadResult:
    loaded: DataFrame
    failed: DataFrame
    tables: dict[str, DataFrame]


# Hidden subfolder of each appended folder, listing the files whose rows it holds.
# Table reads skip it (names starting with "_" are not data); it appears with the data.
LOADED_FILES = "_loaded_files"


def loaded_files(store: TableStore, kind: str) -> DataFrame:
    """Files whose rows a raw table holds. Its first folder is the table before any load."""
    records = [f"{folder}/{LOADED_FILES}" for folder in store.folders(kind)[1:]]
    if not records:
        return store.spark.createDataFrame([], FILES_SCHEMA)
    return store.spark.read.schema(FILES_SCHEMA).parquet(*records)


def _append_to_raw_tables(store: TableStore, kinds: list[str], new_rows: dict, verdicts: DataFrame, note: str) -> None:
    """Write the new rows of each raw table with the list of their files, then add them.

    Rows and list appear together, so if a run stops between two tables, the next
    run skips exactly the files whose rows landed. Failed files are not listed:
    the next load tries them again. A table without new files is left alone.
    """
    paths = {}
    for kind in kinds:
        files = verdicts.where((F.col("kind") == kind) & (F.col("status") == "loaded"))
        if files.isEmpty():
            continue
        paths[kind] = store.write_candidate(kind, new_rows[kind])
        files.write.mode("errorifexists").parquet(f"{paths[kind]}/{LOADED_FILES}")
    for kind, path in paths.items():
        store.publish_path(kind, path, note, append=True)


def _ensure_raw_tables(store: TableStore) -> None:
    store.ensure(landed_csv.CHANNEL_KIND, store.spark.createDataFrame([], SESSION_CHANNEL_SCHEMA))
    store.ensure(landed_csv.TIME_KIND, store.spark.createDataFrame([], SESSION_TIME_SCHEMA))


def load_session_files(store: TableStore, landed: DataFrame, kinds: list[str] | None = None) -> LoadResult:
    """Bulk-load landed session CSV files into the raw session tables.

    Each file loads all or nothing, and files whose rows a table already holds are
    skipped, so a rerun adds nothing. Failed files are tried and reported again by
    every load until they are corrected. The verdict on each file stays in the store
    as ``file_verdicts``. A load writes its new rows only.
    """
    spark = store.spark
    kinds = kinds or [landed_csv.CHANNEL_KIND, landed_csv.TIME_KIND]
    _ensure_raw_tables(store)
    seen = loaded_files(store, kinds[0]).select("file_path")
    for kind in kinds[1:]:
        seen = seen.unionByName(loaded_files(store, kind).select("file_path"))

    new_files = landed.where(landed_csv.file_kind(F.col("file_path")).isin(*kinds)).join(seen, "file_path", "left_anti")
    # The lines are split once; the per-file verdicts and the accepted rows both
    # read the persisted result (recomputed from the landed lines if a block is lost).
    parsed = landed_csv.parse_lines(new_files).persist()
    verdicts = landed_csv.file_verdicts(parsed).select(
        "file_path",
        "kind",
        F.when(F.col("bad_lines") > 0, "failed").otherwise("loaded").alias("status"),
        "first_bad_line",
        "bad_lines",
    )
    verdicts = store.replace("file_verdicts", verdicts, note="csv load")
    rows_path = store.write_candidate("loaded_rows", landed_csv.accepted_rows(parsed, landed_csv.file_verdicts(parsed)))
    parsed.unpersist()
    rows = spark.read.schema(landed_csv.LOADED_SCHEMA).parquet(rows_path)

    columns = {landed_csv.CHANNEL_KIND: ["userid", "sessionid", "channel"], landed_csv.TIME_KIND: ["sessionid", "ts"]}
    new_rows = {kind: rows.where(F.col("table_name") == kind).select(*columns[kind]) for kind in kinds}
    _append_to_raw_tables(store, kinds, new_rows, verdicts, "csv load")
    return LoadResult(rows, verdicts.where(F.col("status") == "failed"), {
        landed_csv.CHANNEL_KIND: store.read(landed_csv.CHANNEL_KIND),
        landed_csv.TIME_KIND: store.read(landed_csv.TIME_KIND),
    })


def _seeded_store(spark: SparkSession, data_dir: str, label: str, tables: str | None) -> TableStore:
    """A store whose raw session tables start as the stored ones, unless it has them already."""
    store = job_store(spark, label, tables)
    for kind, table in ((landed_csv.CHANNEL_KIND, "session_channels"), (landed_csv.TIME_KIND, "session_times")):
        if not store.exists(kind):
            store.adopt(kind, table_path(data_dir, table))
    return store


def session_csv_load(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Load every landed session CSV file into the raw tables; return the rows this run loaded."""
    store = _seeded_store(spark, data_dir, "session_csv_load", tables)
    result = load_session_files(store, read_table(spark, data_dir, "landed_csv"))
    return result.loaded


def copy_session_times(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Append landed session-time files to the time table; return the table after."""
    store = _seeded_store(spark, data_dir, "copy_into", tables)
    result = load_session_files(store, read_table(spark, data_dir, "landed_csv"), [landed_csv.TIME_KIND])
    return result.tables[landed_csv.TIME_KIND]


def strict_channel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of landed channel CSV files that pass a strict read, with their line numbers."""
    rows, _ = landed_csv.strict_scan(read_table(spark, data_dir, "landed_csv"), landed_csv.CHANNEL_KIND)
    return rows.select("file_path", "line_no", "userid", "sessionid", "channel")


def rejected_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed session CSV files a strict load rejects, with their first bad line."""
    _, failed = landed_csv.strict_scan(read_table(spark, data_dir, "landed_csv"))
    return failed


def distinct_users_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per channel value, within 5% relative error."""
    from tidewater.operators import sketches

    return sketches.approx_distinct(channels(spark, data_dir), ["channel"], "userid", "users")


def load_stage_files(store: TableStore, stage_dir: str, layout: str = "{stage}/{kind}") -> LoadResult:
    """Load the CSV files of a stage folder (by default ``<stage>/user_session_channel/...``
    and ``<stage>/session_timestamp/...``; ``layout`` names each kind's folder) into
    the raw tables, each file all or nothing and never twice; each table switches
    together with its record of files. Files already loaded are not read again."""
    spark = store.spark
    kinds = [landed_csv.CHANNEL_KIND, landed_csv.TIME_KIND]
    _ensure_raw_tables(store)
    schemas = {landed_csv.CHANNEL_KIND: SESSION_CHANNEL_SCHEMA, landed_csv.TIME_KIND: SESSION_TIME_SCHEMA}
    loaded, new_rows, verdict_frames = [], {}, []
    for kind in kinds:
        kind_dir = layout.format(stage=stage_dir.rstrip("/"), kind=kind)
        rows, failed, parsed = csv_files.strict_load(spark, kind_dir, schemas[kind], loaded_files(store, kind))
        rows_path = store.write_candidate(f"{kind}_loaded", rows)
        failed_path = store.write_candidate(f"{kind}_failed", failed.select("file_path", "bad_lines"))
        parsed.unpersist()
        fresh_rows = spark.read.schema(f"file_path string, {schemas[kind]}").parquet(rows_path)
        new_rows[kind] = fresh_rows.drop("file_path")
        loaded.append(fresh_rows.withColumn("table_name", F.lit(kind)))
        verdict_frames.append(fresh_rows.select("file_path").distinct().select(
            "file_path", F.lit(kind).alias("kind"), F.lit("loaded").alias("status"),
            F.lit(None).cast("bigint").alias("first_bad_line"), F.lit(None).cast("bigint").alias("bad_lines")))
        verdict_frames.append(spark.read.schema("file_path string, bad_lines bigint").parquet(failed_path).select(
            "file_path", F.lit(kind).alias("kind"), F.lit("failed").alias("status"),
            F.lit(None).cast("bigint").alias("first_bad_line"), "bad_lines"))
    verdicts = verdict_frames[0]
    for frame in verdict_frames[1:]:
        verdicts = verdicts.unionByName(frame)
    verdicts = store.replace("file_verdicts", verdicts, note="stage load")
    _append_to_raw_tables(store, kinds, new_rows, verdicts, "stage load")
    rows = loaded[0].unionByName(loaded[1], allowMissingColumns=True)
    return LoadResult(rows, verdicts.where(F.col("status") == "failed"), {kind: store.read(kind) for kind in kinds})


# ---------------------------------------------------------------- reference SQL
# Each constant states, in plain SQL over the stored tables, what the job above
# returns; the tests run it on DuckDB and compare.

CHANNEL_PRIMARY_KEY_SQL = """
WITH counts AS (SELECT sessionid, count(*) AS rows FROM session_channels GROUP BY sessionid),
top AS (SELECT * FROM counts ORDER BY rows DESC, sessionid ASC NULLS LAST LIMIT 1)
SELECT top.sessionid, coalesce(top.rows, 0) AS rows, coalesce(top.rows = 1, false) AS passed
FROM (SELECT 1 AS one) AS anchor LEFT JOIN top ON true
"""

REPEATED_SESSION_TIMES_SQL = """
SELECT sessionid, ts, count(*) AS rows FROM session_times GROUP BY sessionid, ts HAVING count(*) > 1
"""

REPEATED_SESSION_TIME_WITNESS_SQL = """
SELECT sessionid, ts FROM session_times GROUP BY sessionid, ts HAVING count(*) > 1
ORDER BY sessionid ASC NULLS LAST, ts ASC NULLS LAST LIMIT 1
"""

REPEATED_CHANNEL_SESSIONS_SQL = """
SELECT sessionid, count(*) AS rows FROM session_channels WHERE sessionid IS NOT NULL
GROUP BY sessionid HAVING count(*) > 1
"""

CHANNEL_ROWS_WITHOUT_SESSION_SQL = """
SELECT userid, sessionid, channel FROM session_channels WHERE sessionid IS NULL
"""

SESSION_TABLE_CONTRACT_SQL = """
SELECT 'user_session_channel.sessionid_length' AS rule, count(*) FILTER (WHERE length(sessionid) > 64) AS violations FROM session_channels
UNION ALL SELECT 'user_session_channel.channel_length', count(*) FILTER (WHERE length(channel) > 64) FROM session_channels
UNION ALL SELECT 'session_timestamp.sessionid_length', count(*) FILTER (WHERE length(sessionid) > 64) FROM session_times
UNION ALL SELECT 'user_session_channel.sessionid_repeated', count(*) FROM
  (SELECT sessionid FROM session_channels WHERE sessionid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'session_timestamp.sessionid_repeated', count(*) FROM
  (SELECT sessionid FROM session_times WHERE sessionid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""

SESSION_ORPHANS_SQL = """
WITH c AS (SELECT DISTINCT sessionid FROM session_channels WHERE sessionid IS NOT NULL),
t AS (SELECT DISTINCT sessionid FROM session_times WHERE sessionid IS NOT NULL)
SELECT sessionid, 'channel_only' AS side FROM c WHERE sessionid NOT IN (SELECT sessionid FROM t)
UNION ALL
SELECT sessionid, 'time_only' FROM t WHERE sessionid NOT IN (SELECT sessionid FROM c)
"""

ROWS_PER_CHANNEL_SQL = "SELECT channel, count(*) AS rows FROM session_channels GROUP BY channel"

HEAVIEST_USER_SQL = """
SELECT userid, count(*) AS rows FROM session_channels WHERE userid IS NOT NULL
GROUP BY userid ORDER BY rows DESC, userid ASC LIMIT 1
"""

SESSION_SUMMARY_SQL = """
SELECT c.userid, c.sessionid, c.channel, t.ts
FROM session_channels c JOIN session_times t ON c.sessionid = t.sessionid
"""

SESSION_SUMMARY_TESTS_SQL = """
WITH s AS (SELECT c.sessionid FROM session_channels c JOIN session_times t ON c.sessionid = t.sessionid)
SELECT 'unique' AS test, sessionid, count(*) AS rows FROM s WHERE sessionid IS NOT NULL
GROUP BY sessionid HAVING count(*) > 1
"""


def cleaned_channels(channel_rows: DataFrame) -> DataFrame:
    """The channel model: rows with a sessionid, columns in order."""
    return channel_rows.where(F.col("sessionid").isNotNull()).select("userid", "sessionid", "channel")


def cleaned_times(time_rows: DataFrame) -> DataFrame:
    """The session-time model: rows with a sessionid, columns in order."""
    return time_rows.where(F.col("sessionid").isNotNull()).select("sessionid", "ts")


def build_session_summary(store: TableStore, channel_rows: DataFrame, time_rows: DataFrame,
                          name: str = "session_summary") -> tuple[DataFrame, DataFrame, bool]:
    """The layered build: cleaned inputs, the joined summary, then its unique and
    not-null tests; the summary is published only when no test fails.

    Returns (summary as written, failing test rows, published).
    """
    summary = session_summary(cleaned_channels(channel_rows), cleaned_times(time_rows))
    path = store.write_candidate(name, summary)
    written = store.spark.read.schema(summary.schema).parquet(path)
    failures = summary_tests(written)
    passed = not failures.take(1)
    if passed:
        store.publish_path(name, path, "tests passed", summary.schema)
    return written, failures, passed


def session_summary_build(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Run the session summary build with its tests; returns the built summary."""
    store = job_store(spark, "session_summary_build", tables)
    written, _, _ = build_session_summary(store, channels(spark, data_dir), times(spark, data_dir))
    return written
