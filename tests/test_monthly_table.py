"""The month-partitioned table rewrites only the touched months. Rows are made up for the test."""

import datetime as dt

from tidewater.operators import maintenance
from tidewater.sinks.monthly_table import MonthlyTable
from tidewater.workspace import new_run_folder

D = dt.date
SCHEMA = "trade_date date, symbol string, close double"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def upsert(current, batch):
    return maintenance.upsert_delete_insert(current, batch, ["symbol", "trade_date"])


def test_partial_rewrite_and_rerun(spark):
    root = new_run_folder(spark, "monthly")
    base = spark.createDataFrame(
        [(D(2026, 1, 5), "A", 1.0), (D(2026, 2, 5), "A", 2.0), (D(2026, 3, 5), "A", 3.0), (D(2026, 3, 5), "A", 3.0)],
        SCHEMA,
    )
    base_path = f"{root}/base"
    base.write.parquet(base_path)
    table = MonthlyTable(spark, f"{root}/table", "trade_date", SCHEMA)
    table.adopt(base_path)
    batch = spark.createDataFrame([(D(2026, 3, 5), "A", 30.0), (D(2026, 4, 1), "B", 4.0)], SCHEMA)
    assert table.upsert(batch, upsert) == ["2026-03", "2026-04"]
    want = [(D(2026, 1, 5), "A", 1.0), (D(2026, 2, 5), "A", 2.0), (D(2026, 3, 5), "A", 30.0), (D(2026, 4, 1), "B", 4.0)]
    assert rows(table.read()) == want
    assert table.rewritten_months() == ["2026-03", "2026-04"]
    table.upsert(batch, upsert)
    assert rows(table.read()) == want
    reopened = MonthlyTable(spark, f"{root}/table", "trade_date", SCHEMA)
    assert rows(reopened.read()) == want
    assert rows(reopened.read_months(["2026-02"])) == [(D(2026, 2, 5), "A", 2.0)]


def test_a_batch_over_many_months_leaves_the_others_alone(spark):
    root = new_run_folder(spark, "monthly_many")
    months = [D(2022 + k // 12, k % 12 + 1, 5) for k in range(42)]
    table = MonthlyTable(spark, f"{root}/table", "trade_date", SCHEMA, fresh=True)
    table.upsert(spark.createDataFrame([(day, "A", 1.0) for day in months], SCHEMA), upsert)
    before = {f for f in table.read().inputFiles() if "2022-01" in f or "2025-06" in f}
    assert len(table.upsert(spark.createDataFrame([(day, "A", 2.0) for day in months[1:-1]], SCHEMA), upsert)) == 40
    assert len(before) == 2 and before <= set(table.read().inputFiles())
    assert rows(table.read()) == [(day, "A", 1.0 if day in (months[0], months[-1]) else 2.0) for day in months]


def test_rows_without_a_date_are_kept(spark):
    root = new_run_folder(spark, "monthly_undated")
    spark.createDataFrame([(None, "A", 1.0), (D(2026, 2, 5), "A", 2.0)], SCHEMA).write.parquet(f"{root}/base")
    table = MonthlyTable(spark, f"{root}/table", "trade_date", SCHEMA, fresh=True)
    table.adopt(f"{root}/base")
    batch = spark.createDataFrame([(None, "B", 3.0), (D(2026, 4, 5), "B", 4.0)], SCHEMA)
    assert table.upsert(batch, upsert) == ["2026-04", "undated"]
    assert {tuple(r) for r in table.read().collect()} == {
        (None, "A", 1.0), (None, "B", 3.0), (D(2026, 2, 5), "A", 2.0), (D(2026, 4, 5), "B", 4.0)}


def test_daily_fetch_merges_equal_one_replay(spark, sf_dir):
    from pyspark.sql import functions as F

    from tests.compare import rows_of_spark
    from tidewater.plans import feed

    lines = spark.read.parquet(f"{sf_dir}/bar_feed.parquet")
    cut = lines.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    per_fetch = lines.groupBy("fetch_id").agg(F.max("fetched_at").alias("at"))
    early = lines.join(per_fetch.where(F.col("at") <= cut).select("fetch_id"), "fetch_id", "left_semi")
    late = lines.join(per_fetch.where(F.col("at") > cut).select("fetch_id"), "fetch_id", "left_semi")
    schema = "symbol string, trade_datetime timestamp_ntz, open double, high double, low double, close double, " \
             "volume bigint, load_ts timestamp_ntz"
    table = MonthlyTable(spark, new_run_folder(spark, "daily_recent"), "trade_datetime", schema, fresh=True)
    feed.merge_fetches_into(table, early)
    months = feed.merge_fetches_into(table, late)
    assert months
    assert rows_of_spark(table.read()) == rows_of_spark(feed.replay_recent_fetches(lines))
