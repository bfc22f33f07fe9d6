"""What the jobs leave behind for the next run: stored tables, reports, and files that stay as they are."""

import glob

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of_spark
from tidewater.operators import history as rules
from tidewater.plans import feed, forecasting, header_exports, history, nightly, prices, recent_bars
from tidewater.sinks import job_store
from tidewater.sinks.history_store import HistoryStore


@pytest.mark.parametrize("job", [nightly.nightly_market_run, recent_bars.recent_bars_daily_merge, header_exports.two_header_bars_upsert,
                                 history.session_history_next_run, prices.repaired_price_table])
def test_a_second_run_gives_the_same_table(spark, sf_dir, tmp_path, job):
    first = rows_of_spark(job(spark, sf_dir, tables=str(tmp_path)))
    assert first and rows_of_spark(job(spark, sf_dir, tables=str(tmp_path))) == first


def test_a_run_stopped_between_two_tables_is_mended_by_the_next(spark, sf_dir, tmp_path, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    expected = rows_of_spark(nightly.nightly_market_run(spark, sf_dir))
    monkeypatch.setattr(forecasting, "merge_forecasts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_market_run(spark, sf_dir, tables=str(tmp_path))
    monkeypatch.undo()
    assert rows_of_spark(nightly.nightly_market_run(spark, sf_dir, tables=str(tmp_path))) == expected
    report = {r.measure: r.value for r in job_store(spark, "", str(tmp_path)).read("nightly_report").collect()}
    assert report["rows_loaded"] == feed.feed_merge_batch(spark.read.parquet(f"{sf_dir}/daily_fetches.parquet")).count()
    assert report["price_rows"] >= spark.read.parquet(f"{sf_dir}/prices.parquet").count()


def test_closed_versions_keep_their_files(spark, sf_dir, tmp_path):
    history.session_history_next_run(spark, sf_dir, tables=str(tmp_path))
    store = HistoryStore(spark, f"{tmp_path}/session_versions", rules.HISTORY_SCHEMA)
    assert [e.closed_path for e in store.entries()][0] == f"{sf_dir}/session_versions.parquet"
    before = spark.read.parquet(f"{sf_dir}/session_versions.parquet")
    report = job_store(spark, "", str(tmp_path)).read("history_report").first()
    assert store.closed_versions().count() == before.where("valid_to is not null").count() + report.closed
    assert store.read().count() == before.count() + report.opened


def test_one_symbol_lies_in_few_row_groups(spark, sf_dir, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")        # else a table this small is one file
    prices.repaired_price_table(spark, sf_dir, tables=str(tmp_path))
    spark.conf.set(setting, "true")
    groups = [pq.ParquetFile(f).metadata.row_group(0).column(1).statistics for f in glob.glob(f"{tmp_path}/prices/v-*/*.parquet")]
    assert len(groups) > 3 and sum(g.min <= "QXA" <= g.max for g in groups) <= 2
