"""Jobs without reference SQL, checked against plain-Python versions over the stored tables."""

from collections import Counter

import pytest

from tests import brute
from tests.compare import _norm
from tidewater.plans import history, sessions, wide


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df):
    return bag(df.collect())


def check(got, want):
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )


DATASETS = ["sf", "odd"]


@pytest.fixture(params=DATASETS)
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_csv_strict_scan(spark, data_dir):
    rows, _ = brute.load_landed(data_dir, ("user_session_channel",))
    want = bag([(r[1], r[2], r[3], r[4], r[5]) for r in rows])
    check(spark_bag(sessions.strict_channel_scan(spark, data_dir)), want)


def test_csv_bad_files(spark, data_dir):
    _, bad = brute.load_landed(data_dir)
    want = bag([(p, k, first, n) for p, (k, first, n) in bad.items()])
    check(spark_bag(sessions.rejected_csv_files(spark, data_dir)), want)


def test_session_csv_load(spark, data_dir):
    rows, _ = brute.load_landed(data_dir)
    check(spark_bag(sessions.session_csv_load(spark, data_dir)), bag(rows))


def test_copy_into(spark, data_dir):
    rows, _ = brute.load_landed(data_dir, ("session_timestamp",))
    stored = brute.table(data_dir, "session_times")
    want = bag([(s, None if t is None or str(t) == "NaT" else t.to_pydatetime()) for s, t in
                zip(stored.sessionid, stored.ts)] + [(r[4], r[6]) for r in rows])
    check(spark_bag(sessions.copy_session_times(spark, data_dir)), want)


def test_wide_to_long(spark, data_dir):
    check(spark_bag(wide.long_bars(spark, data_dir)), bag(brute.wide_long(data_dir)))


def test_adj_close_fallback(spark, data_dir):
    rows = brute.wide_long(data_dir)
    has_adj = {(r[0], r[3]) for r in rows if r[8] is not None}
    want = [(r[0], r[1], r[3], r[7], r[8] if (r[0], r[3]) in has_adj else r[7]) for r in rows]
    check(spark_bag(wide.filled_adjusted_close(spark, data_dir)), bag(want))


def test_wide_batch_clean(spark, data_dir):
    want = [(r[0], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for r in brute.wide_clean(data_dir)]
    check(spark_bag(wide.cleaned_batches(spark, data_dir)), bag(want))


def test_wide_bars_upsert(spark, data_dir):
    import datetime as dt

    batch = brute.wide_clean(data_dir)
    newest = {}
    for r in sorted(batch, key=lambda r: r[0]):
        newest[(r[3], r[2])] = r
    prices = brute.table(data_dir, "prices")
    run_ts = dt.datetime(2026, 7, 1)
    want = []
    for r in prices.itertuples(index=False):
        if (r.symbol, r.trade_date) not in newest:
            volume = None if r.volume is None or r.volume != r.volume else int(r.volume)
            want.append((*tuple(r)[:7], volume, r.load_ts))
    for (sym, day), r in newest.items():
        want.append((day, sym, r[4], r[5], r[6], r[7], r[8], r[9], run_ts))
    got = spark_bag(wide.wide_bars_upsert(spark, data_dir))
    check(got, bag([tuple(None if (isinstance(v, float) and v != v) or v is pd_nat() else v for v in w)
                    for w in want]))


def pd_nat():
    import pandas as pd

    return pd.NaT


@pytest.mark.parametrize("hard_deletes", [True, False])
def test_snapshot_history(spark, data_dir, hard_deletes):
    versions = brute.history(data_dir, hard_deletes)
    cols = ["userid", "sessionid", "channel", "ts", "valid_from", "valid_to"]
    want = bag([tuple(v[c] for c in cols) for v in versions])
    job = history.session_history if hard_deletes else history.timestamp_snapshot
    check(spark_bag(job(spark, data_dir)), want)
    if hard_deletes:
        closed = bag([(v["sessionid"], v["valid_from"], v["valid_to"], v["closed_by_run"])
                      for v in versions if v["closed_by_run"] is not None])
        check(spark_bag(history.hard_deleted_versions(spark, data_dir)), closed)


def test_watched_fetch_window(spark, data_dir):
    import datetime as dt
    import json as js

    lists = brute.table(data_dir, "watchlists")
    watched = set()
    for text in lists.symbols:
        try:
            items = js.loads(text)
            items = items if isinstance(items, list) else text.split(",")
        except ValueError:
            items = text.split(",")
        watched |= {s.strip().upper() for s in items if s.strip()}
    start, end = dt.date(2025, 7, 1), dt.date(2026, 7, 1)
    want = [r for r in brute.wide_long(data_dir) if r[3] in watched and start <= r[2] < end]
    check(spark_bag(wide.watched_fetch_window(spark, data_dir)), bag(want))


def test_session_summary_build(spark, sf_dir):
    from tidewater.sinks import TableStore
    from tidewater.workspace import new_run_folder

    store = TableStore(spark, new_run_folder(spark, "build_test"), fresh=True)
    c = sessions.channels(spark, sf_dir)
    t = sessions.times(spark, sf_dir)
    _, failures, published = sessions.build_session_summary(store, c, t)
    assert published == (failures.count() == 0)
    unique_c = c.dropDuplicates(["sessionid"])
    unique_t = t.dropDuplicates(["sessionid"])
    _, failures, published = sessions.build_session_summary(store, unique_c, unique_t)
    assert published and failures.count() == 0 and store.read("session_summary").count() > 0


@pytest.mark.parametrize("hard_deletes", [True, False])
def test_replay_equals_run_by_run(spark, data_dir, hard_deletes):
    from tidewater.operators import history as history_ops
    from tidewater.sinks import TableStore
    from tidewater.workspace import new_run_folder

    runs_df = spark.read.parquet(f"{data_dir}/summary_runs.parquet")
    store = TableStore(spark, new_run_folder(spark, "replay_check"), fresh=True)
    looped, _ = history.build_history(store, runs_df, hard_deletes=hard_deletes)
    check(spark_bag(history_ops.replay_history(runs_df, hard_deletes)), spark_bag(looped))


def test_wide_fetch_report(spark, data_dir):
    from collections import Counter as C

    written = C(r[0] for r in brute.wide_clean(data_dir))
    read = brute.table(data_dir, "wide_bars").groupby("fetch_id").size().to_dict()
    want = [(f, n, written.get(f, 0)) for f, n in read.items()]
    check(spark_bag(wide.wide_fetch_report(spark, data_dir)), bag(want))


def test_recent_fetch_rejections(spark, sf_dir):
    # Copies of a line are identical in these tables, so any copy stands for the line.
    import datetime as dt
    import math
    from collections import Counter as C

    from tidewater.plans import feed

    lines = brute.table(sf_dir, "bar_feed").drop_duplicates(["fetch_id", "line_no"])
    want = []
    for fetch_id, rows in lines.groupby("fetch_id"):
        parsed = []
        for r in rows.itertuples():
            try:
                ts = dt.datetime.fromisoformat(r.bar_time[:19].replace("T", " ")) if isinstance(r.bar_time, str) else None
            except ValueError:
                ts = None
            if ts is not None:
                parsed.append((ts, r.line_no, r))
        top = sorted(parsed, key=lambda x: (x[0], x[1]), reverse=True)[:180]
        complete = [(r.symbol.strip().upper(), ts) for ts, _, r in top
                    if all(v is not None and not math.isnan(v) for v in (r.open, r.high, r.low, r.close, r.volume))]
        repeated = sum(n for n in C(complete).values() if n > 1)
        if repeated:
            want.append((fetch_id, repeated))
    check(spark_bag(feed.rejected_recent_fetches(spark, sf_dir)), bag(want))


def test_history_store_rerun_changes_nothing(spark, sf_dir):
    from tidewater.operators import history as history_ops
    from tidewater.sinks.history_store import HistoryStore
    from tidewater.workspace import new_run_folder

    runs = spark.read.parquet(f"{sf_dir}/summary_runs.parquet")
    store = HistoryStore(spark, new_run_folder(spark, "history_rerun"), history_ops.HISTORY_SCHEMA)
    first, report = history.build_history(store, runs.where("run_id <= 3"))
    assert [r["status"] for r in report] == ["applied"] * 3
    final, report = history.build_history(store, runs)
    assert [r["status"] for r in report][:3] == ["already applied"] * 3
    again, report = history.build_history(HistoryStore(spark, store.root, history_ops.HISTORY_SCHEMA), runs)
    assert all(r["status"] != "applied" for r in report)
    check(spark_bag(again), spark_bag(final))
    check(spark_bag(final), spark_bag(history_ops.replay_history(runs, True)))
