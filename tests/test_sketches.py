"""The approximate aggregates stay within their stated bounds on the stored tables."""

import math

from tests import brute
from tidewater.plans import prices, sessions


def test_distinct_users_within_five_percent(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        exact = brute.table(data_dir, "session_channels")
        got = {r.channel: r.users for r in sessions.distinct_users_per_channel(spark, data_dir).collect()}
        want = exact.groupby("channel", dropna=False).userid.nunique().to_dict()
        want = {None if (isinstance(k, float) and math.isnan(k)) else k: v for k, v in want.items()}
        assert set(got) == set(want)
        for channel, n in want.items():
            assert abs(got[channel] - n) <= 0.05 * n, (channel, got[channel], n)


def test_close_quantiles_within_rank_tolerance(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        p = brute.table(data_dir, "prices").dropna(subset=["close"])
        got = {r.symbol: r for r in prices.close_quantiles(spark, data_dir).collect()}
        assert set(got) == set(p.symbol.dropna().unique()) | ({None} if p.symbol.isna().any() else set())
        for symbol, closes in p.groupby("symbol").close:
            values = sorted(closes)
            n = len(values)
            for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
                value = getattr(got[symbol], name)
                exact_rank = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1, (symbol, name)
