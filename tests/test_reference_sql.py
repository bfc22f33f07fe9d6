"""Each job compared with its reference SQL on DuckDB, over the stored tables."""

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import activity, backtest, feed, forecasting, header_exports, history, market, nightly, prices, recent_bars, sessions, wide

CASES = [
    (sessions.audit_channel_primary_key, sessions.CHANNEL_PRIMARY_KEY_SQL),
    (sessions.repeated_session_times, sessions.REPEATED_SESSION_TIMES_SQL),
    (sessions.repeated_session_time_witness, sessions.REPEATED_SESSION_TIME_WITNESS_SQL),
    (sessions.repeated_channel_sessions, sessions.REPEATED_CHANNEL_SESSIONS_SQL),
    (sessions.channel_rows_without_session, sessions.CHANNEL_ROWS_WITHOUT_SESSION_SQL),
    (sessions.session_table_contract, sessions.SESSION_TABLE_CONTRACT_SQL),
    (sessions.session_orphans, sessions.SESSION_ORPHANS_SQL),
    (sessions.rows_per_channel, sessions.ROWS_PER_CHANNEL_SQL),
    (sessions.heaviest_user, sessions.HEAVIEST_USER_SQL),
    (sessions.session_summary_publish, sessions.SESSION_SUMMARY_SQL),
    (sessions.session_summary_tests, sessions.SESSION_SUMMARY_TESTS_SQL),
    (prices.repeated_price_keys, prices.REPEATED_PRICE_KEYS_SQL),
    (prices.recent_trading_days, prices.RECENT_TRADING_DAYS_SQL),
    (prices.within_lookback, prices.WITHIN_LOOKBACK_SQL),
    (prices.latest_bar_per_symbol, prices.LATEST_BAR_SQL),
    (prices.price_table_contract, prices.PRICE_TABLE_CONTRACT_SQL),
    (prices.watched_prices, prices.WATCHED_PRICES_SQL),
    (forecasting.training_rows, forecasting.TRAINING_ROWS_SQL),
    (forecasting.drift_fit, forecasting.DRIFT_FIT_SQL),
    (forecasting.unfittable_series, forecasting.UNFITTABLE_SERIES_SQL),
    (forecasting.drift_predictions, forecasting.DRIFT_PREDICTIONS_SQL),
    (forecasting.linear_trend_predictions, forecasting.LINEAR_TREND_SQL),
    (forecasting.stored_forecast_accuracy, forecasting.FORECAST_ACCURACY_SQL),
    (forecasting.forecast_collisions, forecasting.FORECAST_COLLISIONS_SQL),
    (forecasting.unknown_watchlist_symbols, forecasting.UNKNOWN_WATCHLIST_SYMBOLS_SQL),
    (forecasting.watchlist_symbols, forecasting.WATCHLIST_SYMBOLS_SQL),
    (forecasting.training_readiness, forecasting.TRAINING_READINESS_SQL),
    (forecasting.per_watchlist_forecasts, forecasting.PER_WATCHLIST_SQL),
    (forecasting.forecast_merge, forecasting.FORECAST_MERGE_SQL),
    (forecasting.publish_final_prices_forecast, forecasting.FINAL_PRICES_FORECAST_SQL),
    (forecasting.price_forecast, forecasting.PRICE_FORECAST_SQL),
    (feed.parsed_bar_times, feed.PARSED_BAR_TIMES_SQL),
    (feed.quarantined_bar_times, feed.QUARANTINED_BAR_TIMES_SQL),
    (feed.symbol_spellings, feed.SYMBOL_SPELLINGS_SQL),
    (feed.duplicate_deliveries, feed.DUPLICATE_DELIVERIES_SQL),
    (feed.first_bar_per_day, feed.FIRST_BAR_PER_DAY_SQL),
    (feed.fetch_counts, feed.FETCH_COUNTS_SQL),
    (feed.close_revisions, feed.CLOSE_REVISIONS_SQL),
    (feed.feed_price_disagreements, feed.FEED_PRICE_DISAGREEMENTS_SQL),
    (feed.prices_without_feed, feed.PRICES_WITHOUT_FEED_SQL),
    (feed.price_feed_key_status, feed.PRICE_FEED_KEY_STATUS_SQL),
    (feed.feed_merge_prices, feed.FEED_MERGE_PRICES_SQL),
    (feed.recent_bars_merge, feed.RECENT_BARS_SQL),
    (feed.watched_symbol_bars, feed.WATCHED_SYMBOL_BARS_SQL),
    (sessions.session_summary_build, sessions.SESSION_SUMMARY_SQL),
    (wide.long_bars, wide.LONG_BARS_SQL),
    (backtest.forecast_backtest, backtest.FORECAST_BACKTEST_SQL),
    (nightly.nightly_market_run, nightly.NIGHTLY_MARKET_RUN_SQL),
    (header_exports.two_header_bars_upsert, header_exports.TWO_HEADER_BARS_SQL),
    (history.session_history_next_run, history.NEXT_RUN_SQL),
    (prices.repaired_price_table, prices.PRICE_TABLE_REPAIR_SQL),
    (forecasting.chosen_forecasts, forecasting.FORECAST_CHOICE_SQL),
    (activity.monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL),
    (activity.user_retention, activity.USER_RETENTION_SQL),
    (activity.channel_attribution, activity.CHANNEL_ATTRIBUTION_SQL),
    (recent_bars.recent_bars_daily_merge, recent_bars.RECENT_BARS_DAILY_MERGE_SQL),
    (recent_bars.recent_bars_load_report, recent_bars.RECENT_BARS_LOAD_REPORT_SQL),
    (recent_bars.recent_bars_gaps, recent_bars.RECENT_BARS_GAPS_SQL),
    (market.consolidated_prices, market.CONSOLIDATED_PRICES_SQL),
    (market.price_indicators, market.PRICE_INDICATORS_SQL),
    (market.watchlist_index, market.WATCHLIST_INDEX_SQL),
    (activity.session_history_by_day, activity.SESSION_HISTORY_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, data_dir), duck(data_dir), sql)
