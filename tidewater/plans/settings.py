"""Run settings shared by the batch jobs.

The stored tables were cut on ``RUN_DATE``; jobs default to it so that reruns over
the same tables are repeatable. Pass another ``as_of``/``run_ts`` for other runs.
"""

RUN_DATE = "2026-07-01"
RUN_TS = "2026-07-01 00:00:00"
HISTORY_DATE = "2026-05-31"     # last day of the stored session history
LOOKBACK_DAYS = 365
HORIZON_DAYS = 14
RECENT_BARS = 180
FETCH_DAYS = 420
