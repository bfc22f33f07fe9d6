"""The command-line runner resolves jobs and writes their results."""

import subprocess

import pytest

from tidewater.__main__ import main, resolve
from tidewater.plans import prices


def test_resolve_jobs():
    assert resolve("prices.latest_bar_per_symbol") is prices.latest_bar_per_symbol
    with pytest.raises(SystemExit):
        resolve("prices.no_such_job")


def test_main_writes_parquet(spark, sf_dir):
    out = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    main(["prices.repeated_price_keys", sf_dir, "--out", f"{out}/result"])
    assert spark.read.parquet(f"{out}/result").columns == ["symbol", "trade_date", "rows"]


def test_runs_share_their_tables(spark, sf_dir):
    out = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    for run in ("first", "second"):
        main(["sessions.session_csv_load", sf_dir, "--tables", f"{out}/tables", "--out", f"{out}/{run}"])
    assert spark.read.parquet(f"{out}/first").count() > 0
    assert spark.read.parquet(f"{out}/second").count() == 0


def test_the_run_date_is_a_setting(spark, sf_dir):
    out = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    main(["prices.within_lookback", sf_dir, "--as-of", "2026-07-01", "--out", f"{out}/then"])
    main(["prices.within_lookback", sf_dir, "--as-of", "2040-01-01", "--out", f"{out}/later"])
    assert spark.read.parquet(f"{out}/then").count() > 0 and spark.read.parquet(f"{out}/later").count() == 0
    with pytest.raises(SystemExit):
        main(["prices.within_lookback", sf_dir, "--tables", f"{out}/tables"])
