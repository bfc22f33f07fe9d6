"""Run one job from the command line.

    python -m tidewater forecasting.price_forecast /data/tables --out /data/out/final
    python -m tidewater sessions.session_csv_load /data/tables --tables /data/warehouse
    python -m tidewater feed.close_revisions /data/tables --show 20

The job is ``<module>.<function>`` from ``tidewater.plans`` or
``tidewater.streaming``, a function of (spark, data_dir) returning a DataFrame.
Without ``--out`` the first rows are shown. Jobs that maintain tables keep them
under ``--tables``, where the next run finds them. Dated jobs run for today
unless ``--as-of`` names another day.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from tidewater.session import build_session

PACKAGES = ("tidewater.plans", "tidewater.streaming")


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        function = getattr(module, function_name, None)
        if callable(function):
            return function
    raise SystemExit(f"unknown job {job!r}; use <module>.<function> from {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. forecasting.price_forecast")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--tables", help="folder of the tables the job maintains (default: a new one per run)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="the day to run for, as YYYY-MM-DD (default: today)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    now = dt.datetime.now().replace(microsecond=0)
    if args.as_of:
        now = dt.datetime.combine(args.as_of, dt.time())
    settings = {"as_of": str(now.date()), "run_ts": str(now)}
    if args.tables:
        settings["tables"] = args.tables
    accepted = inspect.signature(job).parameters
    if args.tables and "tables" not in accepted:
        parser.error(f"{args.job} keeps no tables of its own")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **{name: value for name, value in settings.items() if name in accepted})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
