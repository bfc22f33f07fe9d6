"""A table stored by month, so that an upsert rewrites only the months it touches.

Daily loads touch a few recent months of a price table that spans years, so a
full rewrite per load would cost the whole table. Here each month's rows live in
their own folder; an upsert reads the touched months (the date filter reaches the
Parquet scan), computes their next contents, writes them to fresh folders, and
then appends one manifest entry per month, which is the step that makes them
visible. An existing unpartitioned dataset can be adopted as the base without
copying: months that were later rewritten are filtered out of it on read.
Only the list of current month folders (one row per month) reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.workspace import new_run_folder

_MANIFEST = "seq bigint, kind string, month string, path string, written_at timestamp_ntz"


# Folder-level column of the month folders; it never appears in the data.
PART = "stored_month"


UNDATED = "undated"


def month_of(date_col: str):
    """The month that a row is stored under; rows without a date have a folder of their own."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(UNDATED))


class MonthlyTable:
    def __init__(self, spark: SparkSession, root: str, date_col: str, schema: str, fresh: bool = False):
        """``fresh`` says the root was just created for this table, so it has no manifest yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_col = date_col
        self.schema = schema
        self._entries: list[tuple[int, str, str | None, str]] | None = [] if fresh else None

    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _load(self) -> list[tuple[int, str, str | None, str]]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema(_MANIFEST).parquet(self._manifest_path()).collect()
                self._entries = sorted((r.seq, r.kind, r.month, r.path) for r in rows)
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._entries = []
        return self._entries

    def _append(self, entries: list[tuple[str, str | None, str]]) -> None:
        seq = max((e[0] for e in self._load()), default=0) + 1
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(seq, kind, month, path, now) for kind, month, path in entries]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(self._manifest_path())
        self._entries = sorted(self._load() + [(seq, k, m, p) for k, m, p in entries])

    def _current(self) -> tuple[str | None, dict[str, str]]:
        base, months = None, {}
        for _, kind, month, path in self._load():
            if kind == "base":
                base, months = path, {}
            else:
                months[month] = path
        return base, months

    def rewritten_months(self) -> list[str]:
        """Months whose rows now live in their own folders rather than in the base."""
        return sorted(self._current()[1])

    def exists(self) -> bool:
        return bool(self._load())

    def adopt(self, path: str) -> None:
        """Use an existing dataset as the table's contents, in place."""
        self._append([("base", None, path)])

    def read(self) -> DataFrame:
        base, months = self._current()
        parts = []
        if base is not None:
            base_rows = self.spark.read.schema(self.schema).parquet(base)
            if months:
                base_rows = base_rows.where(~month_of(self.date_col).isin(list(months)))
            parts.append(base_rows)
        if months:
            parts.append(self.spark.read.schema(self.schema).parquet(*months.values()))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_months(self, months: list[str]) -> DataFrame:
        """Rows of the given months; the date range filter is pushed into the scans."""
        if not months:
            return self.spark.createDataFrame([], self.schema)
        in_range = F.col(self.date_col).isNull() if UNDATED in months else F.lit(False)
        dated = [m for m in months if m != UNDATED]
        if dated:
            last = dt.date.fromisoformat(f"{max(dated)}-01")
            end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            in_range = in_range | ((F.col(self.date_col) >= F.lit(f"{min(dated)}-01").cast("date")) & (
                F.col(self.date_col) < F.lit(end.isoformat()).cast("date")))
        return self.read().where(in_range & month_of(self.date_col).isin(months))

    def upsert(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
               sort_by: list[str] | None = None) -> list[str]:
        """Rewrite the months the batch touches with ``combine(current rows, batch)``.

        ``combine`` must keep every output row in the month of its date (true when
        the date is part of the key) and keep the batch's rows (true for an upsert or
        a merge), so every touched month gets a folder. Rows without a date are kept
        under ``undated``. Months that the batch does not touch keep their files,
        however many months it does touch. With ``sort_by``, each file is sorted by these columns,
        so that reading one of their values skips most row groups. Returns the rewritten months.
        """
        # The batch is computed once: its months and the rewrite both read the persisted
        # rows (a lost block is recomputed from the batch's lineage).
        staged = batch.persist()
        months = sorted(r[0] for r in staged.select(month_of(self.date_col).alias("m")).distinct().collect())
        if not months:
            staged.unpersist()
            return []
        version = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        nxt = combine(self.read_months(months), staged)
        # Rebalance by month: few files per month, while adaptive execution still splits
        # a month that is too large for one task.
        by_month = nxt.withColumn(PART, month_of(self.date_col)).hint("rebalance", PART)
        if sort_by:
            by_month = by_month.sortWithinPartitions(PART, *sort_by)
        by_month.write.mode("errorifexists").partitionBy(PART).parquet(version)
        staged.unpersist()
        self._append([("month", m, f"{version}/{PART}={m}") for m in months])
        return months


def job_monthly_table(spark: SparkSession, label: str, name: str, date_col: str, schema: str, stored: str,
                      tables: str | None = None) -> MonthlyTable:
    """The monthly table ``name`` that a job changes, under ``tables`` or in a folder of this run alone.

    Until a first run has made it, it starts as the dataset at ``stored``.
    """
    table = MonthlyTable(spark, f"{tables or new_run_folder(spark, label)}/{name}", date_col, schema, fresh=not tables)
    if not table.exists():
        table.adopt(stored)
    return table
