"""Type-2 history stored as append-only closed versions plus the current open versions.

A closed version never changes again, so each run appends the versions it closed
and rewrites only the open ones; both folders of a run become visible together
when the run's manifest entry is appended. The cost of a run follows the open
versions and the changes, not the whole history. The manifest (one row per
applied run) also makes a rerun of an applied run a no-op.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

_MANIFEST = "seq bigint, run_id bigint, closed_path string, open_path string, written_at timestamp_ntz"


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._entries: list | None = None

    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def entries(self) -> list:
        if self._entries is None:
            try:
                self._entries = sorted(self.spark.read.schema(_MANIFEST).parquet(self._manifest()).collect())
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._entries = []
        return self._entries

    def applied_runs(self) -> set[int]:
        return {e.run_id for e in self.entries()}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def open_versions(self) -> DataFrame:
        entries = self.entries()
        return self._read([entries[-1].open_path] if entries else []).where("valid_to is null")

    def closed_versions(self) -> DataFrame:
        return self._read([e.closed_path for e in self.entries()]).where("valid_to is not null")

    def read(self) -> DataFrame:
        return self.closed_versions().unionByName(self.open_versions())

    def record_run(self, run_id: int, newly_closed: DataFrame, still_open: DataFrame) -> None:
        """Write a run's closed and open versions, then publish both in one step."""
        run_folder = f"{self.root}/run-{run_id}-{uuid.uuid4().hex[:12]}"
        newly_closed.write.mode("errorifexists").parquet(f"{run_folder}/closed")
        still_open.write.mode("errorifexists").parquet(f"{run_folder}/open")
        self._append(run_id, f"{run_folder}/closed", f"{run_folder}/open")

    def adopt(self, path: str) -> None:
        """Start from a history stored elsewhere: its closed versions stay in their files."""
        self._append(None, path, path)

    def _append(self, run_id: int | None, closed: str, open_: str) -> None:
        row = (len(self.entries()) + 1, run_id, closed, open_, dt.datetime.now().replace(microsecond=0))
        self.spark.createDataFrame([row], _MANIFEST).coalesce(1).write.mode("append").parquet(self._manifest())
        fields = ["seq", "run_id", "closed_path", "open_path", "written_at"]
        self._entries = self.entries() + [Row(**dict(zip(fields, row)))]
