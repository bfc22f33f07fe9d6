"""Versioned Parquet tables that change in one visible step.

Parquet has no ``MERGE``, ``DELETE`` or in-place overwrite, and overwriting a
path that the query itself reads destroys the input. So every change writes the
table's next contents to a fresh version folder, and only then is that version
made current by appending one row to the table's manifest. Readers take the
newest manifest entry, so they see either the old or the new version, never a
half-written one, and a failed job leaves the current version untouched. Old
versions are kept. Appended rows go to a folder of their own that joins the
current version, so an append costs what it adds. The store assumes one writer
per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.workspace import new_run_folder

_MANIFEST_SCHEMA = "seq bigint, version string, published_at timestamp_ntz, note string, appends boolean"


class AuditFailed(RuntimeError):
    """A candidate failed an audit; the live table was not changed."""

    def __init__(self, table: str, audit: str, witness: dict | None, candidate_path: str | None = None):
        super().__init__(f"{table}: audit {audit} failed, witness {witness}")
        self.table = table
        self.audit = audit
        self.witness = witness
        self.candidate_path = candidate_path


class TableStore:
    """Named tables under one root folder, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` says the root was just created for this run, so no table exists yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        # (seq, folders, schema) of the tables this store has written. Others are looked up
        # each time, as another store may have changed them.
        self._written: dict[str, tuple[int, list[str], object]] = {}

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def _manifest(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path(name))
        except Exception as err:  # the manifest folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _current(self, name: str) -> tuple[int, list[str], object] | None:
        """The last entry's number, the folders of the current version and their schema if known."""
        if name in self._written:
            return self._written[name]
        manifest = None if self.fresh else self._manifest(name)
        if manifest is None:
            return None
        replaced = manifest.where("appends is not true").agg(F.max("seq")).first()[0]
        if replaced is None:
            return None
        entries = manifest.where(F.col("seq") >= replaced).orderBy("seq").select("seq", "version").collect()
        return entries[-1].seq, [e.version for e in entries], None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def folders(self, name: str) -> list[str]:
        """Folders that make up the current version: the last replacement, then what was appended."""
        current = self._current(name)
        return [] if current is None else current[1]

    def read(self, name: str) -> DataFrame:
        current = self._current(name)
        if current is None:
            raise KeyError(f"table {name} has no published version under {self.root}")
        _, folders, schema = current
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def write_candidate(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a fresh version folder without publishing it."""
        path = f"{self.root}/{name}/v-{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish_path(self, name: str, path: str, note: str = "", schema=None, append: bool = False) -> None:
        """Make an already written folder the current version, or with ``append`` a part of it:
        the one visible step.

        ``path`` may also be an existing dataset outside the store (see :meth:`adopt`).
        """
        seq, folders, known = self._current(name) or (0, [], None)
        entry = self.spark.createDataFrame(
            [(seq + 1, path, dt.datetime.now().replace(microsecond=0), note, append)], _MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path(name))
        self._written[name] = (seq + 1, [*folders, path], known or schema) if append else (seq + 1, [path], schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        audits: list[tuple[str, Callable[[DataFrame], dict | None]]] | None = None,
        note: str = "",
    ) -> DataFrame:
        """Write the next contents, run the audits on what was written, then publish.

        Each audit takes the written DataFrame and returns ``None`` when it passes,
        or a witness dict. The first failure raises :class:`AuditFailed` and the
        current version stays as it was. Returns the written version.
        """
        path = self.write_candidate(name, df)
        written = self.spark.read.schema(df.schema).parquet(path)
        for audit_name, audit in audits or []:
            witness = audit(written)
            if witness is not None:
                raise AuditFailed(name, audit_name, witness, path)
        self.publish_path(name, path, note, df.schema)
        return written

    def adopt(self, name: str, path: str, note: str = "adopted") -> DataFrame:
        """Start a table from an existing dataset without copying it."""
        df = self.spark.read.parquet(path)
        self.publish_path(name, path, note, df.schema)
        return df

    def reset(self, name: str, schema: str) -> DataFrame:
        """Replace a table with an empty one of the given schema (old versions are kept)."""
        return self.replace(name, self.spark.createDataFrame([], schema), note="reset")

    def ensure(self, name: str, empty: DataFrame) -> DataFrame:
        """Create a table from a typed empty frame unless it exists; keep its rows."""
        if not self.exists(name):
            return self.replace(name, empty.limit(0), note="created")
        return self.read(name)


def job_store(spark: SparkSession, label: str, tables: str | None = None) -> TableStore:
    """The store a job writes to: ``tables``, which later runs find again, or a folder of this run alone."""
    return TableStore(spark, tables) if tables else TableStore(spark, new_run_folder(spark, label), fresh=True)
