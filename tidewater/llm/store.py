"""Intermediate tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.workspace import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread of these files, not the work before them.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
