"""Strict loading of CSV files from a stage folder with Spark's CSV reader.

Each file has one header line and columns in table order; fields may be quoted,
with doubled quotes inside. Spark parses in PERMISSIVE mode and puts every line
that does not fit the schema (wrong field count, a value that does not read)
into a corrupt-record column; a file with any such line loads nothing. The
verdict is a per-file partial aggregate, and the rows of good files are kept by
a semi join, so no file has to fit in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAD = "_bad_line"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def new_files(spark: SparkSession, path: str, loaded: DataFrame) -> list[str]:
    """Paths of the files under ``path`` whose ``file_path`` is not in ``loaded``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    fresh = files.select("path", F.col("_metadata.file_path").alias("file_path")).join(loaded, "file_path", "left_anti")
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path) for r in fresh.select("path").collect()]


def read_stage(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Every line of the CSV files under ``path`` with its file, text kept exactly."""
    if not path:
        return spark.createDataFrame([], f"{schema}, {BAD} string, file_path string")
    return (
        spark.read.schema(f"{schema}, {BAD} string")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BAD)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumn("file_path", F.col("_metadata.file_path"))
    )


def strict_load(spark: SparkSession, path: str, schema: str,
                loaded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows of files without a bad line, failed files with their bad-line count,
    the parsed lines), leaving out the files in ``loaded``.

    The parsed lines are persisted with every column, as Spark requires before the
    corrupt-record column is queried on its own; otherwise column pruning could
    skip parsing a value and hide a bad line. Unpersist them once the results are
    written (a lost block is re-parsed from the files).
    """
    lines = read_stage(spark, new_files(spark, path, loaded), schema).persist()
    columns = [c for c in lines.columns if c not in (BAD, "file_path")]
    bad = F.col(BAD).isNotNull()
    verdicts = lines.groupBy("file_path").agg(
        F.count_if(bad).alias("bad_lines"), F.min(F.col(BAD)).alias("a_bad_line")
    )
    good = verdicts.where(F.col("bad_lines") == 0).select("file_path")
    rows = lines.join(good, "file_path", "left_semi").select("file_path", *columns)
    return rows, verdicts.where(F.col("bad_lines") > 0), lines
