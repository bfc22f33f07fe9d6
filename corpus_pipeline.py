"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the table of documents. Every stage is written as Parquet and read
again as the next one's input, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.minhash import row_key, without_near_duplicates
from tidewater.llm.mixing import mix_sources
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_rules import passing_documents
from tidewater.llm.repeats import without_repeats
from tidewater.llm.store import stored
from tidewater.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or far from every language of the corpus.

    Null and blank texts go; repeated rows share one verdict; an empty table stays empty.
    """
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest doc_id.

    Null and blank texts have no group and stay; of repeated rows one stays; an empty table stays empty.
    """
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds; n_chars follows the text.

    No row goes, and null texts stay null. Rows that share a doc_id keep what they have in common.
    """
    left = without_repeats(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives about its share of the words.

    A document comes as often as the mix takes it, to the nearest whole copy. Null and blank texts go;
    rows that share a doc_id are counted each by its own text; an empty table stays empty.
    """
    copies = F.round(F.avg(F.round(F.col("taken") / F.col("size")))).cast("int")
    copies = mix_sources(docs.select(row_key().alias("doc_id"), "source", "text")).where("size > 0") \
        .groupBy(F.col("doc_id").alias("of")).agg(copies.alias("copies"))
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(copies.where("copies > 0"), F.col("row") == F.col("of")) \
        .withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences, related documents side by side.

    Copies of a document go to different sequences. A null text is packed as an empty one.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir`` and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
