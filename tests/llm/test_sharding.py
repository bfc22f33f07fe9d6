"""Shards of equal row counts on a ring of hash values."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.sharding import assign_shards, deal, document_shards, ring_owners, write_shards

from .texts import DOCUMENTS, odd_rows


def test_every_row_has_a_slot_of_its_own(spark):
    rows = odd_rows() + [(k, f"text {k}", "en", "web") for k in range(100, 600)] + [(None, f"nameless {k}", "en", "web") for k in range(60)]
    found = document_shards(spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as shard", "2 as cell"), 7).collect()
    expected = sorted(((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows), key=str)
    assert sorted((tuple(r[:3]) for r in found), key=str) == expected
    counts = np.bincount([r.shard for r in found], minlength=7)
    assert len(counts) == 7 and counts.max() - counts.min() <= 1
    for shard in range(7):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(counts[shard]))
    assert document_shards(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    rows = spark.range(40_000)
    for slack, most in ((0.0, 0.2), (0.1, 0.12)):
        before, after = (assign_shards(rows, F.col("id"), n, slack).select("id", F.col("shard").alias(f"of_{n}")) for n in (24, 25))
        moved = before.join(after, "id").where("of_24 <> of_25").count() / 40_000
        assert 0.03 < moved < most, (slack, moved)


def test_rows_of_a_full_shard_go_to_the_next_one():
    owners = np.array([0, 1, 1, 2, 0])
    plan = deal(np.array([5, 1, 0, 0, 3]), owners, np.array([3, 3, 3]))
    assert sorted(plan) == [(0, 0, 3, 0, 0), (0, 3, 5, 1, 1), (1, 0, 1, 1, 0), (4, 0, 3, 2, 0)]
    assert set(ring_owners(24)) == set(range(24))
    assert (ring_owners(24) != ring_owners(25)).mean() < 0.06


def test_written_shards_hold_all_documents(spark, tmp_path):
    rows = odd_rows() + [(k, f"text {k}", "en", "web") for k in range(100, 200)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as slot")
    write_shards(docs, str(tmp_path / "shards"), 4)
    left = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, left.select("doc_id", "text", "lang", "source").collect()), key=str) == sorted(rows, key=str)
    assert {r["count"] for r in left.groupBy("shard").count().collect()} == {len(rows) // 4, len(rows) // 4 + 1} - {0 if len(rows) % 4 else len(rows) // 4 + 1}
