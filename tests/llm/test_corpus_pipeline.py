"""The pipeline, stage by stage, over odd documents."""

import random

import pytest

import corpus_pipeline
from tidewater.llm.minhash import near_duplicates
from tidewater.llm.repeats import repeat_digests

from .texts import DOCUMENTS, odd_rows, sentence, words


@pytest.fixture(scope="module")
def docs(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    rows = [(1000 + k, *r[1:]) for k, r in enumerate(table.where("length(text) > 600").orderBy("doc_id").limit(300).collect())]
    rows += [(2000 + k, rows[k][1], "en", "web") for k in range(5)]
    return spark.createDataFrame(rows + odd_rows(), DOCUMENTS).selectExpr(
        "*", "length(text) as n_chars", "1 as copies", "2 as `of`", "3 as copy", "4 as kept", "5 as starts", "6 as doc")


def test_every_stage_keeps_the_columns(spark, docs):
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, "")
        assert after.columns == docs.columns and after.count() > 0, name
        assert stage(spark, docs.limit(0), "").count() == 0, name
        before = spark.createDataFrame(after.collect(), docs.schema)
    assert {p.doc_id for p in corpus_pipeline.pack_sequences(spark, before, "").collect()} == {r.doc_id for r in before.collect()}


def test_near_duplicates_leave_one(spark, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    ids = {r.doc_id for r in left.collect()}
    assert not ids & {2, *range(2000, 2005)} and {1, 3, 4, None} <= ids
    assert near_duplicates(left.where("doc_id is not null")).where("not kept").count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    rng = random.Random(11)
    a, b, c, d = (" ".join(sentence(rng, 80)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b + " end"), (None, c), (None, c), (None, c + " end"), (3, d), (None, d), (4, ""), (4, "")]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], DOCUMENTS)
    left = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, a), (1, b), (None, c), (3, d), (4, ""), (4, "")], key=str)


def test_no_passage_stays_twice(spark, docs):
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.count() == docs.count()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left.collect())
    assert repeat_digests(docs).where("n_removed > 0").count() > 0


def test_copies_follow_the_mix(spark, docs):
    docs = docs.where("doc_id >= 1000")
    sizes = [(r.source, len(words(r.text))) for r in docs.collect()]
    mixed = sum(len(words(r.text)) for r in corpus_pipeline.mix_by_source(spark, docs, "").collect())
    assert abs(mixed - 1.5 * sum(n for _, n in sizes)) <= len({s for s, _ in sizes}) * max(n for _, n in sizes)


def test_the_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
