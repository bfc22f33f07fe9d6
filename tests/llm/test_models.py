"""The trained models: gradients, held-out accuracy and odd rows."""

import zlib

import numpy as np
import pytest

from tidewater.llm.languages import gradients, identify_languages, new_weights
from tidewater.llm.quality_model import score_quality

from .texts import DOCUMENTS, odd_rows


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    chars, truth = rng.integers(0, 256, (9, 5)), np.array([0, 2, 1, 2, 0])
    w = {name: value.astype(np.float64) for name, value in new_weights(3).items()}
    _, grad = gradients(w, chars, truth)
    for name, value in w.items():
        place = np.unravel_index(int(np.abs(grad[name]).argmax()), value.shape)
        step = 1e-5
        value[place] += step
        up, _ = gradients(w, chars, truth)
        value[place] -= 2 * step
        down, _ = gradients(w, chars, truth)
        value[place] += step
        assert (up - down) / (2 * step) == pytest.approx(grad[name][place], rel=1e-3, abs=1e-8), name


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.where("lang is not null and text is not null").select("doc_id", "lang").collect()}
    found = identify_languages(docs).collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert np.mean(held) > 0.95


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows() + [(50, "123 !?", "en", None)], DOCUMENTS).selectExpr("*", "1 as turn", "2 as held_out")
    found = identify_languages(docs).collect()
    assert len(found) == len(odd_rows()) + 1
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {None, 3, 4, 5, 50}
    assert identify_languages(docs.limit(0)).count() == 0
    unlabelled = identify_languages(docs.withColumn("lang", docs.lang.substr(0, 0)).selectExpr("doc_id", "text", "nullif(lang, '') as lang"))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}


def rank_quality(scores, labels):
    """Chance that a document labelled 1 scores above one labelled 0."""
    good, bad = (np.array([s for s, y in zip(scores, labels) if y == k]) for k in (1, 0))
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


def test_quality_of_held_out_documents(spark, sf_dir):
    root = sf_dir.replace("sf0.01", "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.where("quality in (0, 1)").collect()}
    found = score_quality(docs, labels).collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert rank_quality([r.score for r in held], [truth[r.doc_id] for r in held]) > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), DOCUMENTS).selectExpr("*", "1 as quality", "2 as held_out")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (7, None), (8, 5), (None, 1), (11, 0), (99, 1)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(odd_rows()) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (3, 4)}) == 1
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
