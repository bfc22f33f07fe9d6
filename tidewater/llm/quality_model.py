"""A quality classifier on learned subword vectors.

A text is the average of the vectors of its words, of its 3- and 5-byte strings and of the mark for a
word said twice in a row, each looked up in a hashed table; a softmax layer on that average gives the label. Vectors and layer are trained
together by stochastic gradient descent in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, slices, split_words, text_bytes
from tidewater.sources.tables import read_table

BUCKETS = 1 << 16
WIDTH = 8
GRAMS = (3, 5)
REPEATED = 0        # bucket of all pairs of equal neighbouring words; each such pair counts several times,
REPEAT_WEIGHT = 8   # about as often as the byte strings of a word
SAMPLE = 4000       # labelled documents to learn from, at most
EPOCHS = 6
RATE = 0.5
THRESHOLD = 0.3
BLOCK = 1 << 20


def _buckets(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every word and byte string of the texts, a block at a time."""
    texts = part.column("text")
    words = split_words(texts)
    yield words.row, (mix(words.key + np.uint64(1)) >> np.uint64(48)).astype(np.int64)
    again = np.flatnonzero((words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])) + 1
    yield np.repeat(words.row[again], REPEAT_WEIGHT), np.full(len(again) * REPEAT_WEIGHT, REPEATED, np.int64)
    data, offsets = text_bytes(texts)
    for size in GRAMS:
        for a in range(0, len(data), BLOCK):
            near = data[a:a + BLOCK + size - 1].astype(np.uint32)
            n = len(near) - size + 1
            if n <= 0:
                continue
            key = np.full(n, size, np.uint32)
            for k in range(size):
                key = key * np.uint32(0x01000193) ^ near[k:k + n]
            row = np.repeat(np.arange(part.num_rows), np.diff(np.clip(offsets, a, a + n)))
            whole = offsets[row + 1] - np.arange(a, a + n) >= size
            yield row[whole], (key[whole] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of each labelled text and their shares: what training needs, bounded by BUCKETS."""
    for batch in batches:
        for k in range(batch.num_rows):
            part = batch.slice(k, 1)
            counts = sum((np.bincount(bucket, minlength=BUCKETS) for _, bucket in _buckets(part)), np.zeros(BUCKETS, np.int64))
            used = np.flatnonzero(counts)
            yield pa.record_batch({"quality": part.column("quality").cast(pa.int32()),
                                   "buckets": pa.array([used.astype("<u2").tobytes()]),
                                   "shares": pa.array([(counts[used] / max(1, counts.sum())).astype("<f4").tobytes()])})


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Learn the vectors and the softmax layer; return each bucket's weight for label 1, and the bias.

    Both labels' outputs are linear in the average vector, so vector times layer folds into a single
    number per bucket. Without examples every text scores one half.
    """
    rng = np.random.default_rng(5)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            label, used, shares = examples[k]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = shares @ vectors[used]
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            wrong = out / out.sum()
            wrong[label] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= rate * wrong
            vectors[used] -= rate * len(used) ** 0.5 * shares[:, None] * back
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def _scores(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=BLOCK):
            sums, counts = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for row, bucket in _buckets(part):
                sums += np.bincount(row, weights[bucket], part.num_rows)
                counts += np.bincount(row, minlength=part.num_rows)
            score = 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + bias, -500, 500)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                                   "score": pa.array(score), "predicted": pa.array((score >= THRESHOLD).astype(np.int32))})


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, sample: int = SAMPLE) -> DataFrame:
    """Score every whole text with a model learned from labelled documents.

    Takes documents (doc_id: long, text) and labels (doc_id, quality: 0 or 1; other values are not
    used). Documents whose crc32(doc_id as text) leaves the remainder ``held`` by ``folds`` are never
    learned from. Of the others, up to ``sample`` labelled ones are taken by a hash of their doc_id.
    Returns per row: doc_id, held_out, score (0 to 1, higher for label 1) and predicted (score of at
    least 0.3). Null and empty texts get the score of the bias alone; repeated rows are scored alike.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    chosen = labels.where("doc_id is not null and quality in (0, 1)").where(remainder != held) \
        .select(F.col("doc_id").cast("long"), "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("quality", "text") \
        .mapInArrow(_features, "quality int, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (bytes(r.buckets), r.quality))
    weights, bias = train([(r.quality, np.frombuffer(r.buckets, "<u2"), np.frombuffer(r.shares, "<f4")) for r in rows])
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(remainder == held, F.lit(False)).alias("held_out"), "text") \
        .mapInArrow(partial(_scores, weights=weights, bias=bias),
                    "doc_id long, held_out boolean, score double, predicted int")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
