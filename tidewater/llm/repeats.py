"""Removing passages that an earlier document already holds, by doubling repeated windows.

Windows of half the length are matched first. Only those that occur in two documents or more are
extended to the full length, and only full windows that also start in a document with a smaller
doc_id are removed. Half windows are chosen by content: every full window names the one with the
smallest hash inside it, so equal passages name equal half windows, and two of nine positions are
shuffled instead of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import Words, kept_digests, mix, slices, split_words, windows
from tidewater.sources.tables import read_table

CANDIDATES = "half int, doc_id long, at int, fulls array<int>, decided boolean"


def _candidates(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Half windows of each text, each with the full windows around it that name it.

    A full window that several texts of a batch share is sent once, for the smallest doc_id; for the
    others it is decided here, so a passage in very many texts makes few rows with its key. Windows that
    follow each other and have the same key share a row.
    """
    half = max(length // 2, 1)
    reach = length - half + 1
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            key, whole = windows(words, length)
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            small = windows(words, half)[0]
            chosen = at + sliding_window_view(small, reach)[at].argmin(1)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            doc = ids[words.row[at]]
            order = np.lexsort((words.row[at], doc, key[at]))
            same = key[at][order][1:] == key[at][order][:-1]
            again = np.concatenate([[False], same & (words.row[at][order][1:] == words.row[at][order][:-1])])
            leads = np.concatenate([[True], ~same])
            first, decided = np.zeros(len(at), bool), np.zeros(len(at), bool)
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(at)), 0))
            later = doc[order] != doc[order][lead]
            first[order[~again]] = True
            decided[order[~again & later]] = True

            within = at - np.concatenate([[0], np.cumsum(words.counts)])[words.row[at]]
            spread = mix(doc.astype(np.uint64))     # decided ones go by document: those have much in common and take little room
            for named, picked, known in [(small[chosen], first & ~decided, False), (spread, decided, True)]:
                sent = np.flatnonzero(picked)
                if not len(sent):
                    continue
                new = np.flatnonzero((np.diff(named[sent]) != 0) | (np.diff(at[sent]) != 1)) + 1
                runs = np.concatenate([[0], new, [len(sent)]])
                heads = sent[runs[:-1]]
                yield pa.record_batch({
                    "half": pa.array(named[heads].astype(np.uint32).view(np.int32)),
                    "doc_id": pa.array(doc[heads], pa.int64()),
                    "at": pa.array(within[heads], pa.int32()),
                    "fulls": pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(key[at[sent]].astype(np.uint32).view(np.int32))),
                    "decided": pa.array(np.full(len(heads), known)),
                })


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Windows that also start in a document with a smaller doc_id, as (doc_id, at: word number, full: hash).

    A window that a document holds several times is given by its first start there. Rows that share a
    doc_id share these windows too; the hash tells which row a word number belongs to.
    """
    found = docs.where("doc_id is not null and text is not null").select("doc_id", "text") \
        .mapInArrow(partial(_candidates, length=length), CANDIDATES)
    halves = Window.partitionBy("half")
    repeated = found.withColumn("low", F.min("doc_id").over(halves)).withColumn("high", F.max("doc_id").over(halves)) \
        .where("decided or low < high")
    fulls = repeated.select("half", "doc_id", "at", "decided", F.posexplode("fulls").alias("step", "full"))
    holder = F.min(F.when(~F.col("decided"), F.col("doc_id"))).over(Window.partitionBy("half", "full"))
    return fulls.withColumn("holder", holder).where("decided or doc_id > holder") \
        .select("doc_id", (F.col("at") + F.col("step")).alias("at"), "full")


def _removed(words: Words, starts: pa.Array, length: int) -> np.ndarray:
    """Mark the words that the given windows cover, at every place of the same text with equal words.

    A start holds the number of the window's first word and, in its low 32 bits, the window's hash. Starts
    of other rows with the same doc_id don't fit this row's words and are passed over.
    """
    lists = starts.fill_null([]) if starts.null_count else starts
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    gone = np.zeros(len(words.key) + 1, np.int64)
    if offsets[-1]:
        row = np.repeat(np.arange(len(lists)), np.diff(offsets))
        key, whole = windows(words, length)
        named = key.astype(np.uint32)
        key = mix(key + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        starts = lists.flatten().to_numpy()
        own = starts >> 32 < words.counts[row]
        row, starts = row[own], starts[own]
        at = (starts >> 32) + (np.cumsum(words.counts) - words.counts)[row]
        at = at[whole[at] & (named[at] == starts.astype(np.uint32))]
        hit = np.flatnonzero(np.isin(key, key[at]) & whole)
        np.add.at(gone, hit, 1)
        np.add.at(gone, hit + length, -1)
    return np.cumsum(gone[:-1]) > 0


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            gone = _removed(words, part.column("starts"), length)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(np.bincount(words.row[gone], minlength=part.num_rows), pa.int64()),
                "kept_sha256": pa.array(kept_digests(words, ~gone), pa.string()),
            })


def _rewritten(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            gone = np.flatnonzero(_removed(words, part.column(part.num_columns - 1), length))
            texts = part.column("text")
            if len(gone):
                lengths = np.array([len(x) for x in (t.as_buffer() or b"" for t in texts)], np.int64)
                ends = np.cumsum(lengths)
                after = np.minimum(np.append(words.start, len(words.data))[gone + 1], ends[words.row[gone]])
                change = np.zeros(len(words.data) + 1, np.int32)
                np.add.at(change, words.start[gone], 1)
                np.add.at(change, after, -1)
                keep = np.cumsum(change[:-1]) == 0
                ends = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
                data = pa.py_buffer(words.data[keep].tobytes())
                rest = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32).tobytes()), data)
                texts = pa.compute.if_else(texts.is_null(), pa.scalar(None, pa.string()), rest)
            names = part.schema.names[:-1]
            yield pa.record_batch([texts if n == "text" else part.column(n) for n in names], names)


def _with_starts(docs: DataFrame, length: int, name: str = "starts") -> DataFrame:
    start = F.expr("shiftleft(bigint(at), 32) | (bigint(full) & 4294967295)")
    starts = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(start).alias(name))
    return docs.join(starts, "doc_id", "left")


def repeat_digests(docs: DataFrame, length: int = 13) -> DataFrame:
    """Count and digest what is left of each text without passages that an earlier document holds.

    Removes each word that is covered by a window of ``length`` words whose words also start, in the
    same order, in a document with a smaller doc_id; windows are judged on the input. Returns per row:
    doc_id, n_words, n_removed and kept_sha256, the digest of the kept words joined by one space. Null
    and blank texts have no words and the digest of the empty string. Rows that share a doc_id never
    remove each other's words, a row without doc_id loses none, and an empty table gives no rows.
    """
    return _with_starts(docs.select(F.col("doc_id").cast("long"), "text"), length) \
        .mapInArrow(partial(_digests, length=length), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """The same rows and columns, with those words and the white space after them cut from ``text``.

    Rows are treated as in :func:`repeat_digests`; a null text stays null.
    """
    name = "_".join(["starts", *docs.columns])      # longer than, so different from, every column
    marked = _with_starts(docs, length, name).select(*docs.columns, name)
    return marked.mapInArrow(partial(_rewritten, length=length), docs.schema)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without 13-word passages that an earlier one holds."""
    return repeat_digests(read_table(spark, data_dir, "documents"))
