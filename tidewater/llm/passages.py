"""Repeated passages by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: in every run of words long enough
to matter, the one whose next words hash lowest. Equal passages select equal positions. The kept
suffixes are sorted, neighbours that begin alike are extended to the right and to the left, and
matches of enough words become spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import mix, slices, split_words, windows
from tidewater.sources.tables import read_table

LEAST_WORDS = 50
GROUP = 2000        # suffixes that begin alike are sorted together up to about this number; more are dealt into
                    # random groups of that size, whose windows are then compared with the other groups'

SPANS = "key long, doc_id long, first_word int, end_word int, other long"


def _selected(batches: Iterator[pa.RecordBatch], least: int, context: bool) -> Iterator[pa.RecordBatch]:
    """Selected suffixes of each text; with ``context`` also the words around those wanted."""
    half = least // 2
    reach = least - half + 1
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            words = split_words(part.column("text"))
            whole = windows(words, least)[1]
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            key = windows(words, half)[0]
            at = np.unique(at + sliding_window_view(key, reach)[at].argmin(1))
            first = (np.cumsum(words.counts) - words.counts)[words.row[at]]
            last = first + words.counts[words.row[at]]
            columns = {"doc_id": part.column("doc_id").take(pa.array(words.row[at])),
                       "at": pa.array(at - first, pa.int32()), "start": pa.array(key[at].view(np.int64))}
            if context:
                wanted = part.column("wanted")
                offsets = wanted.offsets.to_numpy() - wanted.offsets[0].as_py()
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                sought = (owner.astype(np.int64) << 32) | wanted.flatten().to_numpy()
                use = np.flatnonzero(np.isin((words.row[at].astype(np.int64) << 32) | (at - first), sought))
                if not len(use):
                    continue
                at, first, last = at[use], first[use], last[use]
                short = words.key.astype(np.uint32).view(np.int32)
                left, right = np.minimum(at - first, least - half), np.minimum(last - at, least)
                lists = {}
                for name, size, step, origin in (("before", left, -1, at - 1), ("after", right, 1, at)):
                    ends = np.cumsum(size)
                    inside = np.arange(ends[-1]) - np.repeat(ends - size, size)
                    lists[name] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                           pa.array(short[np.repeat(origin, size) + step * inside]))
                columns = {name: values.take(pa.array(use)) for name, values in columns.items()} | lists
            yield pa.record_batch(columns)


def _prefix_keys(lists: pa.Array, width: int) -> np.ndarray:
    """Hash of the first 0 to ``width`` words of each list; prefixes longer than a list differ from all others."""
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    size = np.diff(offsets)
    rows = np.tile(np.arange(1 << 40, (1 << 40) + len(size), dtype=np.uint64)[:, None], (1, width))
    rows[np.arange(width) < size[:, None]] = lists.flatten().to_numpy().view(np.uint32)
    keys = np.ones((width + 1, len(size)), np.uint64)
    for k in range(width):
        keys[k + 1] = mix(keys[k] * np.uint64(31) + rows[:, k])
    return keys


def _matches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Spans around suffixes that begin alike.

    For each number of words to the left, sort the suffixes by those words and by as many to the right
    as make up ``least``; equal neighbours of different documents match there. The matches of a suffix
    all hold its first word, so together they are one span.

    Of suffixes dealt into several groups, the windows that found no match here follow without ``other``,
    and for each one that did, the smallest document's; equal windows of other groups have the same key.
    """
    kept = None
    for batch in itertools.chain(batches, [None]):
        parts = [*(kept.to_batches() if kept is not None else []), *([batch] if batch is not None else [])]
        if not sum(part.num_rows for part in parts):
            continue
        table = pa.Table.from_batches(parts).combine_chunks()
        start = table.column("start").to_numpy()
        whole = len(start) if batch is None else int(np.argmax(start == start[-1]))
        kept, table, start = table.slice(whole), table.slice(0, whole), start[:whole].view(np.uint64)
        if not whole:
            continue
        table = table.combine_chunks()
        ids, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
        reach = least - least // 2
        before = _prefix_keys(table.column("before").chunk(0), reach)
        after = _prefix_keys(table.column("after").chunk(0), least)
        most, fewest = np.full(whole, -1), np.full(whole, least + 1)
        other = np.full(whole, np.iinfo(np.int64).max)
        dealt = table.column("groups").to_numpy() > 1
        words_before, words_after = (pa.compute.list_value_length(table.column(name)).to_numpy() for name in ("before", "after"))
        for left in range(reach + 1):
            key = mix(mix(start + before[left]) + after[least - left])
            order = np.lexsort((ids, key))
            runs = np.concatenate([[0], np.flatnonzero(np.diff(key[order])) + 1])
            low, high = np.minimum.reduceat(ids[order], runs), np.maximum.reduceat(ids[order], runs)
            length = np.diff(runs, append=whole)
            found = np.repeat(low < high, length)
            rows = order[found]
            most[rows] = left
            fewest[rows] = np.minimum(fewest[rows], left)
            low, high = np.repeat(low, length)[found], np.repeat(high, length)[found]
            other[rows] = np.minimum(other[rows], np.where(low == ids[rows], high, low))
            sent = ~found
            sent[runs] = True
            sent = order[sent]
            sent = sent[dealt[sent] & (words_before[sent] >= left) & (words_after[sent] >= least - left)]
            if len(sent):
                window = mix(mix(before[left][sent] + np.uint64(left)) + after[least - left][sent])
                yield _spans(window, ids[sent], at[sent] - left, at[sent] - left + least, None)
        rows = np.flatnonzero(most >= 0)
        own = mix(mix(ids[rows].astype(np.uint64)) + at[rows].astype(np.uint64))
        yield _spans(own, ids[rows], at[rows] - most[rows], at[rows] + least - fewest[rows], other[rows])


def _spans(key: np.ndarray, ids: np.ndarray, first: np.ndarray, end: np.ndarray, other: np.ndarray | None) -> pa.RecordBatch:
    return pa.record_batch({
        "key": pa.array(key.view(np.int64)), "doc_id": ids, "first_word": first.astype(np.int32), "end_word": end.astype(np.int32),
        "other": pa.nulls(len(ids), pa.int64()) if other is None else pa.array(other)})


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find passages of at least ``least_words`` words that occur in more than one document.

    Takes doc_id (long) and text. Returns one row per maximal span: doc_id, first_word (number of its
    first word in the document), n_words, other_doc_id (another document that shares a part of it, with a
    smaller doc_id if there is one) and earlier (whether it has the smaller doc_id, so that this copy is
    the one to drop). Passages that overlap or touch in a document are one span. Repeats within one document, null, short and
    blank texts, rows without doc_id and an empty table give no rows; rows that repeat a doc_id count once.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    starts = stored(docs.mapInArrow(partial(_selected, least=least_words, context=False), "doc_id long, at int, start long"), "suffixes")
    shared = stored(starts.groupBy("start").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                                 F.count("*").alias("n"))
                    .where("low < high").select("start", F.ceil(F.col("n") / GROUP).cast("int").alias("groups")), "shared")
    wanted = starts.join(shared, "start", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("wanted"))
    suffixes = docs.join(wanted, "doc_id").mapInArrow(
        partial(_selected, least=least_words, context=True),
        "doc_id long, at int, start long, before array<int>, after array<int>")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("doc_id"), F.col("groups"))
    dealt = suffixes.join(shared, "start").withColumn("start", F.xxhash64("start", group))
    spans = dealt.repartition(parts, "start").sortWithinPartitions("start") \
        .mapInArrow(partial(_matches, least=least_words), SPANS)
    same = Window.partitionBy("key")
    spans = spans.withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same)) \
        .where("other is not null or low < high") \
        .withColumn("other", F.expr("coalesce(other, if(low < doc_id, low, high))"))
    spans = spans.groupBy("doc_id", "first_word", "end_word").agg(F.min("other").alias("other"))
    line = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(1)))
    return opened.withColumn("span", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("doc_id", "span").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                                       F.min("other").alias("other_doc_id")) \
        .select("doc_id", "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_doc_id",
                (F.col("other_doc_id") < F.col("doc_id")).alias("earlier"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
