"""Passages that repeat themselves at once: runs of words with a period.

Periods are handled by octave, from P words to 2P. For each octave, the parts of a text where every few
words come back within 2P words are cut into overlapping tiles of that scale. Each tile is solved on its
own: Z-functions at boundaries P words apart give how far every period reaches to both sides. The pieces
of a run are then stitched together by document and period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import Words, kept_digests, slices, split_words, windows

REPEATS = 4         # a run holds its period so many times at least
LEAST_WORDS = 6     # and so many words
GRAM = 3            # words that must come back within a period
TILE = 1024         # words of the smallest tile, besides its margins

TILES = "doc_id long, text_key long, octave int, first long, skip int, words array<long>"
PIECES = "doc_id long, text_key long, period long, first long, end long"
RUNS = "array<struct<start:long,length:long,period:long>>"


def _distances(words: Words) -> np.ndarray:
    """Words from each word to the next place in its text where it and the two after it come again; 0 if there is none."""
    key, whole = windows(words, GRAM)
    at = np.flatnonzero(whole)
    packed = words.row[at].astype(np.uint64) << np.uint64(48) | key[at] >> np.uint64(16)
    order = np.argsort(packed)
    same = packed[order][1:] == packed[order][:-1]
    again = order[np.append(same, False) | np.insert(same, 0, False)] if len(at) else order
    again = again[np.lexsort((again, packed[again]))]
    follows = packed[again][1:] == packed[again][:-1]
    distance = np.zeros(len(words.key), np.int64)
    distance[at[again[:-1][follows]]] = (at[again[1:]] - at[again[:-1]])[follows]
    return distance


def _regions(distance: np.ndarray, octave: int) -> Iterator[tuple[int, int]]:
    """Bounds of the parts that may hold runs with a period of this octave.

    In a run with period p, every word but the last ones comes again within p words. Parts that have a
    shorter period nearly throughout hold none: two periods of one passage have a common divisor.
    """
    near = np.flatnonzero((distance > 0) & (distance < 2 * octave))
    cuts = np.flatnonzero(np.diff(near) != 1) + 1
    first, last = near[np.insert(cuts, 0, 0)] if len(near) else near, near[np.append(cuts, len(near)) - 1] if len(near) else near
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a + 1 < max(LEAST_WORDS, REPEATS * octave) - octave - GRAM + 1:
            continue
        part = distance[a:b + 1]
        turns = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        shorter = np.diff(turns)[part[turns[:-1]] < octave]
        if not len(shorter) or len(part) - shorter.max() > octave:
            yield a, b + 2 * octave + GRAM - 1


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            ends = np.cumsum(words.counts)
            distance = _distances(words)
            tiles = []
            octave = 1
            while REPEATS * octave <= words.counts.max():
                core = max(TILE, 4 * octave)
                for first, end in _regions(distance, octave):
                    row = int(words.row[first])
                    end = min(end, int(ends[row]))
                    for begin in range(first, end, core):
                        low, high = max(first, begin - 2 * octave), min(end, begin + core + 4 * octave)
                        tiles.append((row, octave, low - int(ends[row] - words.counts[row]), begin - low, words.key[low:high].view(np.int64)))
                octave *= 2
            if tiles:
                row, octaves, first, skip, keys = zip(*tiles)
                ids = part.select(["doc_id", "text_key"]).take(pa.array(row))
                yield pa.record_batch([*ids.columns, pa.array(octaves, pa.int32()), pa.array(first, pa.int64()),
                                       pa.array(skip, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                                      [field.split()[0] for field in TILES.split(", ")])


def z_function(s: list) -> list[int]:
    """For each place of ``s``, how many items from there on equal those from the start on."""
    z = [len(s)] + [0] * (len(s) - 1)
    left = right = 0
    for i in range(1, len(s)):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < len(s) and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _has_shorter(z: list[int], period: int) -> bool:
    """Whether the first ``period`` items have a shorter period that divides it."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            if z[period // prime] >= period - period // prime:
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def tile_pieces(words: list[int], octave: int, skip: int) -> list[tuple[int, int, int]]:
    """Pieces of runs in a tile, as (period, first word, end), for the periods from ``octave`` to twice as much.

    The boundaries are ``octave`` words apart from ``skip`` on, so each run holds some of them with a
    whole period on their right. Pieces go beyond a boundary by two octaves to the left and four to the right.
    """
    pieces: dict[int, list[list[int]]] = {}
    for at in range(skip, min(len(words) - octave, skip + max(TILE, 4 * octave)), octave):
        right = words[at:at + 4 * octave]
        likely = [p for p in range(octave, min(2 * octave, len(right)))
                  if right[p] == right[0] or at and right[p - 1] == words[at - 1]]
        if not likely:
            continue
        before = words[max(0, at - 2 * octave):at]
        around = before + right[:2 * octave]
        onward, back = z_function(right), z_function(before[::-1] + [None] + around[::-1])
        for p in likely:
            reach = back[1 + len(around) - p]
            if reach + onward[p] >= p and not _has_shorter(onward, p):
                first, end = at - reach, at + p + onward[p]
                known = pieces.setdefault(p, [])
                if known and first + p <= known[-1][1]:
                    known[-1][1] = max(end, known[-1][1])
                else:
                    known.append([first, end])
    return [(p, *piece) for p, known in pieces.items() for piece in known]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text_key, octave, first, skip, words in zip(*map(pa.Array.to_pylist, batch.columns[:5]), batch.column("words")):
            rows += [(doc_id, text_key, p, first + a, first + b) for p, a, b in tile_pieces(words.values.to_pylist(), octave, skip)]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 5], [field.split()[0] for field in PIECES.split(", ")])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all runs: words that repeat with a period, four times or more and over six words or more.

    Takes doc_id (long) and text. A run is as long as it can be, and its period is its shortest. Returns
    one row per run: doc_id, text_key (a hash of the text, as rows may share a doc_id), start (number of
    its first word), length and period, in words. Equal rows give their runs once. Null, blank and short
    texts and an empty table give none. A whole text has to fit one task.
    """
    tiles = _keyed(docs).where("text is not null").mapInArrow(_tiles, TILES)
    key = ["doc_id", "text_key"]
    pieces = tiles.repartition(*key, "octave", "first").mapInArrow(_pieces, PIECES)
    line = Window.partitionBy(*key, "period").orderBy("first", "end")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    whole = pieces.withColumn("opens", F.coalesce((F.col("first") + F.col("period") > reached).cast("int"), F.lit(1))) \
        .withColumn("run", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*key, "period", "run").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    return whole.where(F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period"))) \
        .groupBy(*key, "start", "end").agg(F.min("period").alias("period")) \
        .select(*key, "start", (F.col("end") - F.col("start")).alias("length"), "period")


DIGESTS = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            begins = (np.cumsum(words.counts) - words.counts).tolist()
            kept = np.ones(len(words.key), bool)
            rows = []
            for begin, runs in zip(begins, part.column("runs").to_pylist()):
                runs = sorted((r["start"], r["length"], r["period"]) for r in runs or [])
                for start, length, period in runs:
                    kept[begin + start + period:begin + start + length] = False
                start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
                lines = "".join("%d,%d,%d\n" % run for run in runs)
                rows.append((len(runs), start, length, period, length and 1000 * length // period, hashlib.sha256(lines.encode()).hexdigest()))
            columns = [part.column("doc_id"), *zip(*rows), kept_digests(words, kept)]
            yield pa.record_batch([pa.array(c, pa.string() if k > 5 else pa.int64()) if k else c for k, c in enumerate(columns)],
                                  [field.split()[0] for field in DIGESTS.split(", ")])


def run_digests(docs: DataFrame) -> DataFrame:
    """Count and digest the runs of each text, and what is left when each keeps its first period only.

    Returns one row per input row: doc_id, n_runs; start, length, period and exponent_milli (thousandths
    of a repetition) of the longest run, null without one; runs_sha256, of the lines start,length,period;
    and collapsed_sha256, of the words left, joined by one space. Null and blank texts have no words.
    """
    runs = periodic_runs(docs).groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("key")) \
        .agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    return _keyed(docs).join(runs, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key")), "left") \
        .select("doc_id", "text", "runs").mapInArrow(_digests, DIGESTS)
