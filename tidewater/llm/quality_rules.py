"""Quality rules: simple counts, and how far a text's letters and words are from its language.

Each language with enough words has two reference distributions, counted over all its documents: of
character classes, and of its common words. A document is compared with every reference by
Jensen-Shannon distance, and the nearest language counts, whatever the document's label. Only a
document labelled with a language that has no reference is judged by its counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import SPACES, Words, slices, split_words, windows
from tidewater.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
COMMON_SHARE = 0.004        # a common word makes up this share of its language's words: at most 250 of them
LANGUAGE_WORDS = 10_000     # words that give a stable reference: chance moves it by a distance of about 0.03
MIN_WORDS = 50              # shorter texts fail
REPEAT_PERCENT = 50         # so do texts with a larger share of their words in repeated 3-word windows
MAX_CHAR_DISTANCE = 0.2     # largest distance of character classes to the nearest language
MAX_WORD_DISTANCE = 0.25    # largest distance of common words in a long text; n words may add 1 / sqrt(n) by chance

# Character classes by byte: white space, lower case, upper case, digits, sentence marks, symbols,
# other ASCII, and the first bytes of other characters. Later bytes of a character count nothing.
CLASSES = 8
_CLASS = np.full(256, 6, np.uint8)
_CLASS[list(SPACES)] = 0
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASS[[ord(c) for c in SYMBOLS]] = 5
_CLASS[0xC0:] = 7
_CLASS[0x80:0xC0] = CLASSES

COUNTS = "lang string, word boolean, key long, n long"
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, char_distance double, word_distance double, kept boolean")


def _class_counts(words: Words, lengths: np.ndarray) -> np.ndarray:
    row = np.repeat(np.arange(len(lengths)), lengths)
    cells = row * (CLASSES + 1) + _CLASS[words.data]
    return np.bincount(cells, minlength=len(lengths) * (CLASSES + 1)).reshape(-1, CLASSES + 1)[:, :CLASSES]


def _lengths(texts: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and character classes per language, summed over each batch."""
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            words = split_words(part.column("text"), lower=True)
            lang = part.column("lang").dictionary_encode()
            code = lang.indices.to_numpy(zero_copy_only=False)
            classes = _class_counts(words, _lengths(part.column("text")))
            for k, name in enumerate(lang.dictionary.to_pylist()):
                keys, counts = np.unique(words.key[code[words.row] == k], return_counts=True)
                if len(keys):
                    sums = classes[code == k].sum(0)
                    yield pa.record_batch({
                        "lang": pa.array([name] * (len(keys) + CLASSES)),
                        "word": pa.array(np.arange(len(keys) + CLASSES) >= CLASSES),
                        "key": pa.array(np.concatenate([np.arange(CLASSES), keys.view(np.int64)])),
                        "n": pa.array(np.concatenate([sums, counts]), pa.int64()),
                    })


def language_references(docs: DataFrame) -> dict[str, np.ndarray]:
    """Reference distributions of the languages with LANGUAGE_WORDS words or more.

    Returns the names of these ``langs``, their shares of the character classes (``chars``, a row per
    language) and their word shares. A language's words are split into its own common words, words
    common only in other languages, and all others, so that more languages don't blur its reference:
    ``groups`` holds the sums of the three. ``common`` are the sorted keys of all common words; those
    from ``first[k]`` to ``first[k + 1]`` in ``owner`` and ``share`` are the languages of word k and its
    share there. At most 250 words of a language reach the driver, whatever the size of the corpus.
    """
    totals = stored(docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_totals, COUNTS)
                    .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    sizes = totals.where("word").groupBy("lang").agg(F.sum("n").alias("words")).where(F.col("words") >= LANGUAGE_WORDS)
    totals = totals.join(F.broadcast(sizes), "lang")
    found = totals.where(~F.col("word") | (F.col("n") >= COMMON_SHARE * F.col("words"))).collect()
    langs = sorted({r.lang for r in found})
    line = {lang: k for k, lang in enumerate(langs)}
    own = sorted((r.key % 2**64, line[r.lang], r.n / r.words) for r in found if r.word)
    common, first = np.unique(np.array([key for key, _, _ in own], np.uint64), return_index=True)
    chars, groups = np.zeros((len(langs), CLASSES)), np.zeros((len(langs), 3))
    for r in found:
        if not r.word:
            chars[line[r.lang], r.key] = r.n
    for _, k, share in own:
        groups[k, 0] += share
    keys = docs.sparkSession.createDataFrame([(key,) for key in common.view(np.int64).tolist()], "key long")
    for r in totals.where("word").join(F.broadcast(keys), "key", "left_semi").groupBy("lang") \
            .agg((F.sum("n") / F.first("words")).alias("share")).collect():
        groups[line[r.lang], 1] = max(0, r.share - groups[line[r.lang], 0])
    groups[:, 2] = np.maximum(0, 1 - groups.sum(1))
    return {"langs": np.array(langs, object), "chars": chars / np.maximum(chars.sum(1, keepdims=True), 1), "groups": groups,
            "common": common, "first": np.append(first, len(own)), "owner": np.array([k for _, k, _ in own], np.int64),
            "share": np.array([share for _, _, share in own], np.float64)}


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each pair of shares adds to the Jensen-Shannon divergence of their distributions."""
    weighted = lambda x: x * np.log2(np.where(x > 0, x, 1))
    return (weighted(p) + weighted(q)) / 2 - weighted((p + q) / 2)


def _word_distances(words: Words, groups: np.ndarray, common: np.ndarray, first: np.ndarray, owner: np.ndarray,
                    share: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each text's words to each language; only the common words it has are visited."""
    n, langs = len(words.counts), len(groups)
    total = np.maximum(words.counts, 1)
    place = np.searchsorted(common, words.key)
    known = np.append(common, np.uint64(0))[place] == words.key
    known &= place < len(common)
    cells, count = np.unique(words.row[known] * len(common) + place[known], return_counts=True)
    row, word = np.divmod(cells, max(len(common), 1))
    part = count / total[row]
    times = first[word + 1] - first[word]
    at = np.arange(times.sum()) + np.repeat(first[word] - np.cumsum(times) + times, times)
    cell, p, q = np.repeat(row, times) * langs + owner[at], np.repeat(part, times), share[at]
    add = lambda values: np.bincount(cell, values, n * langs).reshape(n, langs)
    in_common = np.bincount(row, part, n)[:, None]
    elsewhere = np.maximum(in_common - add(p), 0)
    others = np.maximum((words.counts / total)[:, None] - in_common, 0)
    # A word that the text lacks adds half its share.
    sums = groups[:, 0] / 2 + add(divergence(p, q) - q / 2) + divergence(elsewhere, groups[:, 1]) + divergence(others, groups[:, 2])
    return np.sqrt(np.clip(sums, 0, 1))


def _repeated_words(words: Words, rows: int) -> np.ndarray:
    """Words of each text that lie in a 3-word window found there at least twice."""
    key, whole = windows(words, 3)
    at = np.flatnonzero(whole)
    packed = words.row[at].astype(np.uint64) << np.uint64(48) | key[at] >> np.uint64(16)
    order = np.argsort(packed)
    same = packed[order][1:] == packed[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words.key), bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return np.bincount(words.row[inside], minlength=rows)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _verdicts(part: pa.RecordBatch, langs: np.ndarray, chars: np.ndarray, **shares: np.ndarray) -> dict[str, np.ndarray]:
    texts, n = part.column("text"), part.num_rows
    words = split_words(texts, lower=True)
    classes = _class_counts(words, _lengths(texts))
    repeats = _repeated_words(split_words(texts), n)
    failed = (words.counts < MIN_WORDS) | (100 * repeats > REPEAT_PERCENT * words.counts)
    by_char, by_word = np.zeros(n), np.zeros(n)
    if len(langs):
        to_words = _word_distances(words, **shares)
        nearest = np.argmin(to_words, 1)
        by_word = to_words[np.arange(n), nearest]
        by_char = np.sqrt(np.clip(divergence(classes / np.maximum(classes.sum(1, keepdims=True), 1), chars[nearest]).sum(1), 0, 1))
    label = part.column("lang")
    unknown = pa.compute.and_(label.is_valid(), pa.compute.invert(pa.compute.is_in(label, pa.array(langs.tolist(), label.type))))
    chance = 1 / np.sqrt(np.maximum(words.counts, 1))
    return {"n_words": words.counts, "word_chars": classes[:, 1:].sum(1), "n_symbols": classes[:, 5],
            "n_repeat_words": repeats, "base_failed": failed, "char_distance": by_char, "word_distance": by_word,
            "kept": ~failed & (unknown.to_numpy(zero_copy_only=False)
                               | (by_char <= MAX_CHAR_DISTANCE) & (by_word <= MAX_WORD_DISTANCE + chance))}


def _judge(batches: Iterator[pa.RecordBatch], **references: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RESULT.split(", ")]
    for batch in batches:
        for part in slices(batch):
            found = _verdicts(part, **references)
            found["doc_id"] = part.column("doc_id")
            lines = [_repeated_lines(text) for text in part.column("text").fill_null("").to_pylist()]
            found["n_dup_lines"] = pa.array(lines, pa.int64())
            yield pa.record_batch([found[name] for name in names], names)


def _passing(batches: Iterator[pa.RecordBatch], **references: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield part.filter(pa.array(_verdicts(part, **references)["kept"]))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by counts and by its distance from the corpus's languages.

    Takes doc_id (long), text and lang, which names the languages to learn references from. Returns
    per row: doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to
    an earlier one), n_repeat_words (words in 3-word windows found twice or more), base_failed (too
    short or too repetitive), both distances to the nearest language, and kept. Null and blank texts
    have no words and fail. Where a document's language has too few words for a reference, or no
    language has one, only the counts decide. Repeated rows are judged alike; no rows give no rows.
    """
    return docs.select(F.col("doc_id").cast("long"), "text", "lang") \
        .mapInArrow(partial(_judge, **language_references(docs)), RESULT)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    return docs.mapInArrow(partial(_passing, **language_references(docs)), docs.schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on ``documents``."""
    return judge_quality(read_table(spark, data_dir, "documents"))
