"""Packing documents into training sequences in the order of a space-filling curve.

Every document becomes a point: its tokens' random directions, averaged. Points are sorted along a
Hilbert curve, on which near places are near points, so a sequence holds related documents. The
token stream of each partition is cut every 4,096 tokens, and its last part into powers of two, so
no sequence needs padding.
"""

from __future__ import annotations

import itertools
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import slices
from tidewater.sources.tables import read_table

SEQUENCE = 4096
END_OF_TEXT = 2
AXES = 3
AXIS_BITS = 20
REMEMBERED = 800_000    # words whose ids a worker keeps: about 200 MB

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordEncoder(dict):
    """Token ids of strings without white space, worked out when first looked up and then remembered.

    For tokenizers that drop white space and mark the end of each word: there the ids of a text are
    those of its space-separated strings, one after the other. Ids are little-endian integers of ``dtype``.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            if not json.load(file)["model"].get("end_of_word_suffix"):
                raise ValueError(f"{path} does not mark the ends of words")
        self.size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.merge = self.tokenizer.model.tokenize
        self.letters = _Letters(self.tokenizer)
        self.before: dict[str, bytes] = {}      # what was remembered when strings were last forgotten
        self.common: dict[str, bytes] = {}      # what was looked up again since then

    def __missing__(self, string: str) -> bytes:
        ids = self.before.get(string)
        if ids is None:
            known = len(self)
            ids = self._ids(string)
            if len(self) > known:       # a part of it was new and is remembered, which is enough for a rare word
                return ids
        else:
            self.common[string] = ids
        self[string] = ids
        return ids

    def _ids(self, string: str) -> bytes:
        """Ids of a new string.

        Words of letters pass through everything before the merges letter by letter, so they go straight to
        those, and only in lower case. Punctuation after such a word is apart from it.
        """
        if string.isalpha():
            lower = string.lower()
            if lower.isalpha() and is_normalized("NFC", string):
                if lower != string and "Σ" not in string:       # the only letter whose lower case depends on its place
                    return self[lower]
                letters = string if string.isascii() else string.translate(self.letters)
                return array(self.dtype.char, [t.id for t in self.merge(letters)]).tobytes()
        else:
            stem = string.rstrip(punctuation)
            if stem != string and stem.isalpha() and stem.lower().isalpha():
                return self[stem] + self[string[len(stem):]]
        return np.array(self.tokenizer.encode(string, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text. Strings that do not come again are forgotten first."""
        if len(self) > REMEMBERED // 2:
            self.before = dict(self)
            self.clear()
            if len(self.common) > REMEMBERED // 4:
                self.common = {}
            self.update(self.common)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class _Letters(dict):
    """What each letter, by code point, has become when a tokenizer's merges begin."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(point))
        self[point] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self[point]


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[WordEncoder, np.ndarray]:
    encoder = WordEncoder(path)
    return encoder, np.random.default_rng(11).standard_normal((encoder.size, AXES)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Place of integer points (rows, each axis below 2**bits) along a Hilbert curve.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _tokens(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder, directions = _encoder(path)
    last = np.array([END_OF_TEXT], encoder.dtype).tobytes()
    for batch in batches:
        for part in slices(batch, limit=2 << 20):
            data = [encoder.encode(text) + last for text in part.column("text").fill_null("").to_pylist()]
            lengths = np.array([len(x) for x in data]) // encoder.dtype.itemsize
            ids = np.frombuffer(b"".join(data), encoder.dtype)
            sums = np.add.reduceat(directions[ids], np.cumsum(lengths) - lengths)
            means = np.clip((sums / lengths[:, None] + 2) / 4, 0, 1)
            keys = hilbert_keys(np.minimum((means * (1 << AXIS_BITS)).astype(np.int64), (1 << AXIS_BITS) - 1))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "curve": keys, "ids": pa.array(data, pa.binary())})


class _Packer:
    """Cuts a stream of documents into sequences, holding back less than one sequence."""

    def __init__(self, numbers: Iterator[int], rows: list[tuple]) -> None:
        self.waiting: list[tuple] = []
        self.held = 0
        self.numbers = numbers
        self.rows = rows

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)
        while self.held >= SEQUENCE:
            self.cut(SEQUENCE)

    def cut(self, size: int) -> None:
        filled, sequence = 0, next(self.numbers)
        while filled < size:
            doc_id, start, ids, total = self.waiting.pop(0)
            piece = ids[:size - filled]
            self.rows.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total, sequence, filled))
            filled += len(piece)
            if len(piece) < len(ids):
                self.waiting.insert(0, (doc_id, start + len(piece), ids[len(piece):], total))
        self.held -= size

    def finish(self) -> None:
        for power in range(SEQUENCE.bit_length() - 1, -1, -1):
            if self.held >> power & 1:
                self.cut(1 << power)


def _pack(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    """Pack sorted documents. The second copies of documents share sequences of their own, and so on, so
    that no sequence holds a document twice."""
    names = [field.split()[0] for field in PIECES.split(", ")]
    numbers = itertools.count(TaskContext.get().partitionId() << 36)
    rows: list[tuple] = []
    packers: list[_Packer] = []
    copy, last = 0, None
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            for packer in packers:
                packer.finish()
        else:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                copy = copy + 1 if (doc_id, ids) == last else 0
                last = doc_id, ids
                if copy == len(packers):
                    packers.append(_Packer(numbers, rows))
                packers[copy].add(doc_id, np.frombuffer(ids, dtype))
        yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * len(names)], names)
        rows.clear()


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens.

    A document is the ids of its text (null: empty) and one end-of-text id. Returns one row per piece
    of a document: doc_id, start (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens (with the last id), sequence_id and offset.
    Sequences have no gaps; their lengths are 4,096 or, at the end of a partition, smaller powers of
    two. Every row is packed, also rows that repeat a doc_id or have none; copies of a row go to different
    sequences; no rows give no pieces.
    """
    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(partial(_tokens, path=tokenizer), "doc_id long, curve long, ids binary"), "tokens")
    dtype = _encoder(tokenizer)[0].dtype.str
    return tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id") \
        .mapInArrow(partial(_pack, dtype=dtype), PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of all ``documents`` under the 49k word vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
