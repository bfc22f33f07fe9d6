"""Words of whole texts, a batch of documents at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Words are found and hashed with numpy over the bytes of an Arrow column, so no Python
object is made per word. Long texts are handled in blocks, which bounds the working memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
# A fixed random value for each byte; white space counts nothing in a word's hash.
_BYTE_VALUE = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[list(SPACES)] = 0
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xD1342543DE82EF93)


@dataclass
class Words:
    """The words of a batch: row, byte range in ``data`` and 64-bit hash of each, in text order."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray
    counts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the offset of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(lengths):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        last = min(last, first + 60_000)
        yield batch.slice(first, last - first)
        first = last


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK_BYTES that never cut a word."""
    at, total = 0, len(data)
    while at < total:
        end = min(total, at + BLOCK_BYTES)
        while end < total and not _IS_SPACE[data[end]]:
            step = data[end:end + 4096]
            space = np.flatnonzero(_IS_SPACE[step])
            cut = offsets[np.searchsorted(offsets, end)]
            end = min(end + (int(space[0]) if len(space) else len(step)), int(cut))
            if end == cut:
                break
        yield at, end
        at = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    value = _LOWER_VALUE if lower else _BYTE_VALUE
    starts, stops, keys = [], [], []
    for a, b in _blocks(data, offsets):
        part = data[a:b]
        inside = ~_IS_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        begins[edges] = inside[edges]
        start = np.flatnonzero(begins)
        if not len(start):
            continue
        spans = np.diff(start, append=b - a)
        place = np.arange(start[0], b - a) - np.repeat(start, spans)
        powers = np.cumprod(np.full(int(spans.max()), _BASE))
        hashed = value[part[start[0]:]] * powers[place]
        length = np.add.reduceat(inside[start[0]:].astype(np.int64), start - start[0])
        keys.append(mix(np.add.reduceat(hashed, start - start[0])))
        starts.append(start + a)
        stops.append(start + a + length)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64))
    start = np.concatenate(starts)
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, row, start, np.concatenate(stops), np.concatenate(keys),
                 np.bincount(row, minlength=len(offsets) - 1))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they all lie in that word's text."""
    n = len(words.key)
    whole = np.zeros(n, bool)
    if n >= length:
        whole[:n - length + 1] = words.row[:n - length + 1] == words.row[length - 1:]
    key = np.zeros(n, np.uint64)
    for k in range(length):
        key[:n - k] = key[:n - k] * _STEP + words.key[k:]
    return mix(key), whole


def kept_words(words: Words, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of all rows, each followed by a space, and the bounds of each row's part.

    ``kept`` marks the words to keep. The text of row k without its last space is
    ``data[bounds[k]:max(bounds[k], bounds[k + 1] - 1)]``.
    """
    start = words.start[kept]
    size = words.stop[kept] - start + 1
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size - start, size)
    joined = np.append(words.data, np.uint8(32))[source]
    joined[ends - 1] = 32
    rows = np.bincount(words.row[kept], size, len(words.counts)).astype(np.int64)
    return joined.tobytes(), np.concatenate([[0], np.cumsum(rows)])


def kept_digests(words: Words, kept: np.ndarray) -> list[str]:
    """SHA-256, as lower-case hex, of each row's kept words joined by one space."""
    data, bounds = kept_words(words, kept)
    return [hashlib.sha256(data[a:max(a, b - 1)]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
