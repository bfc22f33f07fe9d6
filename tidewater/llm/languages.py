"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads a text's bytes from both ends, labels every position with a language
and averages these probabilities over the text. It is trained in numpy by backpropagation through
time on a bounded sample. Texts are read in windows of equal length, very many side by side, so each
step of the recurrence is one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import slices, text_bytes
from tidewater.sources.tables import read_table

UNITS = 8               # of each direction
STEPS = 96              # bytes in a window
SAMPLE = 800            # documents to learn from, at most, dealt evenly over the languages
WINDOWS = 4             # windows of each such document
EPOCHS = 8
BATCH = 64
SIDE_BY_SIDE = 1024
GATES = ("renew", "reset", "new")
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")

Weights = dict[str, np.ndarray]


def window_bytes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (byte ranges) into windows; return bytes (step, window), new positions and text of each.

    The last window of a text reaches back so that it is full, and a shorter text is read again from
    its start; ``new`` marks the positions that no other place of the result repeats.
    """
    size = stop - start
    count = -(-size // STEPS)
    text = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    shift = np.maximum(0, np.minimum(turn * STEPS, size[text] - STEPS))
    place = shift + np.arange(STEPS)[:, None]
    new = (place >= turn * STEPS) & (place < size[text])
    return data[start[text] + place % size[text]], new, text


def _read(w: Weights, side: str, chars: np.ndarray, keep: bool = False):
    """States of one direction after each step; with ``keep`` also the gates, for training."""
    steps, n = chars.shape
    state = np.zeros((n, UNITS), w["bias"].dtype)
    states, gates = np.empty((steps, n, UNITS), state.dtype), []
    for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
        # Sigmoids of half-scaled sums, written with tanh; one contiguous array per gate.
        renew, reset, new = (w[f"{side}_{gate}_in"].take(chars[t], 0) for gate in GATES)
        renew += state @ w[f"{side}_renew_state"]
        reset += state @ w[f"{side}_reset_state"]
        for gate in (renew, reset):
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
        past = state @ w[f"{side}_new_state"]
        new += reset * past
        np.tanh(new, out=new)
        if keep:
            gates.append((t, state, renew, reset, new, past))
        state = state + renew * (new - state)
        states[t] = state
    return states, gates


def label_positions(w: Weights, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probability of each label (first axis) at each step of each window. States lie within -1 and 1,
    so the exponentials need no guard."""
    out = w["out"][:UNITS].T @ ahead.reshape(-1, UNITS).T + w["out"][UNITS:].T @ back.reshape(-1, UNITS).T
    out += w["bias"][:, None]
    np.exp(out, out=out)
    out /= out.sum(0)
    return out.reshape(-1, *ahead.shape[:2])


def gradients(w: Weights, chars: np.ndarray, truth: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
    ahead, ahead_gates = _read(w, "ahead", chars, keep=True)
    back, back_gates = _read(w, "back", chars, keep=True)
    wrong = label_positions(w, ahead, back)
    window = np.arange(chars.shape[1])
    loss = -float(np.log(wrong[truth, :, window] + 1e-12).mean())
    wrong[truth, :, window] -= 1
    wrong = wrong.reshape(len(wrong), -1).T / chars.size
    grad = {name: np.zeros_like(value) for name, value in w.items()}
    grad["out"] = np.concatenate([ahead.reshape(-1, UNITS).T @ wrong, back.reshape(-1, UNITS).T @ wrong])
    grad["bias"] = wrong.sum(0)
    into = (wrong @ w["out"].T).reshape(*chars.shape, 2 * UNITS)
    for side, gates, part in (("ahead", ahead_gates, into[..., :UNITS]), ("back", back_gates, into[..., UNITS:])):
        later = np.zeros_like(part[0])
        into_sums = {gate: np.zeros((*chars.shape, UNITS), later.dtype) for gate in GATES}
        for t, before, renew, reset, new, past in reversed(gates):
            d_state = part[t] + later
            d_new = d_state * renew * (1 - new * new)
            sums = {"renew": d_state * (new - before) * 2 * renew * (1 - renew),
                    "reset": d_new * past * 2 * reset * (1 - reset), "new": d_new * reset}
            later = d_state * (1 - renew)
            for gate, d in sums.items():
                grad[f"{side}_{gate}_state"] += before.T @ d
                later = later + d @ w[f"{side}_{gate}_state"].T
                into_sums[gate][t] = d_new if gate == "new" else d
        for gate, d in into_sums.items():
            sums = [np.bincount(chars.reshape(-1), d[..., k].reshape(-1), 256) for k in range(UNITS)]
            grad[f"{side}_{gate}_in"] = np.stack(sums, 1).astype(later.dtype)
    return loss, grad


def new_weights(labels: int, seed: int = 3) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    w = {"out": draw(2 * UNITS, labels), "bias": np.zeros(labels, np.float32)}
    for side in ("ahead", "back"):
        for gate in GATES:
            w |= {f"{side}_{gate}_in": draw(256, UNITS), f"{side}_{gate}_state": draw(UNITS, UNITS)}
    return w


def train(chars: np.ndarray, truth: np.ndarray, labels: int, epochs: int = EPOCHS) -> Weights:
    """Fit the network to windows (step, window) and their labels with Adam steps."""
    w = new_weights(labels)
    first, second = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
    rng, step, last = np.random.default_rng(4), 0, epochs * -(-len(truth) // BATCH)
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for a in range(0, len(order), BATCH):
            _, grad = gradients(w, chars[:, order[a:a + BATCH]], truth[order[a:a + BATCH]])
            step += 1
            rate = 0.02 * (1 - 0.95 * step / last)
            for name, g in grad.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                w[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return w


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows spread over each text."""
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part.column("text"))
            start, stop = offsets[:-1], offsets[1:]
            room = np.maximum(0, stop - start - STEPS)
            for k in range(WINDOWS):
                a = start + room * k // max(1, WINDOWS - 1)
                used = np.flatnonzero((stop > start) & ((k == 0) | (room > STEPS * k)))
                if len(used):
                    chars, _, _ = window_bytes(data, a[used], np.minimum(stop, a + STEPS)[used])
                    yield pa.record_batch({"lang": part.column("lang").take(pa.array(used)),
                                           "chars": pa.array([row.tobytes() for row in np.ascontiguousarray(chars.T)])})


def _predictions(batches: Iterator[pa.RecordBatch], w: Weights | None, labels: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=1 << 20):
            texts = part.column("text")
            data, offsets = text_bytes(texts)
            named = np.array([bool(text and _LETTER.search(text)) for text in texts.to_pylist()], bool)
            sums = np.zeros((part.num_rows, max(1, len(labels))))
            used = np.flatnonzero(named) if labels else np.zeros(0, np.int64)
            if len(used):
                chars, new, text = window_bytes(data, offsets[used], offsets[used + 1])
                for a in range(0, len(text), SIDE_BY_SIDE):
                    some = slice(a, a + SIDE_BY_SIDE)
                    found = label_positions(w, *(_read(w, side, chars[:, some])[0] for side in ("ahead", "back")))
                    np.add.at(sums, used[text[some]], np.einsum("ktn,tn->nk", found, new[:, some].astype(np.float32)))
            share = sums / np.maximum(np.diff(offsets), 1)[:, None]
            best = share.argmax(1)
            known = named & bool(labels)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "lang_pred": pa.array([labels[k] if yes else UNKNOWN for k, yes in zip(best.tolist(), known.tolist())], pa.string()),
                "score": pa.array(np.where(known, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0))})


def identify_languages(docs: DataFrame, folds: int = 4, held: int = 2, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every whole text.

    Takes doc_id (long), text and lang. The network learns from up to ``sample`` documents with a lang
    whose crc32(doc_id as text) does not leave the remainder ``held`` by ``folds``, dealt evenly over
    the languages; a prediction reads the text alone. Returns per row: doc_id, held_out, lang_pred and
    score (mean probability of that language over all positions). A text that is null or has no letter
    is ``und`` with score 0, as is every text if nothing can be learned. Repeated rows are predicted
    alike, and no rows give no rows.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").where(remainder != held) \
        .select("doc_id", "lang").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= sample) \
        .orderBy("turn", "lang", "doc_id").limit(sample).select("doc_id")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.col("lang").cast("string"), "text") \
        .where("lang is not null and text is not null").mapInArrow(_examples, "lang string, chars binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.chars)))
    labels = sorted({r.lang for r in rows})
    w = None
    if labels:
        chars = np.frombuffer(b"".join(r.chars for r in rows), np.uint8).reshape(-1, STEPS).T
        w = train(chars, np.array([labels.index(r.lang) for r in rows]), len(labels))
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(remainder == held, F.lit(False)).alias("held_out"), "text") \
        .mapInArrow(partial(_predictions, w=w, labels=labels), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of ``documents``."""
    return identify_languages(read_table(spark, data_dir, "documents"))
