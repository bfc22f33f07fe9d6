"""Periodic runs against a plain comparison of every text with itself, shifted."""

import hashlib
import random

from tidewater.llm import repetitions
from tidewater.llm.repetitions import periodic_runs, run_digests, tile_pieces, z_function

from .texts import DOCUMENTS, odd_rows, words


def expected_runs(found):
    runs = {}
    for period in range(1, len(found) // 4 + 1):
        first = None
        for k in range(len(found) - period + 1):
            if k < len(found) - period and found[k] == found[k + period]:
                first = k if first is None else first
            elif first is not None:
                if k + period - first >= max(6, 4 * period):
                    runs.setdefault((first, k + period - first), period)
                first = None
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive_rows(seed, documents):
    """Texts made for the test from passages that come one to nine times in a row."""
    rng, rows = random.Random(seed), []
    for k in range(documents):
        text = []
        for _ in range(rng.randrange(0, 6)):
            passage = [f"w{rng.randrange(rng.choice([1, 2, 3, 10, 1000]))}" for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 15, 16, 17, 33]))]
            text += (passage * 9)[:int(len(passage) * rng.choice([1, 2, 3.5, 4, 4.2, 6, 9]))]
        rows.append((k, " ".join(text), None, None))
    return rows


def test_runs_and_digests_equal_a_plain_scan(spark):
    rows = repetitive_rows(1, 400) + [(3, "a b " * 9, None, None), (3, "a b " * 9, None, None)]
    rows += [r for r in odd_rows() if len(r[1] or "") < 100_000]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as runs", "2 as text_key", "3 as of")
    expected = []
    for i, text, *_ in rows:
        found = words(text)
        runs = expected_runs(found)
        kept = [True] * len(found)
        for start, length, period in runs:
            kept[start + period:start + length] = [False] * (length - period)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        expected.append((i, len(runs), *longest, longest[1] and 1000 * longest[1] // longest[2],
                         hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(w for w, k in zip(found, kept) if k)).hexdigest()))
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted(expected, key=str)
    assert run_digests(docs.limit(0)).count() == periodic_runs(docs.limit(0)).count() == 0


def test_pieces_of_many_tiles_make_one_run(spark):
    rng = random.Random(5)
    passage = [f"p{rng.randrange(10**6)}" for _ in range(900)]
    text = [f"a{k}" for k in range(700)] + passage * 7 + [f"b{k}" for k in range(50)] + ["again"] * 5000
    found = periodic_runs(spark.createDataFrame([(1, " ".join(text), None, None)], DOCUMENTS)).collect()
    assert sorted((r.start, r.length, r.period) for r in found) == [(700, 6300, 900), (7050, 5000, 1)]


def test_z_function_and_boundaries():
    assert z_function(list("aabaab")) == [6, 1, 0, 3, 1, 0] and z_function([]) in ([], [0])
    assert tile_pieces([1, 2, 3] * 4 + [9], 2, 0) == [(3, 0, 12)]
    assert repetitions.tile_pieces([7] * 40, 4, 0) == []
