"""Source mixes: targets, whole copies and reruns."""

import math
import random
from collections import defaultdict

import pytest

from tidewater.llm.mixing import mix_sources, source_targets

from .texts import DOCUMENTS, odd_rows, sentence, words


def test_targets_by_hand():
    assert source_targets({"a": 100, "b": 100}, (5, 2), 1.0) == pytest.approx({"a": 1000 / 7, "b": 400 / 7})
    # By weight "a" would get 750 of 1,200 words; it stops at 200, and the rest is shared 2 to 1.
    assert source_targets({"a": 100, "b": 350, None: 350}) == pytest.approx({"a": 200, "b": 2000 / 3, None: 1000 / 3})
    assert source_targets({"a": 0, "b": 10}) == {"a": 0, "b": 15}
    assert source_targets({}) == {}


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(sentence(rng, rng.randrange(1, 80))), None, rng.choice(["web"] * 12 + ["books", "é", "Z", None])) for k in range(3000)]
    rows += odd_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as size", "2 as `group`", "3 as copies", "4 as name")
    mixed = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    by_size = defaultdict(set)
    for source, size in sizes.items():
        by_size[size].add(source)
    assert all(len(x) == 1 for x in by_size.values())
    for r in mixed:
        source = min(by_size[r.source_size], key=str)
        taken[source] += r.taken
        targets[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sorted((r.doc_id or 0, r.size) for r in mixed) == sorted((i or 0, len(words(t))) for i, t, *_ in rows)
    assert targets == pytest.approx(source_targets(sizes))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in targets:
        assert abs(taken[source] - targets[source]) <= 1
    again = mix_sources(docs.repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed))


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, " ", None, "a")], DOCUMENTS)
    assert {(r.doc_id, r.size, r.taken) for r in mix_sources(docs).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert mix_sources(docs.limit(0)).count() == 0


def test_rates_solve_the_entropy_problem(spark):
    """Among documents of one size, the mean number of copies is exp(tilt * size), two at most."""
    rows = [(k, "w " * size, None, source) for source, base in [("a", 0), ("b", 50000)]
            for k, size in enumerate([5, 50, 500, 20000] * 500, base) if size < 20000 or k % 100 == 3]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for share in (0.6, 1.5):
        mixed = mix_sources(docs, (5, 2), share).collect()
        for base in (0, 50000):
            own = [r for r in mixed if base <= r.doc_id < base + 50000]
            low, high = -1.0, 1.0
            for _ in range(200):        # plain bisection
                tilt = (low + high) / 2
                given = sum(r.size * math.exp(min(math.log(2), tilt * r.size)) for r in own)
                low, high = (tilt, high) if given < own[0].target else (low, tilt)
            assert abs(sum(r.taken for r in own) - own[0].target) <= 1
            for size in (5, 50, 500):
                copies = [r.taken / size for r in own if r.size == size]
                assert sum(copies) / len(copies) == pytest.approx(min(2, math.exp(tilt * size)), abs=0.1)
