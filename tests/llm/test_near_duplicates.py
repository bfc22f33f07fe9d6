"""Near-duplicate documents and vectors against comparisons of all pairs."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import components as components_module
from tidewater.llm import vectors as vectors_module
from tidewater.llm.components import connected_components
from tidewater.llm.minhash import near_duplicates
from tidewater.llm.store import stored
from tidewater.llm.vectors import near_duplicate_vectors

from .texts import DOCUMENTS, components, odd_rows, sentence, words


def shingles(text, length):
    found = words(text, lower=True)
    if not found:
        return frozenset()
    return frozenset(tuple(found[k:k + length]) for k in range(max(1, len(found) - length + 1)))


def expected_groups(rows, length):
    sets = {i: shingles(text, length) for i, text, *_ in rows if i is not None}
    links = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    low = components(list(sets), links)
    return sorted((i, len(sets[i]), low[i], low[i] == i) for i, *_ in rows if i is not None)


def test_documents_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for family in range(40):
        base = sentence(rng, rng.choice([3, 12, 60, 200]))
        for copy in range(rng.choice([1, 2, 5])):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                text[rng.randrange(len(text))] = f"n{rng.randrange(10**6)}"
            rows.append((1000 * family + 7 * copy, " ".join(text).upper() if copy == 1 else "  ".join(text), None, None))
    rng.shuffle(rows)
    for length in (4, 5):
        found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), shingle_words=length)
        assert sorted(map(tuple, found.collect())) == expected_groups(rows, length)


def test_a_large_family_keeps_its_links(spark):
    """Several hundred variants of one text, more than are compared at a time, and a chain leading away from it."""
    rng = random.Random(6)
    base, rows = sentence(rng, 150), []
    for k in range(300):
        text = list(base)
        text[rng.randrange(150)] = f"n{k}"
        rows.append((k, " ".join(text), None, None))
    text = list(base)
    for k in range(300, 312):
        text[(k - 300) * 12] = f"n{k}"
        rows.append((k, " ".join(text), None, None))
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), shingle_words=4)
    assert sorted(map(tuple, found.collect())) == expected_groups(rows, 4)


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_rows(), DOCUMENTS).selectExpr("*", "1 as component", "'x' as bands", "2 as family")
    found = [tuple(r) for r in near_duplicates(docs, 4).collect()]
    assert sorted(r for r in found if r[0] is not None) == expected_groups(odd_rows(), 4)
    assert [r[2:] for r in found if r[0] is None] == [(None, True)] * 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(7).sample(range(500), 500)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 901)], "src long, dst long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**dict.fromkeys(range(500), 0), 900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_many_links_a_node_become_one(spark, monkeypatch):
    """A dense group is not carried through every round: its links shrink to one for each node."""
    sizes = []

    def counted(df, label):
        table = stored(df, label)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(components_module, "stored", counted)
    rng = random.Random(13)
    links = [(k, j) for k in range(1, 400) for j in rng.sample(range(k), min(k, 24))]
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(400)]
    assert max(sizes) == len(links) and sizes[-1] == 399 and sum(sizes) < 2 * len(links)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_equal_all_pairs(spark, kind):
    rng, rows = np.random.default_rng(8), []
    for centre in range(60):
        base = rng.standard_normal(32)
        for _ in range(int(rng.integers(1, 6)) if centre else 150):
            near = (base + rng.standard_normal(32) * rng.choice([0.0, 0.1, 0.25])) * rng.uniform(0.1, 50)
            rows.append((len(rows) * 3, near.astype(np.float32).tolist(), f"l{centre % 3}"))
    bad = [None, [], [0.0] * 32, [math.nan] + [1.0] * 31, [math.inf] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(5000 + k, vector, "l0") for k, vector in enumerate(bad)]
    rows += [(6000, rows[0][1], None), (6001, rows[0][1][:16], "l0"), (6002, [1e300 if kind == "double" else 1e30] * 32, "l0")]
    good = [r for r in rows if r[0] < 5000]
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = {(good[a][0], good[b][0]) for a, b in zip(*np.nonzero(np.triu(near, 1))) if good[a][2] == good[b][2]}
    low = components([r[0] for r in rows], links)
    degree = {i: sum(i in link for link in links) for i in low}
    found = near_duplicate_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label string"))
    assert sorted(map(tuple, found.collect())) == sorted((i, degree[i], low[i], low[i] == i) for i in low)


@pytest.mark.parametrize("signs", [None, 6])
def test_vectors_with_a_common_direction_equal_all_pairs(spark, monkeypatch, signs):
    """Most vectors have a cosine of about 0.75 to each other; pairs hide among them just above the threshold."""
    if signs:
        plan = {"signs": F.lit(signs), "turns": F.lit(vectors_module.passes_needed(signs, 0.93))}
        monkeypatch.setattr(vectors_module, "_plan", lambda ready, _: ready.select("label", "size").distinct().withColumns(plan))
        monkeypatch.setattr(vectors_module, "CELL", 200)
    rng = np.random.default_rng(9)
    common = rng.standard_normal(64) * 1.75
    unit = common + rng.standard_normal((2400, 64))
    unit[1200:1400] = unit[:200] + rng.standard_normal((200, 64)) * 0.7
    unit[1400:] -= common * (np.arange(1000) % 2)[:, None]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    np.fill_diagonal(near, False)
    low = components(list(range(2400)), set(zip(*(x.tolist() for x in np.nonzero(near)))))
    found = near_duplicate_vectors(spark.createDataFrame([(k, v, "a") for k, v in enumerate(unit.tolist())],
                                                         "vec_id long, embedding array<double>, label string"))
    assert near.sum() > 100
    assert sorted(map(tuple, found.collect())) == [(k, int(near[k].sum()), low[k], low[k] == k) for k in range(2400)]


def test_only_spread_vectors_are_divided(spark, monkeypatch):
    monkeypatch.setattr(vectors_module, "CELL", 16)
    rng = np.random.default_rng(10)
    spread = rng.standard_normal((3000, 32))
    rows = [(k % 2, 32, (v + 20 * (k % 2)).tolist()) for k, v in enumerate(np.repeat(spread, 2, axis=0))]
    plan = vectors_module._plan(spark.createDataFrame(rows, "label long, size int, embedding array<double>"), 0.93)
    signs = {r.label: r.signs for r in plan.collect()}
    assert signs[0] > 0 and signs[1] == 0


def test_repeated_and_missing_vector_ids(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [1.0, 0.01], "a"), (None, [1.0, 0.0], "a")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").selectExpr("*", "0 as block", "0 as size")
    found = sorted(map(tuple, near_duplicate_vectors(vectors).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_few_vectors_in_many_partitions(spark):
    rows = [(k, [1.0, k // 2 * 1.0, (k // 2) ** 2 / 9], k // 2) for k in range(40)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found)) == [(k, 1, k - k % 2, k % 2 == 0) for k in range(40)]


def test_many_copies_of_few_vectors(spark):
    """Copies are counted, not compared: thousands of equal vectors, with near ones and an unrelated one beside them."""
    kinds = [([1.0, 0.0], 3000), ([1.0, 0.2], 40), ([1.0, 0.5], 2), ([-1.0, 0.0], 5), ([0.0, -1.0], 1)]
    near = {0: [1], 1: [0, 2], 2: [1], 3: [], 4: []}
    of = random.Random(11).sample([k for k, (_, n) in enumerate(kinds) for _ in range(n)], 3048)
    first = {k: of.index(k) for k in near}
    low = {k: min(first[j] for j in (0, 1, 2)) if k < 3 else first[k] for k in near}
    found = near_duplicate_vectors(spark.createDataFrame([(i, kinds[k][0], 1) for i, k in enumerate(of)],
                                                         "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [
        (i, kinds[k][1] - 1 + sum(kinds[j][1] for j in near[k]), low[k], low[k] == i) for i, k in enumerate(of)]
