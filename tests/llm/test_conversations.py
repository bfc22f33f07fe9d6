"""The prefix trie of conversations against a plain dictionary of beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import conversations
from tidewater.llm.conversations import Parentheses, conversation_trie, conversation_trie_digests, range_minimum

from .texts import words

TURNS = "conv_id long, turn int, role string, text string"


def expected_trie(rows, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(words(node[-1][1])) if node else 0
    out = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
                    saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def talks_made_for_the_test(seed, n):
    """Chat turns made up for the test: few distinct ones, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(10 * n), n):
        rows += [(conv, k, rng.choice(["user", "user", "guide"]), rng.choice(["hello there", "hello there", "a b c", "", None]))
                 for k in range(rng.choice([1, 2, 3, 4, 9]))]
    rows += [(5, None, None, None), (5, None, None, None), (None, 1, "user", "lost"), (7, 1, "user", "x"), (7, 1, "user", "x")]
    rows += [(10**12, k, "user", "on and on") for k in range(300)]
    return rows


@pytest.mark.parametrize("size", [conversations.SHARD_BYTES, 50])
def test_nodes_equal_a_plain_dictionary(spark, monkeypatch, size):
    monkeypatch.setattr(conversations, "SHARD_BYTES", size)
    monkeypatch.setattr(conversations, "FAN_IN", 3)
    rows = talks_made_for_the_test(size, 300)
    silent = [3, 5, 10**13]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as path", "2 as name")
    found = conversation_trie_digests(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]
    assert sorted(map(tuple, found.select(*columns).collect()), key=str) == expected_trie(rows, silent)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_parentheses_and_least_values():
    opens = np.array([c == "(" for c in "(()((())())())"])
    assert Parentheses(opens).find_close(np.flatnonzero(opens)).tolist() == [13, 2, 10, 7, 6, 9, 12]
    values = np.random.default_rng(2).integers(0, 1000, 200)
    first = np.arange(150)
    end = first + 1 + first % 50
    assert range_minimum(values, first, end).tolist() == [values[a:b].min() for a, b in zip(first, end)]
