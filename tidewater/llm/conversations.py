"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns and cut into shards. The trie of a shard is a string of balanced
parentheses, one pair per node. Blocks of least excess find the closing ones, which delimit the subtrees;
running sums over the nodes then give leaves and savings. The first and the last path of a shard may go on
in its neighbours. They are handed on as two items to the next level, where the shared parts merge, until
one shard holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.store import stored
from tidewater.llm.words import slices

KEY = 16                # bytes that name a turn: an MD5 digest
SHARD_BYTES = 3 << 20   # of the paths in a shard: about 200,000 turns
FAN_IN = 16             # partitions whose open paths meet in one at the next level
NO_ID = np.iinfo(np.int64).max

# An item is a path of turns and, for its last nodes from the deepest up, what was found below each: the number
# of conversations, the smallest of their ids, the smallest id that ends there, children, leaves and words saved.
SUMS = ("convs", "first_id", "ends", "kids", "leaves", "saved")
NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_id")
FOUND = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *((name, pa.int64()) for name in NODE),
                   ("path", pa.binary()), ("words", pa.list_(pa.int64())), *((name, pa.list_(pa.int64())) for name in SUMS)])


class Parentheses:
    """A string of balanced parentheses and a tree over the least excess of its blocks."""

    def __init__(self, opens: np.ndarray) -> None:
        self.opens = opens
        self.size = 1 << max(0, len(opens) - 1).bit_length()
        self.excess = np.cumsum(np.where(opens, 1, -1))
        level = np.full(self.size, len(opens))
        level[:len(opens)] = self.excess
        levels = [level]
        while len(level) > 1:
            level = np.minimum(level[::2], level[1::2])
            levels.append(level)
        self.least = np.concatenate([np.zeros(1, np.int64), *levels[::-1]])     # block k has the halves 2k and 2k + 1

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one in ``at``: the next place with less excess."""
        goal = self.excess[at] - 1
        block = at + self.size + 1
        rising = np.arange(len(at))
        while len(rising):                                          # on to larger blocks, until one comes down to the goal
            here = block[rising]
            here //= here & -here
            found = self.least[here] <= goal[rising]
            block[rising] = np.where(found, here, here + 1)
            rising = rising[~found]
        while len(falling := np.flatnonzero(block < self.size)):    # into the first half that does
            half = 2 * block[falling]
            block[falling] = half + (self.least[half] > goal[falling])
        return block - self.size


def range_minimum(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[first:end]`` for each pair of bounds; no range is empty."""
    length, width = end - first, 1
    least = np.empty(len(first), values.dtype)
    while True:
        now = (length >= width) & (length < 2 * width)
        least[now] = np.minimum(values[first[now]], values[end[now] - width])
        if 2 * width > length.max():
            return least
        values = np.minimum(values[:-width], values[width:])
        width *= 2


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lists of a column, and all their values."""
    lists = column.combine_chunks()
    return np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False)


def _shared_turns(paths: list[bytes]) -> np.ndarray:
    """Turns that each path shares with the one before it; the first one doesn't even share the root."""
    shared = np.full(len(paths), -1)
    for k in range(1, len(paths)):
        a, b = paths[k - 1:k + 1]
        low, high = 0, min(len(a), len(b)) // KEY
        while low < high:
            half = (low + high + 1) // 2
            low, high = (half, high) if a[low * KEY:half * KEY] == b[low * KEY:half * KEY] else (low, half - 1)
        shared[k] = low
    return shared


def _node_keys(path: bytes) -> list[bytes]:
    """A name for the node at each depth of a path."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for k in range(0, len(path), KEY):
        digest.update(path[k:k + KEY])
        keys.append(digest.digest())
    return keys


def _solve(items: pa.Table, lowest: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a shard; then, unless it is the ``last``, its first and its last path as items."""
    paths = items.column("path").to_pylist()
    depth = np.array([len(p) // KEY for p in paths])
    shared = _shared_turns(paths)
    new = depth - shared                # nodes that each path opens
    upto = np.cumsum(new)
    n = int(upto[-1])
    nodes = np.arange(n)
    owner = np.repeat(np.arange(len(paths)), new)
    level = nodes - (upto - new)[owner] + shared[owner] + 1
    closing = np.concatenate([[0], depth[:-1] - shared[1:]])
    signs = np.tile([False, True], len(paths))
    tree = Parentheses(np.concatenate([np.repeat(signs, np.ravel(np.column_stack([closing, new]))), np.zeros(depth[-1] + 1, bool)]))
    opens = np.flatnonzero(tree.opens)
    end = np.cumsum(tree.opens)[tree.find_close(opens)]     # a subtree holds the nodes from its top to this one

    places = np.sort(level * n + nodes)

    def on_path(depths: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The node at each depth of a path: the last one there among the first ``before`` nodes."""
        return places[np.searchsorted(places, depths * n + before) - 1] % n

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[nodes]

    parent = np.where(level > 0, on_path(np.maximum(level - 1, 0), nodes), -1)
    size, _ = _flat(items.column("convs"))
    path = np.repeat(np.arange(len(paths)), size)
    node = on_path(depth[path] - np.arange(len(path)) + np.repeat(np.cumsum(size) - size, size), upto[path])
    own = {name: np.full(n, NO_ID) if name in ("first_id", "ends") else np.zeros(n, np.int64) for name in SUMS}
    for name, values in own.items():
        (np.minimum if name in ("first_id", "ends") else np.add).at(values, node, _flat(items.column(name))[1])
    turns, words = _flat(items.column("words"))
    words = np.where(level > 0, np.append(words, 0)[(np.cumsum(turns) - turns)[owner] + level - 1], 0)

    edges = [np.zeros(0, np.int64)] * 2
    if not last:
        edges = [on_path(np.arange(depth[k] + 1), upto[k]) for k in (0, -1)]
    open_ = np.isin(nodes, np.concatenate(edges))
    first_id = range_minimum(own["first_id"], nodes, end)
    convs = below(own["convs"])
    kids = own["kids"] + np.bincount(parent[1:], minlength=n)
    leaves = below(own["leaves"] + (~tree.opens[opens + 1] & (kids == 0) & ~open_))
    saved = below(own["saved"] + np.where(open_, 0, (convs - 1) * words))

    keys = {}
    for k in {0, len(paths) - 1} if lowest else range(len(paths)):
        keys.update(zip(on_path(np.arange(depth[k] + 1), upto[k]).tolist(), _node_keys(paths[k])))
    done = np.flatnonzero(~open_)
    waits = (parent[done] >= 0) & open_[parent[done]]
    outer = np.where(parent >= 0, first_id[parent], 0)[done]
    yield _found(len(done), key=pa.array([keys.get(v) for v in done.tolist()], pa.binary()),
                 parent_key=pa.array([keys[v] if w else None for v, w in zip(parent[done].tolist(), waits.tolist())], pa.binary()),
                 conv_id=first_id[done], depth=level[done], parent_conv_id=pa.array(outer, mask=waits | (parent[done] < 0)),
                 n_convs=convs[done], n_children=kids[done], n_leaves=leaves[done], saved_words=saved[done],
                 ends_id=pa.array(own["ends"][done], mask=own["ends"][done] == NO_ID))
    if last:
        return

    # What an open node hands on lies below it, but below no other open node.
    rest = {"convs": convs, "first_id": first_id, "ends": own["ends"], "kids": kids, "leaves": leaves, "saved": saved}
    inner = np.flatnonzero(open_ & (parent >= 0))
    for name in ("convs", "kids", "leaves", "saved"):
        taken = np.ones(len(inner), np.int64) if name == "kids" else rest[name][inner]
        rest[name] = rest[name].copy()
        np.subtract.at(rest[name], parent[inner], taken)
    for k, edge in ((0, edges[0]), (len(paths) - 1, edges[1][~np.isin(edges[1], edges[0])])):
        if len(edge):
            yield _found(1, path=pa.array([paths[k]]), words=items.column("words").slice(k, 1).combine_chunks(),
                         **{name: pa.array([values[edge[::-1]]], pa.list_(pa.int64())) for name, values in rest.items()})


def _found(rows: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(rows, f.type) for f in FOUND], schema=FOUND)


def _level(batches: Iterator[pa.RecordBatch], lowest: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Cut sorted items into shards and solve each; the last level is one shard."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "path", SHARD_BYTES):
            held.append(part)
            size += part.column("path").nbytes
            if size >= SHARD_BYTES and not last:
                yield from _solve(pa.Table.from_batches(held), lowest, last)
                held, size = [], 0
    if sum(part.num_rows for part in held):
        yield from _solve(pa.Table.from_batches(held), lowest, last)


def _paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each conversation as the names of its turns, end to end, and the number of words of each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ordered = named.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "name", "words"))).alias("turns"))
    paths = ordered.select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.words").alias("words"))
    if conv_ids is not None:
        silent = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(paths, "conv_id", "left_anti")
        paths = paths.union(silent.select("conv_id", F.unhex(F.lit("")), F.array().cast("array<long>")))
    return stored(paths, "paths")


def _trie(paths: DataFrame) -> DataFrame:
    one = {"convs": "n", "first_id": "least", "ends": "least"}
    items = paths.groupBy("path").agg(F.any_value("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least")) \
        .select("path", "words", *[F.array(F.col(one[name]) if name in one else F.lit(0).cast("long")).alias(name) for name in SUMS])
    parts, levels = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        dealt = items.repartitionByRange(parts, "path") if parts > 1 else items.repartition(1)
        solved = dealt.sortWithinPartitions("path") \
            .mapInArrow(partial(_level, lowest=not levels, last=parts == 1), from_arrow_schema(FOUND))
        levels.append(stored(solved, "trie"))
        if parts == 1:
            break
        items = levels[-1].where("path is not null").select("path", "words", *SUMS)
        parts = max(1, parts // FAN_IN)
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    nodes = nodes.where("path is null")
    tops = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    waiting = nodes.where("parent_key is not null").join(tops, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("parent_key is null").select(*NODE).union(waiting.select(*NODE))


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The beginnings that conversations share, as the nodes of their prefix trie.

    Takes conv_id (long), turn, role and text. Turns are ordered by turn, null first, then by role and
    text; null roles and texts count as empty; a repeated row is a turn of its own; rows without conv_id
    are left out. ``conv_ids`` may name conversations without turns. Returns one row per distinct sequence
    of first turns, the empty one included: conv_id (the smallest that starts so) and depth, which name
    the node; parent_conv_id; n_convs, n_children and n_leaves (childless nodes below it, itself included);
    saved_words: the words that need not be read again where the turns below it are read once for all;
    and ends_id, the smallest conversation with no further turn. No conversations give no rows. A whole
    conversation, without its texts, has to fit one task.
    """
    return _trie(_paths(turns, conv_ids))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of equal conversations, which arrive as sorted runs of text."""
    last, first, digest = None, None, None
    for batch in batches:
        ids, digests = [], []
        for key, least, text in zip(*(batch.column(c).to_pylist() for c in ("key", "least", "ids"))):
            if key == last:
                digest.update(b",")
            else:
                if last is not None:
                    ids.append(first)
                    digests.append(digest.hexdigest())
                last, first, digest = key, least, hashlib.sha256()
            digest.update(text.encode())
        yield pa.record_batch({"ends_id": pa.array(ids, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
    if last is not None:
        yield pa.record_batch({"ends_id": pa.array([first], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()])})


def conversation_trie_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`conversation_trie` and, for each, ends_sha256: a digest of the ids that end there.

    The ids are written in decimal, ascending, with commas between them.
    """
    paths = _paths(turns, conv_ids)
    # Up to 4,096 neighbouring ids become one text before they are shuffled to their digest.
    runs = paths.select(F.md5("path").alias("key"), F.shiftright("conv_id", 12).alias("run"), "conv_id").groupBy("key", "run") \
        .agg(F.min("conv_id").alias("least"), F.expr("array_join(transform(sort_array(collect_list(conv_id)), x -> string(x)), ',')").alias("ids"))
    members = runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(_members, "ends_id long, ends_sha256 string")
    return _trie(paths).join(members, "ends_id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
