"""Near-duplicate embeddings by passes of random cells.

Each pass divides the vectors of a label into cells by their signs under a few random projections
and compares all vectors of a cell. How often two vectors share a cell depends on the angle between
them alone, so the number of passes holds however crowded the others lie. Links of all passes are
united into components; the links of each vector are then counted exactly within its component.
Equal vectors are merged first and only counted, so copies cost nothing beyond that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, local_roots
from tidewater.llm.store import stored
from tidewater.sources.tables import read_table

MISS = 1e-4         # accepted chance that no pass brings a pair at the threshold into one cell
CELL = 1024         # vectors of a cell compared at a time with as many others; sending a vector costs about as much
SIGNS = 24          # most signs that name a cell
BLOCK = 64          # vectors of a component compared at a time with as many others


def passes_needed(signs: int, threshold: float) -> int:
    """Passes after which a pair at ``threshold`` has shared all ``signs`` once, but for MISS.

    Two vectors at an angle a share one sign with probability 1 - a / pi.
    """
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return math.ceil(math.log(MISS) / math.log(max(MISS, 1 - together)))


def _rows(lists: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix of unit rows in double precision."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _cells(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The cell of each vector in each of its ``turns``, named by its first ``signs`` signs."""
    powers = 2 ** np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            unit, turns = _rows(part.column("embedding")), part.column("turns").to_numpy()
            planes = np.random.default_rng([size, 7])
            for turn in range(turns.max()):
                cell = (unit @ planes.standard_normal((size, SIGNS)) > 0) @ powers >> SIGNS - part.column("signs").to_numpy()
                rows = pa.record_batch([pa.array(np.full(len(unit), turn, np.int32)), pa.array(cell),
                                        *[part.column(c) for c in columns]], ["turn", "cell", *columns])
                yield rows.filter(pa.array(turns > turn))


def _neighbours(group: pa.Table, threshold: float) -> pa.Table:
    """Links between the two blocks of a group, or within its only block; enough of them to connect all that are linked."""
    unit, ids = _rows(group.column("embedding")), group.column("vec_id").to_numpy()
    block = group.column("block").to_numpy()
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    others = unit[high].T
    moved = root = np.zeros(0, np.int64)
    for first in range(0, len(low), 256):
        some = low[first:first + 256]
        left, right = np.nonzero(unit[some] @ others >= threshold)
        root = local_roots(len(ids), np.concatenate([moved, some[left]]), np.concatenate([root[moved], high[right]]))
        moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"src": ids[moved], "dst": ids[root[moved]]})


def _plan(ready: DataFrame, threshold: float) -> DataFrame:
    """Signs and passes for the vectors of each label and size: those that take the least work.

    Counts how many vectors share each run of signs in one pass. Where they crowd, more signs hardly
    part them, and a single pass that compares all of them can be the cheapest.
    """
    kinds = ["label", "size"]
    shared = ready.withColumns({"signs": F.lit(SIGNS), "turns": F.lit(1)}) \
        .mapInArrow(partial(_cells, columns=kinds), "turn int, cell long, label long, size int") \
        .groupBy(*kinds, "cell").count().withColumn("signs", F.explode(F.sequence(F.lit(0), F.lit(SIGNS), F.lit(2)))) \
        .groupBy(*kinds, "signs", F.expr(f"shiftright(cell, {SIGNS} - signs)").alias("cell")).agg(F.sum("count").alias("n"))
    passes = F.array(*[F.lit(passes_needed(k, threshold)) for k in range(SIGNS + 1)])
    work = shared.groupBy(*kinds, "signs").agg(F.sum(F.col("n").cast("double") * (F.col("n") + CELL)).alias("work")) \
        .withColumn("turns", F.get(passes, F.col("signs")))
    return work.groupBy(*kinds).agg(F.min_by(F.struct("signs", "turns"), F.struct(F.col("work") * F.col("turns"), "signs")).alias("plan")) \
        .select(*kinds, "plan.*")


def _links(ready: DataFrame, threshold: float, kind: str) -> DataFrame:
    """Links within the cells of all passes; a cell larger than CELL is compared in blocks."""
    planned = ready.join(stored(_plan(ready, threshold), "plan"), ["label", "size"])
    cell = ["turn", "label", "size", "cell"]
    large = stored(planned.mapInArrow(partial(_cells, columns=["label", "size"]), "turn int, cell long, label long, size int")
                   .groupBy(*cell).agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks")).where("blocks > 1"), "cells")
    placed = planned.mapInArrow(partial(_cells, columns=["label", "size", "vec_id", "embedding"]),
                                f"turn int, cell long, label long, size int, vec_id long, embedding {kind}") \
        .join(large, cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select(*cell, "vec_id", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        return _neighbours(group, threshold)

    return placed.groupBy(*cell, "low", "high").applyInArrow(compare, "src long, dst long")


def _merged(ready: DataFrame) -> DataFrame:
    """Add ``first``, the smallest vec_id among equal vectors of a label, and ``copies``, their number.

    Two 64-bit hashes stand for a vector, so counting moves no embeddings. Only vectors that come again are
    joined back, one row for each, and Spark can split the rows of a very common one.
    """
    equal = ["label", "size", "hash", "check"]
    hashed = ready.withColumns({"hash": F.xxhash64("embedding"), "check": F.xxhash64(F.lit("check"), "embedding")})
    again = hashed.groupBy(*equal).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return hashed.join(again, equal, "left").select(
        *ready.columns, F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))


def _count(group: pa.Table, threshold: float) -> pa.Table:
    """Links of each vector, copies counted, across the two blocks of a group, or within its only block."""
    unit = _rows(group.column("embedding"))
    block = group.column("block").to_numpy()
    near = unit @ unit.T >= threshold
    alone = block.min() == block.max()
    if alone:
        np.fill_diagonal(near, True)
    else:
        near &= block[:, None] != block[None, :]
    links = np.where(near, group.column("copies").to_numpy(), 0).sum(1) - int(alone)    # not with itself
    return pa.table({"first": group.column("vec_id"), "links": links})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine similarity is at least ``threshold``.

    Takes vec_id (long), embedding (array of float or double) and label; returns one row per input
    row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable,
    itself included) and kept (vec_id = component_id). A vector that is null, empty or zero or holds
    a null or non-finite component, and one without label or vec_id, links with nothing. Vectors of
    different length never link. Rows that repeat a vec_id count as one vector. A pair right at
    the threshold is missed once in 10,000 times (MISS), closer ones less often. Vectors that crowd
    around a common direction, and the members of a component, are compared all with all in blocks:
    time grows with the square of their number, while each task and each result stays small. Equal vectors
    count as one there. An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.expr("""vec_id is not null and label is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(embedding, x -> x <> 0)""")
    ready = stored(vectors.where(usable).select("vec_id", "embedding", F.xxhash64("label").alias("label"),
                                                F.size("embedding").alias("size")).dropDuplicates(["vec_id"]), "vectors")
    kind = vectors.schema["embedding"].dataType.simpleString()
    merged = stored(_merged(ready), "merged")
    distinct = merged.where("vec_id = first").drop("first")
    found = connected_components(_links(distinct.drop("copies"), threshold, kind))

    sizes = stored(found.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "sizes")
    members = distinct.join(found.join(sizes, "component").withColumnRenamed("node", "vec_id"), "vec_id") \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select("vec_id", "embedding", "copies", "component", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def count(group: pa.Table) -> pa.Table:
        return _count(group, threshold)

    links = stored(members.groupBy("component", "low", "high").applyInArrow(count, "first long, links long")
                   .groupBy("first").agg(F.sum("links").alias("n_links")), "counts")
    linked = merged.select("vec_id", "first", "copies").join(links.join(found.withColumnRenamed("node", "first"), "first"), "first", "left") \
        .select("vec_id", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return vectors.select("vec_id").join(linked, "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"),
                F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of ``embeddings`` within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
