"""Near-duplicate documents by min-max hashing of their word shingles.

Under each hash function a document keeps both the smallest and the largest value of its shingles.
Two documents agree on either with a probability equal to their Jaccard similarity, so one
evaluation serves two signature values. Bands of signature values group likely pairs into
families; links are then confirmed on the full shingle sets within each family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, local_roots
from tidewater.llm.store import stored
from tidewater.llm.words import mix, slices, split_words, windows
from tidewater.sources.tables import read_table

FUNCTIONS = 60      # hash functions; each gives a minimum and a maximum
BAND = 5            # signature values a band holds: 24 bands miss a pair at 0.8 once in 15,000
BLOCK = 64          # documents of a large family compared at a time with as many others
_LOW48 = np.uint64((1 << 48) - 1)

SIGNATURES = "doc_id long, row long, n_shingles long, set_a long, set_b long, bands array<long>"


def row_key() -> Column:
    """Identity of a document by doc_id and text together: only equal copies of a row share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (row, 48-bit hash), sorted by both.

    A shingle is ``length`` consecutive words, A-Z lower-cased; a text with fewer words has its whole
    sequence as its only one, and a text without words has none. Takes at most 65,536 texts.
    """
    words = split_words(texts, lower=True)
    key, whole = windows(words, length)
    row = words.row[whole].astype(np.uint64)
    key = key[whole]
    first = np.concatenate([[0], np.cumsum(words.counts)])[:-1]
    for n in range(1, length):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            row = np.concatenate([row, short.astype(np.uint64)])
            key = np.concatenate([key, windows(words, n)[0][first[short]] + np.uint64(n)])
    packed = np.sort((row << np.uint64(48)) | (key >> np.uint64(16)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    return (packed >> np.uint64(48)).astype(np.int64), packed & _LOW48


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(97).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for part in slices(batch):
            row, key = shingle_sets(part.column("text"), length)
            count = np.bincount(row, minlength=part.num_rows)
            have = np.flatnonzero(count)
            values = np.zeros((2 * FUNCTIONS, len(have)), np.uint64)
            sums = np.zeros((2, part.num_rows), np.uint64)
            if len(have):
                first = (np.cumsum(count) - count)[have]
                for k, factor in enumerate(factors):
                    hashed = key * factor >> np.uint64(32)
                    values[k] = np.minimum.reduceat(hashed, first)
                    values[FUNCTIONS + k] = np.maximum.reduceat(hashed, first)
                sums[0, have] = np.add.reduceat(mix(key), first)
                sums[1, have] = np.add.reduceat(mix(key + np.uint64(1 << 50)), first)
            bands = np.zeros((2 * FUNCTIONS // BAND, len(have)), np.uint64)
            for k in range(len(bands)):
                for value in values[k * BAND:(k + 1) * BAND]:
                    bands[k] = mix(bands[k] * np.uint64(31) + value + np.uint64(k))
            ends = np.cumsum((count > 0) * len(bands))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "row": part.column("row"),
                "n_shingles": pa.array(count, pa.int64()),
                "set_a": pa.array(sums[0].view(np.int64)),
                "set_b": pa.array(sums[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(bands.T.reshape(-1).view(np.int64))),
            })


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            row, key = shingle_sets(part.column("text"), length)
            ends = np.cumsum(np.bincount(row, minlength=part.num_rows))
            sets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                            pa.array(key.view(np.int64)))
            yield pa.record_batch({"row": part.column("row"), "family": part.column("family"),
                                   "blocks": part.column("blocks"), "shingles": sets})


def _compare(group: pa.Table, percent: int) -> pa.Table:
    """Compare the shingle sets of a group and link each document to the smallest one it reaches."""
    group = group.sort_by("row")
    sets = group.column("shingles").combine_chunks()
    size = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    _, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(size)), size)
    shared = seen[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
    common = np.zeros((len(size), len(size)))
    width = 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(size), width), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    union = size[:, None] + size[None, :] - common
    left, right = np.nonzero(np.triu(100 * common >= percent * union, 1))
    ids = group.column("row").to_numpy()
    root = ids[local_roots(len(ids), left, right)]
    linked = root != ids
    return pa.table({"src": ids[linked], "dst": root[linked]})


def _linked(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, percent)

    return groups.groupBy(*keys).applyInArrow(compare, "src long, dst long")


def _confirmed(docs: DataFrame, families: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the documents of each family, confirmed on full sets; enough of them to connect
    every pair of documents that are linked directly.

    A family larger than a block is compared in two steps, each linear in its size as long as most
    of it hangs together: every block with the first one, then every document that is still outside
    the family's largest part with all documents.
    """
    sizes = stored(families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "sizes")
    members = families.join(sizes, "component").select(F.col("node").alias("row"), F.col("component").alias("family"), "blocks")
    texts = docs.select(row_key().alias("row"), "text").join(members, "row").dropDuplicates(["row"])
    sets = stored(texts.mapInArrow(partial(_sets, length=length),
                                   "row long, family long, blocks int, shingles array<long>"), "sets")
    sets = sets.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    first = sets.where("block = 0 and blocks > 1").withColumn("block", F.explode(F.expr("sequence(1, blocks - 1)")))
    links = stored(_linked(sets.unionByName(first), ["family", "block"], percent), "links")

    large = sets.where("blocks > 1")
    parts = connected_components(links).withColumnRenamed("node", "row")
    parts = stored(large.select("row", "family").join(parts, "row", "left")
                   .withColumn("component", F.coalesce("component", "row")), "parts")
    main = parts.groupBy("family", "component").count().groupBy("family") \
        .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("members"),
             F.max("count").alias("inside"))
    main = stored(main.where("inside < members")
                  .withColumn("rests", F.ceil((F.col("members") - F.col("inside")) / BLOCK).cast("int")), "main")
    rest = parts.join(main, "family").where("component <> main") \
        .select("row", F.pmod(F.xxhash64("row", F.lit(1)), F.col("rests")).cast("int").alias("rest"))
    pairs = F.expr("""array_distinct(concat(
        transform(sequence(0, rests - 1), r -> struct(r as rest, block as block)),
        if(rest is null, array(), transform(sequence(0, blocks - 1), b -> struct(rest as rest, b as block)))))""")
    again = large.join(main.select("family", "rests"), "family").join(rest, "row", "left") \
        .select("row", "family", "shingles", F.explode(pairs).alias("pair")).select("row", "family", "shingles", "pair.*")
    return links.union(_linked(again, ["family", "rest", "block"], percent))


def _grouped(docs: DataFrame, length: int, percent: int, nameless: bool) -> DataFrame:
    """Every row's doc_id, row key, n_shingles and the ``first`` document (doc_id, row) of its group.

    ``first`` is null for texts without shingles and, unless ``nameless``, for rows without doc_id.
    """
    marks = stored(docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
                   .mapInArrow(partial(_signatures, length=length), SIGNATURES), "signatures")
    alone = F.col("n_shingles") == 0
    if not nameless:
        alone = alone | F.col("doc_id").isNull()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))
    classes = stored(marks.where(~alone).groupBy("set_a", "set_b").agg(first.alias("first"))
                     .withColumn("row", F.col("first.row")), "classes")
    firsts = marks.join(classes.select("row"), "row", "left_semi").dropDuplicates(["row"])
    keys = stored(firsts.select("row", F.explode("bands").alias("band")), "bands")
    hubs = stored(keys.groupBy("band").agg(F.min("row").alias("hub"), F.max("row").alias("last"))
                  .where("hub < last").select("band", "hub"), "hubs")
    likely = keys.join(hubs, "band").where("row <> hub").select(F.col("row").alias("src"), F.col("hub").alias("dst"))
    families = connected_components(likely)
    groups = connected_components(_confirmed(docs, families, length, percent)).withColumnRenamed("node", "row")
    linked = stored(groups.join(classes.select("row", "first"), "row"), "groups")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    named = stored(classes.join(linked.select("row", "component").join(leaders, "component"), "row", "left")
                   .select("set_a", "set_b", F.coalesce("leader", "first").alias("first")), "classes")
    found = marks.where(~alone).join(named, ["set_a", "set_b"]).select("doc_id", "row", "n_shingles", "first")
    return found.union(marks.where(alone).select("doc_id", "row", "n_shingles", F.lit(None).cast(named.schema["first"].dataType)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable over links, itself
    included) and kept (doc_id = component_id). Texts that are null, empty or blank have no shingles
    and link with nothing. Documents with equal sets form one class, compared once, so thousands of
    copies cost no more than one. Rows that repeat a doc_id come back as often, each grouped by its own
    text; a row without doc_id is compared with nothing and kept; an empty table gives an empty result.
    """
    component = F.coalesce("first.doc_id", "doc_id")
    return _grouped(docs, shingle_words, percent, nameless=False) \
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns, and all texts without words.

    The row with the smallest doc_id stays. Rows that repeat a doc_id, or have none, are compared like
    all others, and one of several equal copies stays.
    """
    rows = stored(_grouped(docs, shingle_words, percent, nameless=True).where("first is not null")
                  .groupBy("row").agg(F.count("*").alias("copies"), F.first("first.row").alias("first"))
                  .where("row <> first or copies > 1"), "surplus")
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row"))
    repeated = keyed.join(rows.where("row = first").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return keyed.join(rows.select("row"), "row", "left_anti").unionByName(repeated).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
