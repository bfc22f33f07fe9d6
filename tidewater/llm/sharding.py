"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard has many places on a ring of hash values. A document belongs to the next place clockwise
from its own hash. A shard takes documents until it is full; those beyond go on clockwise to the next
place of a shard with room. So shards are equally full, and as places stay where they are when a shard
is added, most documents stay too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import mix
from tidewater.sources.tables import read_table

CELL_BITS = 16      # the ring has 65,536 cells: only their counts reach the driver, whatever the number of rows
PLACES = 256        # of each shard on the ring
SHARDS = 24


def ring_owners(shards: int) -> np.ndarray:
    """The shard that each cell of the ring belongs to: that of the next place clockwise."""
    shard = np.repeat(np.arange(shards, dtype=np.uint64), PLACES)
    place = np.tile(np.arange(PLACES, dtype=np.uint64), shards)
    cell = (mix(mix(shard + np.uint64(1)) + place) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    cell, first = np.unique(cell, return_index=True)
    following = np.searchsorted(cell, np.arange(1 << CELL_BITS)) % len(cell)
    return shard[first][following].astype(np.int64)


def deal(counts: np.ndarray, owners: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go, as (cell, first row, end row, shard, slot of the first row).

    ``counts`` are the rows per cell and ``room`` the rows that each shard takes, which must suffice. A
    shard first takes the rows of its own cells, in the order of the ring; then those that found it full
    go on clockwise.
    """
    order = np.argsort(owners, kind="stable")
    ends = np.cumsum(counts[order])
    owned = np.bincount(owners, counts, len(room)).astype(np.int64)
    slot = np.empty_like(counts)
    slot[order] = ends - counts[order] - np.repeat(np.cumsum(owned) - owned, np.bincount(owners, minlength=len(room)))
    taken = np.clip(room[owners] - slot, 0, counts)
    plan = [(c, 0, int(taken[c]), int(owners[c]), int(slot[c])) for c in np.flatnonzero(taken).tolist()]
    filled = np.minimum(owned, room)
    open_ = np.flatnonzero((filled < room)[owners])
    for cell in np.flatnonzero(taken < counts).tolist():
        first = int(taken[cell])
        while first < counts[cell]:
            shard = int(owners[open_[np.searchsorted(open_, cell) % len(open_)]])
            more = int(min(counts[cell] - first, room[shard] - filled[shard]))
            plan.append((cell, first, first + more, shard, int(filled[shard])))
            first += more
            filled[shard] += more
            if filled[shard] == room[shard]:
                open_ = open_[owners[open_] != shard]
    return plan


def assign_shards(rows: DataFrame, key: Column, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (the row's number there, without gaps) to ``rows``.

    ``key`` alone decides where on the ring a row begins. Without ``slack`` the shards' row counts are at
    most one apart; with it, a shard takes up to that share more than the mean, and fewer rows move when
    a shard is added. ``rows`` is read twice, so it should be a stored table. Equal rows may trade
    places. Rows with a null key all begin at one cell; an empty table gives no rows.
    """
    cell = F.shiftrightunsigned(F.xxhash64(key), 64 - CELL_BITS).cast("int")
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for r in rows.groupBy(cell.alias("cell")).count().collect():
        counts[r[0]] = r[1]
    total = int(counts.sum())
    room = total // shards + (np.arange(shards) < total % shards) + int(slack * total / shards)
    names = ["cell", "first", "end", "shard", "slot"]
    plan = rows.sparkSession.createDataFrame(deal(counts, ring_owners(shards), room), "cell int, first long, end long, shard int, slot long")
    plan = plan.select(F.struct(*names).alias("to"))
    inside = Window.partitionBy(F.col("at.cell")).orderBy("at.place", *[F.col(f"row.{c}") for c in rows.columns])
    placed = rows.select(F.struct("*").alias("row"), F.struct(cell.alias("cell"), F.xxhash64(key).alias("place")).alias("at")) \
        .withColumn("number", F.row_number().over(inside) - 1)
    here = (F.col("at.cell") == F.col("to.cell")) & (F.col("number") >= F.col("to.first")) & (F.col("number") < F.col("to.end"))
    return placed.join(F.broadcast(plan), here) \
        .select("row.*", F.col("to.shard").alias("shard"), (F.col("to.slot") + F.col("number") - F.col("to.first")).alias("slot"))


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards whose row counts are at most one apart.

    Takes doc_id (long) and text. Returns one row per input row: doc_id, size (bytes of its text and 8
    more, for its length in a shard file), text_crc32, shard and slot. A null text counts as an empty one.
    Rows that repeat a doc_id begin at the same place of the ring; those without one begin where their
    text's checksum says. An empty table gives no rows.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sizes = stored(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32")), "sizes")
    return assign_shards(sizes, F.coalesce("doc_id", "text_crc32"), shards)


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``docs`` (doc_id, text and more) as one folder per shard, ``shard=0`` and so on, in the order of their slots."""
    where = stored(document_shards(docs, shards).select(F.struct("doc_id", "text_crc32").alias("of"), "shard", "slot")
                   .withColumn("copy", F.row_number().over(Window.partitionBy("of").orderBy("shard", "slot"))), "shards")
    of = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    keyed = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("doc"), of.alias("of"))
    keyed = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("of").orderBy(F.hash("doc"))))
    keyed.join(where, ["of", "copy"]).select("doc.*", "shard", "slot").repartitionByRange("shard", "slot") \
        .sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of equal row counts."""
    return document_shards(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
