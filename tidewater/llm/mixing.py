"""Mixing sources to target weights by entropy balancing.

Document rates are those that stay closest to taking every document once, by relative entropy, while
each source gives its target number of words and no document is taken more than twice. They grow or
fall exponentially with a document's size, so most documents of a source change little and its longest
ones change most. The dual is convex with one unknown per source; Newton steps solve it with distributed
sums. Rates are then rounded into whole copies, plus one partial copy per source that makes the total exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.llm.words import slices, split_words
from tidewater.sources.tables import read_table

WEIGHTS = (5, 2, 1)     # of the sources in order of their names, repeating
SHARE = 1.5             # words of the mix for each word of the corpus
MOST = 2.0              # copies of a document at most
GROUPS = 4096           # parts in which the documents of a source are lined up


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.record_batch([*part.columns[:-1], pa.array(split_words(part.column("text")).counts, pa.int64())],
                                  [*part.schema.names[:-1], "size"])


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> dict[str | None, float]:
    """Words to take from each source: by weight, but never above ``most`` times its size.

    Sources come in code point order, null last. What a full source can't take is shared again among
    the others by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(targets) < len(names):
        open_ = [name for name in names if name not in targets]
        each = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if each * weight[name] > most * sizes[name]]
        for name in full or open_:
            targets[name] = most * sizes[name] if full else each * weight[name]
        left -= sum(targets[name] for name in full)
    return targets


def _rate(most: float) -> Column:
    """Copies of a document by its size and its source's tilt."""
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))


def tilts(counts: DataFrame, sizes: dict[str | None, int], targets: dict[str | None, float], most: float) -> dict[str | None, float]:
    """Solve for each source's tilt: with it, the rates times the sizes, summed, meet the source's target.

    ``counts`` holds the number of documents per source and size. Newton's method on the dual; each step
    sums words and their slope in Spark, and only these sums per source reach the driver. A step that
    leaves the interval known to hold the answer is replaced by the interval's middle.
    """
    found = {name: 0.0 for name in targets}
    low = {name: min(0.0, math.log(targets[name] / size)) for name, size in sizes.items() if size}
    high = {name: math.log(most) if targets[name] > sizes[name] else 0.0 for name in low}
    found |= {name: high[name] for name in low if targets[name] >= most * sizes[name]}      # everything as often as allowed
    open_ = {name for name in low if targets[name] < most * sizes[name]}
    rate = _rate(most)
    words = F.col("size") * F.col("count")
    while open_:
        now = counts.sparkSession.createDataFrame([(name, found[name]) for name in open_], "name string, tilt double")
        sums = counts.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("name"))).groupBy("name") \
            .agg(F.sum(words * rate).alias("words"), F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0)).alias("slope")).collect()
        for name, given, slope in sums:
            short = targets[name] - given
            (low if short > 0 else high)[name] = found[name]
            if abs(short) <= 1e-7 * targets[name] or high[name] - low[name] <= 1e-15:
                open_.remove(name)
                continue
            found[name] += short / slope if slope else math.inf
            if not low[name] < found[name] < high[name]:
                found[name] = (low[name] + high[name]) / 2
    return found


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Decide how many words of each document a mix with the given source weights takes.

    Takes doc_id (long), text and source. The number of distinct sources must fit the driver: it
    keeps one row of sums for each. Returns per row: doc_id, size (words), source_size, target (both
    of its source) and taken: a whole number of copies, the document's rate rounded down or up. Up are
    rounded the documents whose random number, drawn from doc_id, exceeds the rate's fraction least, as many
    as the source's target asks for, so reruns agree; the last of them may be taken in part. Null texts have no words, null is a
    source of its own, repeated rows are documents of their own, and no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    documents = stored(texts.mapInArrow(_sizes, "doc_id long, source string, size long"), "sizes")
    spark = docs.sparkSession
    sizes = {r.source: r.size for r in documents.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    counts = stored(documents.groupBy("source", "size").count(), "size-counts")
    plan = [(name, size, targets[name], tilt) for name, tilt in tilts(counts, sizes, targets, most).items() for size in [sizes[name]]]
    plan = spark.createDataFrame(plan, "name string, source_size long, target double, tilt double")
    of_source = F.col("source").eqNullSafe(F.col("name"))
    whole = F.floor(_rate(most) + 1e-9)
    extra = counts.join(F.broadcast(plan), of_source).groupBy("name", "source_size", "target", "tilt") \
        .agg(F.sum(whole * F.col("size") * F.col("count")).alias("whole")) \
        .withColumn("extra", F.round(F.col("target") - F.col("whole")).cast("long")).drop("whole")

    drawn = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(1 << 40)) / float(1 << 40)
    lined = documents.join(F.broadcast(extra), of_source).drop("name").withColumn("copies", whole) \
        .withColumn("room", F.least("size", F.floor((most - F.col("copies")) * F.col("size")))) \
        .withColumn("place", drawn - (_rate(most) - F.col("copies"))) \
        .withColumn("group", F.floor((F.col("place") + 1) * (GROUPS // 2)).cast("int"))
    groups = lined.groupBy("source", "group").agg(F.sum("room").alias("words"))
    ahead = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(F.col("source").alias("name"), F.col("group").alias("of"),
                           F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "group").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = lined.withColumn("inside", F.coalesce(F.sum("room").over(inside), F.lit(0))) \
        .join(groups, of_source & (F.col("group") == F.col("of")))
    left = F.col("extra") - F.col("before") - F.col("inside")
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size") + F.greatest(F.lit(0), F.least(left, "room"))).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mix_sources(read_table(spark, data_dir, "documents"))
