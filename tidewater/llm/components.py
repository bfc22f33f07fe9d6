"""Connected components of a graph of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (src, dst: long) the smallest node it reaches.

    Returns (node, component). Links point from the larger node to the smaller one. Each round first
    moves their lower ends to the smallest node linked below these, then links everything below a node
    to the smallest node there (R. Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    Links that become equal are merged, so a group with many links a node soon has one for each node, and
    long chains shrink by a factor each round. Joins read written tables, so Spark can split the
    partition of a node with very many links. Self-links are allowed; no links give no rows.
    """
    given = stored(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    down = given.where("src <> dst")
    while not _settled(down):
        below = _lowest(down).select(F.col("node").alias("dst"), "low")
        down = stored(down.join(below, "dst", "left").select("src", F.coalesce("low", "dst").alias("dst")).distinct(), "links")
        lowest = stored(_lowest(down), "lowest")
        beside = down.join(lowest.withColumnRenamed("node", "src"), "src").where("dst <> low").select("dst", "low")
        down = stored(lowest.union(beside).distinct().toDF("src", "dst"), "links")
    return down.union(down.select("dst", "dst")).union(given.where("src = dst")) \
        .groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))


def _lowest(down: DataFrame) -> DataFrame:
    return down.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("low"))


def _settled(down: DataFrame) -> bool:
    """Whether every node has either one link down, to the smallest node of its group, or none."""
    ends = down.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")) \
        .union(down.select("dst", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").count() == 0
