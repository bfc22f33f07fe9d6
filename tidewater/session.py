"""Session settings the jobs are tuned for.

The library never needs its own session: every job takes the caller's
``SparkSession``. These settings are what we recommend for a cluster and use in
the command-line runner and the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins from measured sizes (broadcasting a side
    # only when it is really small), coalesces small partitions and splits skewed
    # ones, which the hot tickers and heavy users need.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Zone-less timestamps everywhere; the session zone only matters for display.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Keyed stream state lives in RocksDB, off the JVM heap; each micro-batch
    # checkpoints only the changed keys.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "tidewater") -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF`.

    Without ``master`` the launcher's master is used (``spark-submit --master``, or
    local mode for a plain Python process); without ``shuffle_partitions`` the
    cluster's setting stays, with adaptive execution sizing partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
