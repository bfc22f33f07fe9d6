"""Where jobs write: the shared folder named by ``spark.checkpoint.dir``.

On a cluster this setting names a shared file system (HDFS, object store) that
every executor reaches, so written tables and stream checkpoints survive the
loss of any executor. The jobs read the setting from the session and never fall
back to a machine-local folder there; only a local-mode session without the
setting (a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output and stream checkpoints."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tidewater-")    # found again through the context
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared root, for one job's tables."""
    return f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
