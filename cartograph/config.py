"""Where jobs put intermediate and output data.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that need
scratch space (stored lookups, stream checkpoints, report folders when the
caller gives none) make a fresh sub-folder there.  Only when the setting is
absent, as in a local test session, is a folder of our own chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``): executors on other
    machines cannot see a folder local to the driver.  A local-mode session
    without the setting gets a fresh local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = context.getCheckpointDir() or tempfile.mkdtemp(prefix="cartograph-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder: computes once, cuts lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
