"""Where jobs keep their checkpoints and tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  Only when that setting is absent, as in
a local test session, is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shardline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{work_root(spark)}/shardline/{name}-{uuid.uuid4().hex[:12]}"
