"""Where jobs keep the tables they make when the caller names no path.

The folder comes from the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be shared storage. Only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="content-triage-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
