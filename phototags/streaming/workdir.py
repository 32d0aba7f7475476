"""Where jobs keep checkpoints and output tables.

Streaming checkpoints and the service's tables must live on storage that
every executor and a restarted driver can reach.  The location is the
session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder);
deployments set it to a shared path.  A local session without either gets
a new temporary folder; a cluster without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="phototags-work-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the work root."""
    return f"{work_root(spark)}/phototags/{name}-{uuid.uuid4().hex[:12]}"
