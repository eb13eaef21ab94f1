"""Session helpers: where jobs write side outputs and stream checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write side outputs, saved models and stream checkpoints below it, so
    that every executor, and a restarted driver, can reach them. A local-mode
    session without the setting gets a new scratch folder, since its only
    executor shares the machine; any other session must name a shared folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example a distributed file system)"
            )
        root = tempfile.mkdtemp(prefix="cohortlab-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/cohortlab/{name}-{uuid.uuid4().hex[:12]}"
