"""Where a job may keep intermediate state: the shared checkpoint folder named by the session.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach; iterative
model fits and streams keep their recovery state there, so losing an executor costs a
recomputation from the last checkpoint rather than the whole lineage. A local session without
the setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return re.match(r"local(\[|$)", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for RDD and DataFrame checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without it gets a temporary one; a
    cluster must name a folder that all executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="ratescope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run's intermediate tables under the shared folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
