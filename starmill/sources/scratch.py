"""The shared folder a job may write intermediate tables to.

Intermediate results that must be computed exactly once (dense surrogate
keys, the materialised star, check findings) are written under the folder
the cluster names in ``spark.checkpoint.dir``: it is reachable from every
executor and survives the loss of any of them.  A machine-local temporary
folder would not.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: starmill needs a folder reachable by every executor "
            "for intermediate tables"
        )
    return configured.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder."""
    return os.path.join(shared_dir(spark), "starmill", f"{purpose}-{uuid.uuid4().hex}")
