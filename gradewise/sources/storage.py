"""Where jobs keep intermediate output.

Jobs that need scratch space (staged files, checkpoints, written reports
read back for checking) put it under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see it.
Only when a local session names none, as in tests, is a fresh private folder
created and registered as the checkpoint folder; a cluster must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradewise-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder path under the checkpoint root.

    The folder is not created here; Spark writers create it.  A new name per
    call means a retried job never mixes its output with an earlier attempt.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else join_path(base_dir, f"{name}.parquet")
