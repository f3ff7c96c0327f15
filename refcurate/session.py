"""Session helpers: reading tables, scratch folders and the checkpoint folder.

Jobs that write (releases, snapshots, checkpoints) need a folder that every
executor can reach. On a cluster that folder is ``spark.checkpoint.dir``; the
helpers here read it from the session and only fall back to a private
temporary folder when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (file or directory ``name.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's ``spark.checkpoint.dir``. When it is unset and Spark runs
    in local mode, a fresh temporary folder is created and registered, so that
    ``DataFrame.checkpoint`` works in tests and notebooks. On a cluster an unset
    value is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="refcurate-checkpoints-")
    log.warning("spark.checkpoint.dir unset; using local folder %s", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/refcurate-{purpose}-{uuid.uuid4().hex[:12]}"
