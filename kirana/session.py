"""Session-level helpers: shared scratch space and lineage cutting.

Jobs that must materialize intermediate results (dense key assignment, the
iterative graph algorithms, the table store of the end-to-end loads) write to
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only when a
session runs in local mode without that setting do we fall back to a fresh
temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Conditions of reads from a folder that no finished write has filled yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and scratch tables.

    Uses ``spark.checkpoint.dir`` when set.  In local mode without it, a new
    temporary folder is created once per session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
            "before running jobs that materialize intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="kirana-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable target folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable (not local) checkpoint.

    Used where a plan must not be recomputed differently, for example after a
    range partitioning whose sampled bounds decide the generated keys.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    token = uuid.uuid4().hex[:12]
    return f"{shared_root(spark)}/kirana-work/{purpose}-{token}"
