"""Session helpers: the shared folder jobs use for checkpoints and working tables.

On a cluster the folder comes from ``spark.checkpoint.dir`` (or an earlier
``SparkContext.setCheckpointDir``) and must be on shared storage; jobs never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured for this session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context.

    In local mode (one machine, so any folder is shared) a fresh temporary folder is
    used when none is configured; on a cluster a missing setting is an error.
    """
    found = checkpoint_dir(spark)
    if not found and spark.sparkContext.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="stormcart-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    found = checkpoint_dir(spark)
    if found:
        require_checkpoint_dir(spark)
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return require_checkpoint_dir(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for working tables under the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), "stormcart", *parts)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used working folder (one per run) under the shared folder."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    This cuts the lineage like a reliable checkpoint, but runs the plan only once
    (an eager checkpoint computes it a second time to save it), and the re-read table
    carries real file sizes for the planner's join decisions. Zstandard makes it about a
    quarter smaller than Spark's default.
    """
    path = fresh_work_dir(df.sparkSession, f"materialized/{name}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
