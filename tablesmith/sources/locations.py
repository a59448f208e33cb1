"""Shared locations for job outputs and checkpoints.

On a cluster every path here must be on storage all executors share. Output
folders default to the session's warehouse folder (or ``tablesmith.output.dir``
when set); checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``, which is read from the session and set only when unset.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..tracing import reads_data

OUTPUT_DIR_CONF = "tablesmith.output.dir"


def output_root(spark: SparkSession) -> str:
    """The root folder for job outputs: ``tablesmith.output.dir`` or the warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for one job over given inputs (so re-runs overwrite it
    and streams resume from it)."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:10] if inputs else "default"
    return f"{output_root(spark)}/tablesmith_out/{job}/{tag}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set under the output root when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or f"{output_root(spark)}/tablesmith_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, so a lost
    executor never forces recomputation from the start. The rows are computed once,
    by the checkpoint's own job."""
    reads_data()
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
