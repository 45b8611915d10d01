"""Session helpers: checkpointing and output locations taken from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "panelbeam.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext setting wins; otherwise the session setting is applied to
    the context. No local default is invented: a job that needs to cut its
    lineage fails clearly when the cluster names no shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but stores a columnar table, so later
    stages read only the columns they need. The folder is new for every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/panelbeam-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """The stable folder where the job ``name`` writes its output.

    It lies under ``panelbeam.output.dir`` when the session sets it, else under
    ``panelbeam-output`` in the shared ``spark.checkpoint.dir``, so every
    executor can reach it and a rerun finds what an earlier run wrote.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise RuntimeError(
                f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder every executor can reach"
            )
        root = f"{shared.rstrip('/')}/panelbeam-output"
    return f"{root.rstrip('/')}/{name}"
