"""Where jobs keep their tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.chainbook.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    ``spark.chainbook.outputDir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  Jobs never fall back to a machine-local folder:
    an executor may die at any time, and only a shared folder survives it.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} (or {OUTPUT_SETTING}) to a shared folder")
    return root.rstrip("/")


def has_shared_root(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for tables and checkpoints."""
    return bool(spark.conf.get(OUTPUT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/chainbook/{job}/{uuid.uuid4().hex}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
