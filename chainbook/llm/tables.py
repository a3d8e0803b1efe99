"""Reading input tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.session import CHECKPOINT_SETTING, has_shared_root, shared_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder.

    A session on one machine that names no shared folder gets a temporary one;
    a cluster session must name it, because executors share nothing else.
    """
    if not has_shared_root(spark):
        if not spark.sparkContext.master.startswith("local["):
            return shared_root(spark)
        spark.conf.set(CHECKPOINT_SETTING, tempfile.mkdtemp(prefix="chainbook-"))
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reread the files, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells apart rows that repeat an id with another text; NULL text has its own key."""
    return F.xxhash64(F.col(text), F.col(text).isNull())
