"""Small helpers shared by the report modules."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.amounts import INT38
from chainbook.session import new_run_dir
from chainbook.sources.ledger import Ledger


def load(spark: SparkSession, data_dir: str, **config_options) -> Ledger:
    """The ledger of a folder holding the raw feeds and the registry."""
    return Ledger.from_raw(spark, data_dir, **config_options)


def as_table(report: DataFrame, name: str) -> DataFrame:
    """``report`` written to a fresh folder of the job ``name`` in the shared folder, and read from there."""
    spark = report.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def hour_ceiling(moment: datetime) -> datetime:
    """The first whole hour at or after ``moment``.

    ``hour_of(t) >= start`` holds exactly when ``t >= hour_ceiling(start)``;
    the second form compares the raw column, so Parquet can skip row groups.
    """
    floor = moment.replace(minute=0, second=0, microsecond=0)
    return floor if floor == moment else floor + timedelta(hours=1)


def qty0() -> Column:
    """Event quantity with NULL counted as 0."""
    return F.coalesce(F.col("quantity"), F.lit(0).cast(INT38))


def collection_name(ledger: Ledger) -> Column:
    """``'primary'`` or ``'reward'`` for events of the two watched collections."""
    return F.when(F.col("contract") == ledger.lit("primary"), F.lit("primary")).when(
        F.col("contract") == ledger.lit("reward"), F.lit("reward")
    )


def watched_collections(ledger: Ledger) -> Column:
    return F.col("contract").isin(ledger.lit("primary"), ledger.lit("reward"))


def dec0(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(INT38)


def one_row(df: DataFrame) -> DataFrame:
    """Mark a global aggregate (always exactly one row) as safe to broadcast."""
    return F.broadcast(df)


def without_known(ledger: Ledger, df: DataFrame, column: str) -> DataFrame:
    """``df`` without the rows whose binary address in ``column`` is in the registry, whatever its role."""
    known = ledger.registry.select(F.unhex(F.substring("address", 3, 40)).alias("known"))
    return df.join(known, df[column] == known["known"], "left_anti")
