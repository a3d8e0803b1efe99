"""Tables that streaming jobs keep: every write can be repeated after a stop without changing the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.plans.ingest import new_events_only
from chainbook.session import ensure_checkpoint_dir, read_parquet_if_exists
from chainbook.sources.versions import VersionedTables


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the events of ``batch`` that earlier batches did not bring; return them.

    Events carry the id of their batch.  A batch that is replayed after a stop
    therefore finds the same new events again, and replaces what it had written.
    """
    ensure_checkpoint_dir(spark)
    stored = read_parquet_if_exists(spark, path)
    earlier = None if stored is None else stored.where(F.col("batch_id") != batch_id)
    fresh = new_events_only(batch, earlier).checkpoint()
    rows = fresh.repartition("block_date").withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(rows, path, "batch_id", "block_date")
    return fresh


def keyed_table(spark: SparkSession, path: str, keys: Sequence[str], merge: Mapping[str, Column]) -> VersionedTables:
    """A table with one row per ``keys`` that batches add to; ``merge`` combines the values of a key."""

    def merged(name: str, rows: DataFrame) -> DataFrame:
        values = [how.cast(rows.schema[column].dataType).alias(column) for column, how in merge.items()]
        return rows.groupBy(*keys).agg(*values)

    return VersionedTables(spark, path, merge=merged)


def put_deltas(table: VersionedTables, deltas: DataFrame, batch_id: int) -> None:
    """Add what one batch brings; a replay of a batch that was committed adds nothing."""
    last = table.latest().bound
    if last is None or int(last) < batch_id:
        table.commit({"rows": deltas}, str(batch_id))


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
