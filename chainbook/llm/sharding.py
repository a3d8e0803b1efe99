"""Records in random order, dealt to shards of equal size by a shuffle in two passes.

The first pass scatters the records over buckets that fit a task's memory.  The
second shuffles each bucket (Spark's ``shuffle`` draws a Fisher-Yates permutation)
and writes it.  Buckets follow one another, and each shard takes its share of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.tables import settled

BUCKET_BYTES = 1 << 25


def text_size(text: str = "text") -> Column:
    """Bytes of a record: its text in UTF-8 and 8 for the id; NULL has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(8)


def sharded(
    records: DataFrame, shards: int, size: Column | None = None, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``(shard, slot, record)``: every row of ``records`` in a place of its own, in random order.

    Shards are numbered from 0 and hold equal numbers of rows, give or take one; ``slot``
    runs from 0 without gaps.  ``record`` holds the row with all of its columns, which may have
    any names and any type but map.  ``size`` estimates a row's bytes; by default it is
    :func:`text_size`.  Repeated rows, NULL and empty texts are rows like any other, and a table
    without rows fills no shard.

    The buckets are written once to the shared folder.  Rows of a shard lie in consecutive
    buckets, so writing the result by shard makes few files.
    """
    size = text_size() if size is None else size
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    # The position tells repeated rows apart, so that they scatter like all others.
    rows = records.select(F.struct("*").alias("record")).withColumn("position", F.monotonically_increasing_id())
    bucket = F.pmod(F.xxhash64(F.lit(seed), "position"), F.lit(buckets)).cast("int")
    scattered = rows.withColumn("bucket", bucket).repartitionById(buckets, F.col("bucket"))
    # Sorted first, so that the permutation does not depend on the order in which rows arrive.
    order = F.shuffle(F.sort_array(F.collect_list(F.struct("position", "record"))), seed)
    shuffled = scattered.groupBy("bucket").agg(order.alias("order")).select("bucket", F.posexplode("order"))
    written = settled(shuffled.select("bucket", "pos", "col.record"), "buckets")

    counts = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    starts = settled(counts.select("bucket", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("rows")), "starts")
    placed = written.join(starts, "bucket").withColumn("place", F.col("before") + F.col("pos"))
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div rows").cast("int"))
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return placed.select("shard", (F.col("place") - first).alias("slot"), "record")
