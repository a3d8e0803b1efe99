"""First in, first out: which received items each sent event uses up.

Number the items that a wallet receives in order of receipt.  A receipt then covers an
interval of numbers, and a sent event uses up the next numbers that are not used yet.
Matching receipts with sent events is an overlap of two rows of intervals, and both
kinds follow one another without overlaps of their own.  So one pass over all interval
starts finds every match, without comparing each receipt with each sent event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.functions.amounts import INT38
from chainbook.operators.ranking import Slices


def with_holdings(
    flows: DataFrame, order: Sequence[Column], group_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """``flows`` with the interval of item numbers that each row receives or uses up.

    ``received`` and ``sent`` are item counts of at least 0, one of them 0.  ``order`` is a
    total order within a group.  ``first`` and ``next`` bound the interval.  A sent
    event uses up at most what the group holds at that moment: ``covered`` of its items.  The
    rest was never received, and later receipts do not make up for it.
    """
    slices = Slices(flows, order, group_cols, partitions)
    slices.add_running("sum", ["received", "sent"], "_all_")
    slices.rows = (
        slices.rows.withColumn("_got", (F.col("_all_received") - F.col("received")).cast(INT38))
        .withColumn("_gave", (F.col("_all_sent") - F.col("sent")).cast(INT38))
        .withColumn("_net", (F.col("_got") - F.col("_gave")).cast(INT38))
    )
    # The lowest net count so far tells how many items were sent without being held.
    slices.add_running("min", ["_net"], "_least")
    unheld = F.least(F.col("_least_net"), F.lit(0).cast(INT38))
    covered = F.least(F.col("sent"), F.col("_net") - unheld).cast(INT38)
    first = F.when(F.col("received") > 0, F.col("_got")).otherwise(F.col("_gave") + unheld).cast(INT38)
    rows = slices.rows.withColumn("covered", covered).withColumn("first", first)
    rows = rows.withColumn("next", (F.col("first") + F.col("received") + F.col("covered")).cast(INT38))
    return rows.drop("_slice", "_all_received", "_all_sent", "_got", "_gave", "_net", "_least_net")


def matched_lots(
    held: DataFrame,
    group_cols: Sequence[str],
    lot: Sequence[str],
    use: Sequence[str],
    uses: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row for every receipt and sent event that share items: ``group_cols``, ``lot``, ``use`` and ``items``.

    ``held`` comes from :func:`with_holdings`.  ``lot`` and ``use`` are structs of the columns
    named, taken from the receipt and from the sent event.  ``uses`` limits the sent events.
    A group with very many rows is spread over tasks.
    """
    received, sent = F.col("received") > 0, F.col("covered") > 0
    if uses is not None:
        sent &= uses
    sides = held.where(received | sent).select(
        *group_cols,
        "first",
        received.alias("is_lot"),
        # Starts rise within a group, so the latest struct is also the largest.
        F.when(received, F.struct("first", "next", *lot)).alias("lot"),
        F.when(~received, F.struct("first", "next", *use)).alias("use"),
    )
    slices = Slices(sides, [F.asc("first"), F.desc("is_lot")], group_cols, partitions)
    slices.add_running("max", ["lot", "use"], "last_")
    items = (F.least("last_lot.next", "last_use.next") - F.col("first")).cast(INT38)
    matches = slices.rows.where("last_lot IS NOT NULL AND last_use IS NOT NULL").select(
        *group_cols, F.col("last_lot").alias("lot"), F.col("last_use").alias("use"), items.alias("items")
    )
    return matches.where(F.col("items") > 0)
