"""Pairing item transfers with the payment legs of the same transaction.

A transaction's ``m`` item events and ``n`` payment legs form ``m x n``
pairs.  Reports that only need sums over pairs never build them: an event's
pairs carry ``n x quantity`` items and the sum of the ``n`` leg amounts, so
joining each event with one pre-aggregated row per transaction gives the
same totals with a many-to-one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.functions.amounts import INT38, MONEY, from_units, rounded_ratio, to_units


def legs_per_transaction(legs: DataFrame) -> DataFrame:
    """Per ``tx_hash``: ``legs``, ``paid`` (sum of usable amounts), and the first leg.

    ``first_leg_index`` and ``first_leg_amount`` belong to the leg with the
    lowest log index, the leg the price rule uses.
    """
    return legs.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("amount").cast(MONEY).alias("paid"),
        F.min("log_index").alias("first_leg_index"),
        F.min_by("amount", "log_index").alias("first_leg_amount"),
    )


def pair_totals(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Each item event with the totals of its pairs: ``pair_quantity`` and ``pair_amount``.

    Events of transactions without a leg are dropped: they are not trades.
    """
    per_tx = legs_per_transaction(legs).select("tx_hash", "legs", "paid")
    return (
        events.join(per_tx, "tx_hash")
        .withColumn("pair_quantity", (F.col("quantity") * F.col("legs")).cast(INT38))
        .withColumn("pair_amount", F.col("paid"))
    )


def allocated_totals(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Each item event with the transaction's payment split over its items.

    ``pair_quantity`` is the event's own quantity and ``pair_amount`` is
    ``paid x quantity / items of the transaction``, rounded half-up to 6
    places (NULL when the transaction moved 0 items).
    """
    per_tx = legs_per_transaction(legs).select("tx_hash", "paid")
    items = events.groupBy("tx_hash").agg(F.sum("quantity").cast(INT38).alias("tx_items"))
    share = rounded_ratio(to_units("paid", 6) * F.col("quantity"), F.col("tx_items"), 0)
    return (
        events.join(per_tx, "tx_hash")
        .join(items, "tx_hash")
        .withColumn("pair_quantity", F.col("quantity").cast(INT38))
        .withColumn("pair_amount", from_units(share, 6).cast(MONEY))
    )


def matched_pairs(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Every (item event, leg) pair of the same transaction, ``m x n`` per transaction.

    Item columns keep their names; the leg adds ``leg_log_index``, ``token``,
    ``amount_raw`` and ``amount``.
    """
    leg_cols = legs.select(
        "tx_hash",
        F.col("log_index").alias("leg_log_index"),
        F.col("contract").alias("token"),
        "amount_raw",
        "amount",
    )
    return events.join(leg_cols, "tx_hash")
