"""Item flows: every transfer is a credit to its recipient and a debit to its sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.functions.amounts import INT38


def credits_and_debits(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One credit row (recipient) and one debit row (sender) per event.

    Columns: ``keep``, ``wallet``, ``received`` and ``sent`` (quantity with
    NULL as 0, the other side 0) and ``is_credit``.
    """
    q = F.coalesce(F.col("quantity"), F.lit(0).cast(INT38)).cast(INT38)
    zero = F.lit(0).cast(INT38)
    legs = F.array(
        F.struct(F.col("recipient").alias("wallet"), q.alias("received"), zero.alias("sent"), F.lit(True).alias("is_credit")),
        F.struct(F.col("sender").alias("wallet"), zero.alias("received"), q.alias("sent"), F.lit(False).alias("is_credit")),
    )
    return events.select(*keep, F.inline(legs))


def wallet_flows(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (``group_cols``, wallet): ``in_qty``, ``out_qty``, ``balance`` and ``ever_received``.

    One shuffle by wallet; partial aggregation absorbs hot addresses such as
    the mint address before the shuffle.  Sums over 38 digits are NULL.
    """
    flows = credits_and_debits(events, keep=group_cols)
    return (
        flows.groupBy(*group_cols, "wallet")
        .agg(
            F.try_sum("received").cast(INT38).alias("in_qty"),
            F.try_sum("sent").cast(INT38).alias("out_qty"),
            F.max("is_credit").alias("ever_received"),
        )
        .withColumn("balance", (F.col("in_qty") - F.col("out_qty")).cast(INT38))
    )


def holder_balances(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Balances of wallets that ever received: ``group_cols``, wallet, in_qty, out_qty, balance."""
    return (
        wallet_flows(events, group_cols)
        .where("ever_received")
        .select(*group_cols, "wallet", "in_qty", "out_qty", "balance")
    )
