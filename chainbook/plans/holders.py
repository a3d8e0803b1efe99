"""Holders of a collection: balances, the top-N distribution and full rankings.

A holder is a wallet that received the collection at least once; its balance
is everything it received minus everything it sent, over all history.  The
burn address is a holder like any other, and zero or negative balances stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, percent_text, rounded_ratio
from chainbook.operators.flows import holder_balances
from chainbook.operators.ranking import running_totals
from chainbook.plans.common import as_table, dec0, load, one_row
from chainbook.sources.ledger import Ledger

FLOW_COLUMNS = ["contract", "sender", "recipient", "quantity"]


def primary_balances(ledger: Ledger) -> DataFrame:
    """Binary ``wallet``, in_qty, out_qty and balance of every primary holder."""
    events = ledger.nft_events(F.col("contract") == ledger.lit("primary"), FLOW_COLUMNS)
    return holder_balances(events)


def build_wallet_balances(ledger: Ledger) -> DataFrame:
    return primary_balances(ledger).select(
        hex_text("wallet").alias("wallet"), "in_qty", "out_qty", "balance"
    )


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of balances, written for other jobs to read."""
    return as_table(build_wallet_balances(load(spark, data_dir)), "wallet_balances")


def distribution(balances: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` largest balances by name plus one ``Others`` row, with shares.

    ``balances`` has a binary ``wallet`` and ``balance``.  The top rows come
    from a per-task top-N merged once; ``Others`` is the grand total minus the
    named rows (NULL when nobody is left), so no anti join is needed.  Shares
    are ``100 x balance / total`` rounded half-up to 3 places, NULL when the
    total is 0.
    """
    order = [F.desc("balance"), F.asc("wallet")]
    top = balances.orderBy(*order).limit(top_n)
    totals = balances.agg(F.sum("balance").cast(INT38).alias("total"), F.count(F.lit(1)).alias("holders"))
    named_totals = top.agg(F.sum("balance").cast(INT38).alias("named"), F.count(F.lit(1)).alias("named_rows"))
    others = one_row(totals).crossJoin(one_row(named_totals)).select(
        F.lit("Others").alias("wallet"),
        dec0(F.when(F.col("holders") > F.col("named_rows"), F.col("total") - F.coalesce("named", F.lit(0)))).alias("balance"),
    )
    rows = top.select(hex_text("wallet").alias("wallet"), dec0("balance").alias("balance")).unionByName(others)
    share = percent_text(rounded_ratio("balance", "total", 3, factor=100))
    return (
        rows.crossJoin(one_row(totals.select("total")))
        .select("wallet", "balance", share.alias("share_pct"))
        .orderBy(F.desc_nulls_last("balance"), F.asc("wallet"))
    )


def build_holder_distribution(ledger: Ledger) -> DataFrame:
    """The largest primary holders by name and an ``Others`` row, with their shares."""
    return distribution(primary_balances(ledger), ledger.config.top_n)


def holder_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holder_distribution(load(spark, data_dir))


def build_holder_distribution_excluding_system(ledger: Ledger) -> DataFrame:
    """The holder distribution without the mint and burn addresses."""
    system = F.col("wallet").isin(ledger.lit("mint"), ledger.lit("burn"))
    return distribution(primary_balances(ledger).where(~system), ledger.config.top_n)


def holder_distribution_excluding_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holder_distribution_excluding_system(load(spark, data_dir))


def build_rank_all_holders(ledger: Ledger) -> DataFrame:
    """Every primary holder ranked 1..n by balance (ties by wallet) with the
    cumulative balance down to its rank.

    Rank and cumulative balance are two running sums over one order, so the
    holders are sorted once, in slices.
    """
    one = F.lit(1).cast("long")
    holders = primary_balances(ledger).select("wallet", "balance", one.alias("holder"), F.lit(0).alias("all"))
    ranked = running_totals(holders, ["holder", "balance"], [F.desc("balance"), F.asc("wallet")], ["all"])
    return ranked.select(
        hex_text("wallet").alias("wallet"),
        "balance",
        F.col("running_holder").alias("rank"),
        dec0("running_balance").alias("cum_balance"),
    )


def rank_all_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rank_all_holders(load(spark, data_dir))
