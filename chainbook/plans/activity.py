"""Wallet- and transaction-level detail: claims, mints, shapes, cohorts and histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, MONEY, exact_signed_tokens, exact_tokens, negated, rounded_ratio
from chainbook.functions.timeparts import day_of, hour_of
from chainbook.operators.flows import credits_and_debits
from chainbook.operators.trades import legs_per_transaction
from chainbook.plans.common import collection_name, dec0, load, qty0, watched_collections
from chainbook.sources.ledger import Ledger

TOKEN_UNITS = DecimalType(38, 18)


def primary_mints(ledger: Ledger) -> DataFrame:
    c = ledger.config
    where = (F.col("contract") == c.lit("primary")) & (F.col("sender") == c.lit("mint"))
    return ledger.nft_events(where, ["block_time", "recipient", "quantity"])


def build_first_claims(ledger: Ledger) -> DataFrame:
    """Per primary minter: its first mint (time, hour, transaction), mint count and items."""
    firsts = primary_mints(ledger).groupBy(F.col("recipient").alias("wallet")).agg(
        F.min(F.struct("block_time", "tx_hash", "log_index")).alias("first"),
        F.count(F.lit(1)).alias("mints"),
        dec0(F.sum(qty0())).alias("minted"),
    )
    return firsts.select(
        hex_text("wallet").alias("wallet"),
        F.col("first.block_time").alias("first_time"),
        hour_of("first.block_time").alias("first_hour"),
        hex_text("first.tx_hash").alias("first_tx"),
        "mints",
        "minted",
    )


def first_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_first_claims(load(spark, data_dir))


def is_watched_mint(ledger: Ledger) -> Column:
    return watched_collections(ledger) & (F.col("sender") == ledger.lit("mint"))


def watched_mints(ledger: Ledger) -> DataFrame:
    """Mints of the primary and reward collections with their ``collection`` name."""
    return ledger.nft_events(is_watched_mint(ledger), ["block_time", "contract", "recipient", "quantity"], by_tx=True).withColumn(
        "collection", collection_name(ledger)
    )


def mint_legs_per_tx(ledger: Ledger) -> DataFrame:
    """The payment legs of transactions with watched mints, one row per transaction."""
    ledger = ledger.paired_with(ledger.nft.where(is_watched_mint(ledger)))
    return legs_per_transaction(ledger.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True))


def build_paid_mints(ledger: Ledger) -> DataFrame:
    """Mint events whose transaction carries a payment, with legs and amount paid."""
    per_tx = mint_legs_per_tx(ledger).select("tx_hash", "legs", "paid")
    return watched_mints(ledger).join(per_tx, "tx_hash").select(
        hex_text("tx_hash").alias("tx"),
        "log_index",
        "collection",
        "block_time",
        hex_text("recipient").alias("wallet"),
        dec0("quantity").alias("quantity"),
        "legs",
        "paid",
    )


def paid_mints(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_paid_mints(load(spark, data_dir))


def build_transaction_shapes(ledger: Ledger) -> DataFrame:
    """Per transaction touching either collection: item events, items, legs, tokens,
    amount paid and the number of pairs the trade join makes."""
    items = (
        ledger.nft_events(watched_collections(ledger), ["quantity"], by_tx=True)
        .groupBy("tx_hash")
        .agg(F.count(F.lit(1)).alias("nft_events"), dec0(F.sum(qty0())).alias("items"))
    )
    paired = ledger.paired_with(ledger.nft.where(watched_collections(ledger)))
    legs = paired.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True)
    per_tx = legs.join(items.select("tx_hash"), "tx_hash", "left_semi").groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("legs"),
        F.countDistinct("contract").alias("tokens"),
        F.sum("amount").cast(MONEY).alias("paid"),
    )
    shaped = items.join(per_tx, "tx_hash", "left")
    n_legs = F.coalesce("legs", F.lit(0)).cast("long")
    return shaped.select(
        hex_text("tx_hash").alias("tx"),
        "nft_events",
        "items",
        n_legs.alias("legs"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        "paid",
        (F.col("nft_events") * n_legs).alias("pairs"),
    )


def transaction_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_transaction_shapes(load(spark, data_dir))


def build_mint_revenue_daily(ledger: Ledger) -> DataFrame:
    """Per collection and day: free and paid mints, items minted and revenue.

    Each paid transaction's legs count once per collection and day, however
    many mints it holds.
    """
    per_tx = mint_legs_per_tx(ledger).select("tx_hash", "paid", F.lit(True).alias("has_leg"))
    mints = watched_mints(ledger).withColumn("day", day_of("block_time")).join(per_tx, "tx_hash", "left")
    by_tx = mints.groupBy("collection", "day", "tx_hash").agg(
        F.count(F.lit(1)).alias("mints"),
        dec0(F.sum(qty0())).alias("items"),
        F.max(F.coalesce("has_leg", F.lit(False))).alias("paid_tx"),
        F.max("paid").alias("paid"),
    )
    return by_tx.groupBy("collection", "day").agg(
        F.sum(F.when(~F.col("paid_tx"), F.col("mints")).otherwise(0)).cast("long").alias("free_mints"),
        F.sum(F.when(F.col("paid_tx"), F.col("mints")).otherwise(0)).cast("long").alias("paid_mints"),
        dec0(F.sum("items")).alias("items"),
        F.sum(F.when(F.col("paid_tx"), F.col("paid"))).cast(MONEY).alias("revenue"),
    )


def mint_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mint_revenue_daily(load(spark, data_dir))


def build_claim_cohorts_daily(ledger: Ledger) -> DataFrame:
    """Wallets by the day of their first primary mint, and how many were active in each later week."""
    cohorts = primary_mints(ledger).groupBy(F.col("recipient").alias("wallet")).agg(
        day_of(F.min("block_time")).alias("cohort_day")
    )
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    events = ledger.nft_events(F.col("contract") == ledger.lit("primary"), ["block_time", "sender", "recipient"])
    active_days = events.select(
        day_of("block_time").alias("day"), F.explode(F.array("sender", "recipient")).alias("wallet")
    ).distinct()
    weeks = (
        active_days.join(cohorts, "wallet")
        .withColumn("week_offset", F.floor(F.datediff("day", "cohort_day") / 7).cast("int"))
        .where(F.col("week_offset") >= 0)
        .select("cohort_day", "week_offset", "wallet")
        .distinct()
        .groupBy("cohort_day", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return weeks.join(sizes, "cohort_day").select(
        "cohort_day",
        "week_offset",
        "cohort_size",
        "active",
        rounded_ratio("active", "cohort_size", 2, factor=100).cast("decimal(5,2)").alias("retained_pct"),
    )


def claim_cohorts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_claim_cohorts_daily(load(spark, data_dir))


def build_hourly_balance_history(ledger: Ledger) -> DataFrame:
    """Each primary wallet's balance at the end of every hour in which it had an event.

    Changes are summed per wallet and hour before the running sum, so even
    the mint address contributes one row per active hour to its window.
    """
    events = ledger.nft_events(
        F.col("contract") == ledger.lit("primary"), ["block_time", "sender", "recipient", "quantity"]
    )
    changes = (
        credits_and_debits(events, keep=["block_time"])
        .groupBy("wallet", hour_of("block_time").alias("hour"))
        .agg(dec0(F.sum(F.col("received") - F.col("sent"))).alias("change"))
    )
    running = Window.partitionBy("wallet").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        hex_text("wallet").alias("wallet"), "hour", "change", dec0(F.sum("change").over(running)).alias("balance")
    )


def hourly_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hourly_balance_history(load(spark, data_dir))


def build_wallet_activity_summary(ledger: Ledger) -> DataFrame:
    """Per address seen as sender or recipient: first and last activity, events sent
    and received, collections, counterparties and events it only operated."""
    events = ledger.nft_events(columns=["block_time", "contract", "operator", "sender", "recipient"])
    parties = F.array(
        F.struct(
            F.col("sender").alias("wallet"),
            F.col("recipient").alias("other"),
            F.lit(1).alias("sent"),
            F.lit(0).alias("received"),
            F.lit(0).alias("operated"),
        ),
        F.struct(
            F.col("recipient").alias("wallet"),
            F.col("sender").alias("other"),
            F.lit(0).alias("sent"),
            F.lit(1).alias("received"),
            F.lit(0).alias("operated"),
        ),
        F.struct(
            F.col("operator").alias("wallet"),
            F.lit(None).cast("binary").alias("other"),
            F.lit(0).alias("sent"),
            F.lit(0).alias("received"),
            F.when(~F.col("operator").isin(F.col("sender"), F.col("recipient")), F.lit(1)).otherwise(0).alias("operated"),
        ),
    )
    rows = events.select("block_time", "contract", F.inline(parties))
    party = (F.col("sent") + F.col("received")) > 0
    summary = rows.groupBy("wallet").agg(
        F.min(F.when(party, F.col("block_time"))).alias("first_time"),
        F.max(F.when(party, F.col("block_time"))).alias("last_time"),
        F.sum("sent").cast("long").alias("sent"),
        F.sum("received").cast("long").alias("received"),
        F.countDistinct(F.when(party, F.col("contract"))).alias("collections"),
        F.countDistinct(F.when(party & (F.col("other") != F.col("wallet")), F.col("other"))).alias("counterparties"),
        F.sum("operated").cast("long").alias("operated"),
    )
    return summary.where((F.col("sent") + F.col("received")) > 0).select(
        hex_text("wallet").alias("wallet"),
        "first_time",
        "last_time",
        "sent",
        "received",
        "collections",
        "counterparties",
        "operated",
    )


def wallet_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_wallet_activity_summary(load(spark, data_dir))


def build_token_balances(ledger: Ledger) -> DataFrame:
    """Net balance of every wallet in every fungible token, in whole tokens, exact."""
    legs = ledger.token_events(columns=["contract", "sender", "recipient", "amount_raw"])
    amount = exact_tokens(F.col("amount_raw"))
    usable = F.col("amount_raw").isNotNull()
    sides = F.array(
        F.struct(
            F.col("recipient").alias("wallet"),
            F.when(usable, amount).alias("in_amount"),
            F.lit(None).cast(TOKEN_UNITS).alias("out_amount"),
            F.col("amount_raw").alias("net_raw"),
            F.when(~usable, F.lit(1)).otherwise(0).alias("skipped"),
        ),
        F.struct(
            F.col("sender").alias("wallet"),
            F.lit(None).cast(TOKEN_UNITS).alias("in_amount"),
            F.when(usable, amount).alias("out_amount"),
            negated(F.col("amount_raw")).alias("net_raw"),
            F.when(~usable & (F.col("sender") != F.col("recipient")), F.lit(1)).otherwise(0).alias("skipped"),
        ),
    )
    zero = F.lit(0).cast(TOKEN_UNITS)
    sums = legs.select("contract", F.inline(sides)).groupBy("contract", "wallet").agg(
        F.try_sum(F.coalesce("in_amount", zero)).alias("received"),
        F.try_sum(F.coalesce("out_amount", zero)).alias("sent"),
        F.try_sum(F.coalesce("net_raw", F.lit(0).cast(INT38))).alias("net_raw"),
        F.sum("skipped").cast("long").alias("skipped"),
    )
    # The balance is summed in base units, so it is exact whenever it fits,
    # even when one of its sides alone does not.
    balance = F.when(F.col("net_raw").isNotNull(), exact_signed_tokens(F.col("net_raw")))
    return sums.select(
        hex_text("contract").alias("contract"),
        hex_text("wallet").alias("wallet"),
        F.col("received").cast(TOKEN_UNITS).alias("received"),
        F.col("sent").cast(TOKEN_UNITS).alias("sent"),
        balance.cast(TOKEN_UNITS).alias("balance"),
        "skipped",
    )


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_token_balances(load(spark, data_dir))
