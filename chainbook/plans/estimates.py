"""Fast chain-wide overviews: distinct wallets, price quantiles, heavy wallets.

Quantiles, holder counts and heavy wallets come from sketches that merge across tasks, so a
hot collection is never gathered into one place, and no wallet is shuffled.  Sketches of
single days can be stored and combined to any period.  Hourly counts are exact: with so many
small groups, a two-step aggregation is cheaper than sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.timeparts import day_of, hour_of
from chainbook.operators.trades import matched_pairs
from chainbook.plans.common import load
from chainbook.sources.ledger import Ledger

# Quantile sketch accuracy: rank error at most 1/10000 of the group's size.
QUANTILE_ACCURACY = 10_000

# Distinct counts of 2^14 registers are off by less than 1 % as a rule, and by 5 % practically never.
SKETCH_SIZE = 14

# Wallets tracked at once, and how far that can overstate a count, as a share of all appearances.
TRACKED_WALLETS = 98_000
OVERCOUNT = 3.5 / 2**17

# Share of all events from which a wallet counts as heavy.
HEAVY_SHARE = 0.001


def _parties(ledger: Ledger) -> DataFrame:
    """Each distinct event twice: once with its recipient, once with its sender."""
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient"])
    sides = F.array(
        F.struct(F.col("recipient").alias("wallet"), F.lit(True).alias("is_recipient")),
        F.struct(F.col("sender").alias("wallet"), F.lit(False).alias("is_recipient")),
    )
    return events.select("block_time", "contract", F.inline(sides))


def _wallet_counts(parties: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: events (each event has one recipient row) and distinct wallets.

    Counted exactly in two aggregations: first one row per (group, wallet),
    then a count per group.  Spark's HyperLogLog++ keeps a fixed buffer of
    about 13 KB per group at 1 % error, which for millions of small
    (collection, hour) groups costs more memory and time than the exact
    count, and the exact count meets any error bound.
    """
    per_wallet = parties.groupBy(*group_cols, "wallet").agg(
        F.count(F.when(F.col("is_recipient"), F.lit(1))).alias("received"),
    )
    return per_wallet.groupBy(*group_cols).agg(
        F.sum("received").cast("long").alias("events"),
        F.count(F.when(F.col("received") > 0, F.lit(1))).alias("recipients"),
        F.count(F.lit(1)).alias("wallets"),
    )


def build_approx_distinct_wallets_hourly(ledger: Ledger) -> DataFrame:
    """Per collection and hour: events and distinct active wallets."""
    parties = _parties(ledger).withColumn("hour", hour_of("block_time"))
    return _wallet_counts(parties, ["contract", "hour"]).select(
        hex_text("contract").alias("contract"), "hour", "events", "wallets"
    )


def approx_distinct_wallets_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_distinct_wallets_hourly(load(spark, data_dir))


def wallet_sketches(events: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the number of events, and sketches of their recipients and of their senders."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("recipient", F.lit(SKETCH_SIZE)).alias("recipients"),
        F.hll_sketch_agg("sender", F.lit(SKETCH_SIZE)).alias("senders"),
    )


def daily_wallet_sketches(ledger: Ledger) -> DataFrame:
    """The sketches of every collection and day: a small table to store, from which any period's counts follow."""
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient"])
    return wallet_sketches(events.withColumn("day", day_of("block_time")), "contract", "day")


def combined_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketches of several days or collections as one for each of ``keys``."""
    return sketches.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.hll_union_agg("recipients").alias("recipients"),
        F.hll_union_agg("senders").alias("senders"),
    )


def holder_counts(sketches: DataFrame) -> DataFrame:
    """Per collection: events, and estimates of distinct recipients and of all wallets."""
    return sketches.select(
        hex_text("contract").alias("contract"),
        "events",
        F.hll_sketch_estimate("recipients").alias("recipients"),
        F.hll_sketch_estimate(F.hll_union("recipients", "senders")).alias("addresses"),
    )


def build_approx_holder_counts(ledger: Ledger) -> DataFrame:
    """Per collection: events, and estimates of distinct recipients and addresses over all history."""
    return holder_counts(wallet_sketches(ledger.nft_events(columns=["contract", "sender", "recipient"]), "contract"))


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_holder_counts(load(spark, data_dir))


def build_approx_unit_price_quantiles(ledger: Ledger) -> DataFrame:
    """Per collection and day: priced pairs and estimated median and 90th percentile unit price."""
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient", "quantity"], by_tx=True)
    legs = ledger.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True)
    pairs = matched_pairs(events, legs)
    # A comparison with NULL is no match, so NULL amounts and quantities are left out too.
    priced = pairs.where((F.col("amount") != 0) & (F.col("quantity") != 0)).select(
        "contract",
        day_of("block_time").alias("day"),
        (F.col("amount").cast("double") / F.col("quantity").cast("double")).alias("unit_price"),
    )
    quantiles = F.percentile_approx("unit_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        priced.groupBy("contract", "day")
        .agg(F.count(F.lit(1)).alias("pairs"), quantiles.alias("q"))
        .select(
            hex_text("contract").alias("contract"),
            "day",
            "pairs",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_unit_price_quantiles(load(spark, data_dir))


def build_approx_heavy_wallets(ledger: Ledger, share: float = HEAVY_SHARE) -> DataFrame:
    """Wallets taking part in at least ``share`` of all item events, with their counts.

    One pass keeps the most frequent wallets in a summary of fixed size.  It never understates a
    count and overstates it by a known bound, which is taken off.  With few
    wallets the counts are exact.
    """
    events = ledger.nft_events(columns=["sender", "recipient"])
    # A self-transfer is one event of its wallet.  Two wallets of an event can be heavy.
    parties = events.select(F.posexplode(F.array_distinct(F.array(F.hex("sender"), F.hex("recipient")))).alias("at", "wallet"))
    summary = parties.agg(
        F.count_if(F.col("at") == 0).alias("n"),
        F.floor(F.count("*") * OVERCOUNT).alias("overcount"),
        F.expr(f"approx_top_k(wallet, {round(2 / share) + 1}, {TRACKED_WALLETS})").alias("top"),
    )
    found = summary.select("n", "overcount", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("n"))
    return found.withColumn("events", F.col("count") - F.col("overcount")).select(
        F.concat(F.lit("0x"), F.lower("item")).alias("wallet"), "events", (F.col("events") / F.col("n")).alias("share")
    )


def approx_heavy_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_heavy_wallets(load(spark, data_dir))
