"""The burn-to-win game.

Players burn primary items through the game operator (a bet) and receive
reward items minted to them (a payout).  Payouts are not tied to an operator:
every reward mint counts, and a player's rounds are its reward mints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, fixed_text, rounded_ratio
from chainbook.functions.timeparts import day_of
from chainbook.operators.ranking import rank_rows
from chainbook.plans.common import dec0, load, one_row, qty0
from chainbook.plans.trading import latest_reward_trade
from chainbook.sources.ledger import Ledger


def bets(ledger: Ledger) -> DataFrame:
    """Primary burns through the game operator: wallet (the sender), block_time, quantity."""
    c = ledger.config
    where = (
        (F.col("contract") == c.lit("primary"))
        & (F.col("recipient") == c.lit("burn"))
        & (F.col("operator") == c.lit("game_operator"))
    )
    return ledger.nft_events(where, ["block_time", "sender", "quantity"]).withColumnRenamed("sender", "wallet")


def payouts(ledger: Ledger) -> DataFrame:
    """Reward mints, any operator: wallet (the recipient), block_time, quantity."""
    c = ledger.config
    where = (F.col("contract") == c.lit("reward")) & (F.col("sender") == c.lit("mint"))
    return ledger.nft_events(where, ["block_time", "recipient", "quantity"]).withColumnRenamed("recipient", "wallet")


def stakes(ledger: Ledger) -> DataFrame:
    return bets(ledger).groupBy("wallet").agg(dec0(F.sum(qty0())).alias("staked"))


def winnings(ledger: Ledger) -> DataFrame:
    return payouts(ledger).groupBy("wallet").agg(
        dec0(F.sum(qty0())).alias("received"), F.count(F.lit(1)).alias("rounds")
    )


def build_game_leaderboard(ledger: Ledger) -> DataFrame:
    """Players who received more reward items than they staked, ranked by net gain
    and valued at the latest reward price; empty when no reward trade exists."""
    price = latest_reward_trade(ledger).select("price")
    winners = (
        stakes(ledger)
        .join(winnings(ledger), "wallet")
        .where(F.col("received") > F.col("staked"))
        .withColumn("net_won", dec0(F.col("received") - F.col("staked")))
        .crossJoin(one_row(price))
    )
    ranked = rank_rows(winners, [F.desc("net_won"), F.asc("wallet")])
    return ranked.select(
        hex_text("wallet").alias("wallet"),
        "staked",
        "received",
        "net_won",
        (F.col("net_won").cast("double") * F.col("price")).alias("earned"),
        fixed_text(rounded_ratio("received", "staked", 2, factor=100)).alias("return_pct"),
        "rank",
        F.col("rounds").cast("long").alias("rounds"),
    ).orderBy("rank")


def game_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_game_leaderboard(load(spark, data_dir))


def build_game_player_stats(ledger: Ledger) -> DataFrame:
    """Every player, winners or not: staked, received, net result and rounds."""
    zero = F.lit(0).cast(INT38)
    both = stakes(ledger).join(winnings(ledger), "wallet", "full")
    staked = dec0(F.coalesce("staked", zero))
    received = dec0(F.coalesce("received", zero))
    return both.select(
        hex_text("wallet").alias("wallet"),
        staked.alias("staked"),
        received.alias("received"),
        dec0(received - staked).alias("net_won"),
        F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
    )


def game_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_game_player_stats(load(spark, data_dir))


def build_game_rounds(ledger: Ledger) -> DataFrame:
    """Every bet and payout event with its transaction, time, wallet and quantity."""
    kinds = [("bet", bets(ledger)), ("payout", payouts(ledger))]
    rows = [
        df.select(
            F.lit(kind).alias("kind"),
            hex_text("tx_hash").alias("tx"),
            "log_index",
            "block_time",
            hex_text("wallet").alias("wallet"),
            dec0("quantity").alias("quantity"),
        )
        for kind, df in kinds
    ]
    return rows[0].unionByName(rows[1])


def game_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_game_rounds(load(spark, data_dir))


def build_game_daily_stats(ledger: Ledger) -> DataFrame:
    """Per day: bets, payouts, players, winners, items burned and paid out, payout ratio."""
    zero = F.lit(0).cast(INT38)
    events = bets(ledger).withColumn("kind", F.lit("bet")).unionByName(
        payouts(ledger).withColumn("kind", F.lit("payout"))
    )
    is_bet = F.col("kind") == "bet"
    daily = events.groupBy(day_of("block_time").alias("day")).agg(
        F.count(F.when(is_bet, F.lit(1))).alias("bets"),
        F.count(F.when(~is_bet, F.lit(1))).alias("payouts"),
        F.countDistinct(F.when(is_bet, F.col("wallet"))).alias("players"),
        F.countDistinct(F.when(~is_bet, F.col("wallet"))).alias("winners"),
        dec0(F.sum(F.when(is_bet, qty0()).otherwise(zero))).alias("burned"),
        dec0(F.sum(F.when(~is_bet, qty0()).otherwise(zero))).alias("paid_out"),
    )
    ratio = rounded_ratio("paid_out", "burned", 4).cast("decimal(20,4)")
    return daily.withColumn("payout_ratio", ratio).orderBy("day")


def game_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_game_daily_stats(load(spark, data_dir))
