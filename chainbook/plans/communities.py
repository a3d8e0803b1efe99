"""Who stands behind the wallets: linked claimers, repeat claimers and active wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38
from chainbook.functions.timeparts import day_of
from chainbook.operators.components import connected_components
from chainbook.operators.ranking import running_totals
from chainbook.plans.activity import primary_mints
from chainbook.plans.common import dec0, load, one_row, qty0, without_known
from chainbook.sources.ledger import Ledger

ACTIVE_DAYS = (1, 7, 30)


def build_claim_sequence(ledger: Ledger) -> DataFrame:
    """Every mint of the primary collection, numbered per wallet in time order, with the items claimed so far."""
    claims = primary_mints(ledger).withColumnRenamed("recipient", "wallet")
    claims = claims.withColumn("claim", F.lit(1).cast("long")).withColumn("items", dec0(qty0()))
    order = [F.asc("block_time"), F.asc("tx_hash"), F.asc("log_index")]
    numbered = running_totals(claims, ["claim", "items"], order, ["wallet"])
    return numbered.select(
        hex_text("wallet").alias("wallet"),
        F.col("running_claim").alias("claim_number"),
        hex_text("tx_hash").alias("tx"),
        "log_index",
        "block_time",
        dec0("quantity").alias("quantity"),
        dec0("running_items").alias("claimed_so_far"),
    )


def claim_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_claim_sequence(load(spark, data_dir))


def build_linked_claim_wallets(ledger: Ledger) -> DataFrame:
    """Per minting wallet of the primary collection: the group of wallets it belongs to.

    Wallets are linked when primary items pass between them in a transaction without any
    payment leg, in either direction and over any number of steps.  Registered addresses
    link nobody and are left out.
    """
    primary = F.col("contract") == ledger.lit("primary")
    moves = ledger.nft_events(primary & (F.col("quantity") > 0), ["sender", "recipient", "quantity"], by_tx=True)
    paid = ledger.paired_with(ledger.nft.where(primary)).tokens.select("tx_hash")
    unpaid = moves.join(paid, "tx_hash", "left_anti")
    links = unpaid.select(F.col("sender").alias("a"), F.col("recipient").alias("b")).distinct()
    groups = connected_components(without_known(ledger, without_known(ledger, links, "a"), "b"))

    claimed = primary_mints(ledger).groupBy(F.col("recipient").alias("id")).agg(dec0(F.sum(qty0())).alias("minted"))
    members = groups.join(without_known(ledger, claimed, "id"), "id", "full")
    members = members.withColumn("component", F.coalesce("component", "id"))
    sums = members.groupBy("component").agg(
        F.count("*").alias("group_wallets"),
        F.count("minted").alias("group_claimers"),
        dec0(F.sum("minted")).alias("group_minted"),
    )
    return members.where("minted IS NOT NULL").join(sums, "component").select(
        hex_text("id").alias("wallet"),
        hex_text("component").alias("group_id"),
        "group_wallets",
        "group_claimers",
        "group_minted",
    )


def linked_claim_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_linked_claim_wallets(load(spark, data_dir))


def build_rolling_active_wallets(ledger: Ledger) -> DataFrame:
    """Per collection and day: different wallets active in the last 1, 7 and 30 days.

    An active day counts a wallet from then on until the window ends or its next active day
    takes over.  Adding these steps up over the days counts every wallet once.
    """
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient"])
    day = F.unix_date(day_of("block_time"))
    wallets = F.explode(F.array("sender", "recipient")).alias("wallet")
    active = events.select("contract", day.alias("day"), wallets).distinct()
    # One row per wallet and day at most.
    following = F.lead("day").over(Window.partitionBy("contract", "wallet").orderBy("day"))
    names = [f"active_{n}d" for n in ACTIVE_DAYS]
    steps = []
    for n, own in zip(ACTIVE_DAYS, names, strict=True):
        for at, step in ((F.col("day"), 1), (F.least(F.col("next"), F.col("day") + n), -1)):
            steps.append(F.struct(at.alias("day"), *[F.lit(step if name == own else 0).alias(name) for name in names]))
    changes = active.withColumn("next", following).select("contract", F.inline(F.array(*steps)))
    daily = changes.groupBy("contract", "day").agg(*[F.sum(name).alias(name) for name in names])
    so_far = Window.partitionBy("contract").orderBy("day")
    levels = daily.select(
        "contract",
        "day",
        *[F.sum(name).over(so_far).alias(name) for name in names],
        F.lead("day").over(so_far).alias("next"),
    )
    last = one_row(active.agg(F.max("day").alias("last")))
    until = F.least(F.col("next") - 1, F.col("last"))
    filled = levels.where(F.col(names[-1]) > 0).crossJoin(last).where(F.col("day") <= F.col("last"))
    return filled.withColumn("day", F.explode(F.sequence("day", until))).select(
        hex_text("contract").alias("contract"), F.date_from_unix_date("day").alias("day"), *names
    )


def rolling_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rolling_active_wallets(load(spark, data_dir))
