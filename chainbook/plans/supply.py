"""Hourly supply of the primary and reward collections.

The timeline's hours are the hours at or after the start in which any event
of any contract happened; hours without events are absent.  First mints are
judged over all history, so wallets that first minted before the start are
never counted as new.  Every series is reduced to one row per hour before it
meets the spine, so the running totals run over a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.amounts import INT38, fixed_text, rounded_ratio
from chainbook.functions.timeparts import hour_of, utc_literal
from chainbook.operators.ranking import running_sum
from chainbook.plans.common import dec0, hour_ceiling, load, qty0
from chainbook.sources.ledger import Ledger

SUPPLY_COLUMNS = [
    "bucket",
    "new_wallets",
    "total_wallets",
    "primary_minted",
    "primary_supply",
    "reward_supply",
    "supply_ratio",
]


def activity_spine(ledger: Ledger) -> DataFrame:
    """Distinct hours at or after the start with an event of any contract (column ``bucket``).

    Copies share their block time, so the raw feed gives the same hours
    without deduplication.
    """
    start = hour_ceiling(ledger.config.start)
    return (
        ledger.nft.where(F.col("block_time") >= utc_literal(start))
        .select(hour_of("block_time").alias("bucket"))
        .distinct()
    )


def supply_events(ledger: Ledger) -> DataFrame:
    """Distinct mints of either collection and burns of the primary collection."""
    c = ledger.config
    where = F.col("contract").isin(c.lit("primary"), c.lit("reward")) & (
        (F.col("sender") == c.lit("mint")) | (F.col("recipient") == c.lit("burn"))
    )
    return ledger.nft_events(where, ["block_time", "contract", "sender", "recipient", "quantity"])


def first_primary_mints(ledger: Ledger) -> DataFrame:
    """Per primary minter: ``wallet`` and ``first_time`` of its earliest mint, over all history."""
    c = ledger.config
    mints = ledger.nft_events(
        (F.col("contract") == c.lit("primary")) & (F.col("sender") == c.lit("mint")),
        ["block_time", "recipient"],
    )
    return mints.groupBy(F.col("recipient").alias("wallet")).agg(F.min("block_time").alias("first_time"))


def supply_measures(events: DataFrame, config) -> DataFrame:
    """Per hour (``bucket``) of ``events``: primary minted, primary burned, reward minted."""
    is_primary = F.col("contract") == config.lit("primary")
    is_reward = F.col("contract") == config.lit("reward")
    is_mint = F.col("sender") == config.lit("mint")
    is_burn = F.col("recipient") == config.lit("burn")
    zero = F.lit(0).cast(INT38)
    return events.groupBy(hour_of("block_time").alias("bucket")).agg(
        dec0(F.sum(F.when(is_primary & is_mint, qty0()).otherwise(zero))).alias("primary_minted"),
        dec0(F.sum(F.when(is_primary & is_burn, qty0()).otherwise(zero))).alias("burned"),
        dec0(F.sum(F.when(is_reward & is_mint, qty0()).otherwise(zero))).alias("reward_minted"),
    )


def hourly_supply(ledger: Ledger) -> DataFrame:
    """All hourly supply measures on the spine, with running totals.

    Columns: bucket, new_wallets, total_wallets, primary_minted, burned,
    reward_minted, minted_total, burned_total, reward_supply, primary_supply.
    """
    c = ledger.config
    start = hour_ceiling(c.start)
    events = supply_events(ledger).where(F.col("block_time") >= utc_literal(start))
    measures = supply_measures(events, c)
    newcomers = (
        first_primary_mints(ledger)
        .where(F.col("first_time") >= utc_literal(start))
        .groupBy(hour_of("first_time").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("new_wallets"))
    )
    return assemble_supply(activity_spine(ledger), measures, newcomers)


def assemble_supply(spine: DataFrame, measures: DataFrame, newcomers: DataFrame) -> DataFrame:
    """Align hourly measures and newcomer counts to the spine and add running totals.

    ``measures`` has bucket, primary_minted, burned and reward_minted;
    ``newcomers`` has bucket and new_wallets.  All three are one row per hour.
    """
    zero = F.lit(0).cast(INT38)
    series = (
        spine.join(measures, "bucket", "left")
        .join(newcomers, "bucket", "left")
        .select(
            "bucket",
            F.coalesce("new_wallets", F.lit(0)).cast("long").alias("new_wallets"),
            dec0(F.coalesce("primary_minted", zero)).alias("primary_minted"),
            dec0(F.coalesce("burned", zero)).alias("burned"),
            dec0(F.coalesce("reward_minted", zero)).alias("reward_minted"),
        )
    )
    series = running_sum(series, "new_wallets", "bucket", "total_wallets")
    series = running_sum(series, "primary_minted", "bucket", "minted_total")
    series = running_sum(series, "burned", "bucket", "burned_total")
    series = running_sum(series, "reward_minted", "bucket", "reward_supply")
    return series.select(
        "bucket",
        "new_wallets",
        F.col("total_wallets").cast("long").alias("total_wallets"),
        "primary_minted",
        "burned",
        "reward_minted",
        dec0("minted_total").alias("minted_total"),
        dec0("burned_total").alias("burned_total"),
        dec0("reward_supply").alias("reward_supply"),
        dec0(F.col("minted_total") - F.col("burned_total")).alias("primary_supply"),
    )


def supply_report(hourly: DataFrame) -> DataFrame:
    """The report's columns from :func:`assemble_supply` output, newest hour first."""
    ratio = rounded_ratio("primary_supply", "reward_supply", 3)
    return hourly.select(
        "bucket",
        "new_wallets",
        "total_wallets",
        "primary_minted",
        "primary_supply",
        "reward_supply",
        F.concat(fixed_text(ratio), F.lit(":1")).alias("supply_ratio"),
    ).orderBy(F.desc("bucket"))


def build_supply_timeline(ledger: Ledger) -> DataFrame:
    """Per active hour: new and total minters, primary mints, circulating primary
    supply, reward supply and the ratio as text like ``1.667:1``, newest first."""
    return supply_report(hourly_supply(ledger))


def supply_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_supply_timeline(load(spark, data_dir))


def build_burn_series(ledger: Ledger) -> DataFrame:
    """Per active hour: primary items burned and their running total."""
    return hourly_supply(ledger).select("bucket", "burned", "burned_total").orderBy("bucket")


def burn_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_burn_series(load(spark, data_dir))


def build_supply_ratio_views(ledger: Ledger) -> DataFrame:
    """The primary:reward ratio per hour as a number, its inverse, and a display
    form that flips to ``1:y`` below one (``-:-`` when either supply is 0)."""
    hourly = hourly_supply(ledger)
    ratio = rounded_ratio("primary_supply", "reward_supply", 3)
    inverse = rounded_ratio("reward_supply", "primary_supply", 3)
    both = (F.col("primary_supply") != 0) & (F.col("reward_supply") != 0)
    display = (
        F.when(~both, F.lit("-:-"))
        .when(F.col("ratio") >= 1, F.concat(fixed_text(F.col("ratio")), F.lit(":1")))
        .otherwise(F.concat(F.lit("1:"), fixed_text(F.col("inverse"))))
    )
    return (
        hourly.select("bucket", "primary_supply", "reward_supply", ratio.alias("ratio"), inverse.alias("inverse"))
        .select("bucket", "ratio", "inverse", display.alias("display"))
        .orderBy(F.desc("bucket"))
    )


def supply_ratio_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_supply_ratio_views(load(spark, data_dir))
