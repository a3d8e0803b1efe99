"""Ownership over time and its worth: lasting holders, concentration, rewards and portfolio values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, MONEY, from_units, whole_sum
from chainbook.functions.timeparts import day_of, utc_literal
from chainbook.operators.flows import credits_and_debits
from chainbook.operators.ranking import rank_rows, running_totals, top_k_per_group
from chainbook.operators.trades import legs_per_transaction
from chainbook.plans.chainwide import DEFAULT_AS_OF, FLOW_COLUMNS, all_balances
from chainbook.plans.common import dec0, load, one_row, without_known
from chainbook.sources.ledger import Ledger

# Reward items that one allocation gives away.
DEFAULT_POOL = 10_000

# Blocks of 2^0 to 2^16 days from 1970 on cover every date until 2149.
DAY_LEVELS = 17


def is_system(ledger: Ledger, wallet: str = "wallet") -> Column:
    return F.col(wallet).isin(ledger.lit("mint"), ledger.lit("burn"))


def positive(balance: Column) -> Column:
    return F.greatest(balance, F.lit(0).cast(INT38)).cast(INT38)


def item_time(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per (contract, wallet): ``item_micros``, the items held times the microseconds they were held.

    ``events`` need contract, block_time, sender, recipient and quantity.  Balances carry over
    from before ``start``; negative ones count as 0.  A change of the balance at a moment
    counts from there to ``end``, so the sum of all changes is the area under the balance, and
    no row needs to know when the next one comes.  NULL where it exceeds 38 digits.
    """
    since = F.greatest("block_time", utc_literal(start))
    flows = credits_and_debits(events.where(F.col("block_time") < utc_literal(end)), keep=["contract", "block_time"])
    steps = (
        flows.groupBy("contract", "wallet", since.alias("since"))
        .agg(whole_sum(F.col("received") - F.col("sent")).alias("change"))
        .where("change <> 0")
    )
    held = running_totals(steps, ["change"], [F.asc("since")], ["contract", "wallet"], prefix="balance_after_")
    after = F.col("balance_after_change")
    gained = positive(after) - positive(after - F.col("change"))
    micros = F.timestamp_diff("MICROSECOND", F.col("since"), utc_literal(end)).cast("decimal(20,0)")
    return held.groupBy("contract", "wallet").agg(whole_sum(F.try_multiply(gained, micros)).alias("item_micros"))


def build_time_weighted_holdings(ledger: Ledger, start: datetime | None = None, end: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per collection and wallet: items held times seconds held between two moments, and the
    share of the collection's total.  The mint and burn addresses are left out."""
    events = ledger.nft_events(columns=["block_time", *FLOW_COLUMNS])
    held = item_time(events, start or ledger.config.start, end).where(~is_system(ledger) & (F.col("item_micros") > 0))
    totals = held.groupBy("contract").agg(whole_sum(F.col("item_micros")).alias("total"))
    return held.join(totals, "contract").select(
        hex_text("contract").alias("contract"),
        hex_text("wallet").alias("wallet"),
        from_units(F.col("item_micros"), 6).alias("item_seconds"),
        (F.col("item_micros").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def time_weighted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_time_weighted_holdings(load(spark, data_dir))


def build_reward_allocation(
    ledger: Ledger, pool: int = DEFAULT_POOL, start: datetime | None = None, end: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """``pool`` items split over the primary collection's holders in proportion to items held times seconds held.

    Every wallet gets the whole part of its quota, and the items left over go to
    the largest fractions, ties by wallet.  Registered addresses take no part.
    """
    events = ledger.nft_events(F.col("contract") == ledger.lit("primary"), ["block_time", *FLOW_COLUMNS])
    held = without_known(ledger, item_time(events, start or ledger.config.start, end), "wallet").where("item_micros > 0")
    total = held.agg(dec0(F.sum("item_micros")).alias("total"))
    quotas = held.crossJoin(one_row(total)).select(
        "wallet",
        "item_micros",
        F.expr(f"item_micros * {pool} div total").alias("whole"),
        dec0(F.expr(f"item_micros * {pool} % total")).alias("fraction"),
    )
    ranked = rank_rows(quotas, [F.desc("fraction"), F.asc("wallet")])
    left = ranked.agg((F.lit(pool) - F.sum("whole")).alias("left"))
    items = F.col("whole") + F.when(F.col("rank") <= F.col("left"), 1).otherwise(0)
    return ranked.crossJoin(one_row(left)).withColumn("items", items.cast("long")).where("items > 0").select(
        hex_text("wallet").alias("wallet"), from_units(F.col("item_micros"), 6).alias("item_seconds"), "items"
    )


def reward_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reward_allocation(load(spark, data_dir))


def day_blocks(first: Column, end: Column) -> Column:
    """The fewest aligned blocks of days that make up ``[first, end)``, as ``(level, block)`` structs.

    A block of level k holds the 2^k days from ``block * 2^k`` on; days count from 1970.
    """
    blocks = []
    for level in range(DAY_LEVELS):
        low, high = F.shiftright(first + (2**level - 1), level), F.shiftright(end, level)
        for odd, block in ((low, low), (high, high - 1)):
            taken = (low < high) & (odd % 2 == 1)
            blocks.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*blocks))


def build_holder_concentration_daily(ledger: Ledger, top_n: int | None = None) -> DataFrame:
    """Per collection and day with an event: holders, items held and the share of the largest holders.

    A balance lasts from the day it is reached to the wallet's next change.  That
    span is cut into aligned blocks of days, of which there are few, and each block
    keeps only its largest balances.  A day's largest holders are then among those of the
    17 blocks that contain it, so no wallet needs a row for every day.
    """
    n = top_n or ledger.config.top_n
    events = ledger.nft_events(columns=["block_time", *FLOW_COLUMNS]).withColumn("day", F.unix_date(day_of("block_time")))
    flows = credits_and_debits(events, keep=["contract", "day"]).where(~is_system(ledger))
    changes = flows.groupBy("contract", "wallet", "day").agg(whole_sum(F.col("received") - F.col("sent")).alias("change"))
    # At most one row per wallet and day from here on, so that no wallet is too large for one task.
    by_day = Window.partitionBy("contract", "wallet").orderBy("day")
    spans = changes.where("change <> 0").select(
        "contract",
        "wallet",
        "day",
        "change",
        dec0(F.sum("change").over(by_day)).alias("balance"),
        F.coalesce(F.lead("day").over(by_day), F.lit(2 ** (DAY_LEVELS - 1))).alias("until"),
    )
    before, after = F.col("balance") - F.col("change"), F.col("balance")
    zero = F.lit(0).cast(INT38)
    steps = spans.select(
        "contract",
        "day",
        ((after > 0).cast("long") - (before > 0).cast("long")).alias("holders"),
        dec0(positive(after) - positive(before)).alias("held"),
    ).unionByName(events.select("contract", "day", F.lit(0).cast("long").alias("holders"), zero.alias("held")))
    daily = steps.groupBy("contract", "day").agg(F.sum("holders").alias("holders"), dec0(F.sum("held")).alias("held"))
    so_far = Window.partitionBy("contract").orderBy("day")
    series = daily.select(
        "contract", "day", F.sum("holders").over(so_far).alias("holders"), dec0(F.sum("held").over(so_far)).alias("held")
    )

    largest = [F.desc("balance"), F.asc("wallet")]
    pieces = spans.where("balance > 0").select(
        "contract", "wallet", "balance", F.inline(day_blocks(F.col("day"), F.col("until")))
    )
    kept = top_k_per_group(pieces, ["contract", "level", "block"], largest, n).drop("rank")
    around = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("day", k).alias("block")) for k in range(DAY_LEVELS)])
    named = daily.select("contract", "day", F.inline(around)).join(kept, ["contract", "level", "block"])
    top = top_k_per_group(named, ["contract", "day"], largest, n).groupBy("contract", "day").agg(dec0(F.sum("balance")).alias("top"))
    return series.join(top, ["contract", "day"], "left").select(
        hex_text("contract").alias("contract"),
        F.date_from_unix_date("day").alias("day"),
        "holders",
        "held",
        F.coalesce("top", zero).alias(f"top{n}"),
        (F.col("top").cast("double") / F.nullif(F.col("held"), zero).cast("double")).alias(f"top{n}_share"),
    )


def holder_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holder_concentration_daily(load(spark, data_dir))


def latest_prices(ledger: Ledger) -> DataFrame:
    """Binary ``contract`` and ``price``: the unit price of each collection's latest trade.

    The latest item event whose transaction has a payment leg decides, with that
    transaction's first leg.  Collections whose latest trade has no usable amount
    or no items have a NULL price.
    """
    events = ledger.nft_events(columns=["block_time", "contract", "quantity"], by_tx=True)
    legs = legs_per_transaction(ledger.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True))
    latest = events.join(legs.select("tx_hash", "first_leg_amount"), "tx_hash").groupBy("contract").agg(
        F.max(F.struct("block_time", "tx_hash", "log_index", "quantity", "first_leg_amount")).alias("last")
    )
    quantity = F.nullif(F.col("last.quantity"), F.lit(0).cast(INT38))
    price = F.col("last.first_leg_amount").cast(MONEY).cast("double") / quantity.cast("double")
    return latest.select("contract", price.alias("price"))


def build_wallet_portfolio_value(ledger: Ledger) -> DataFrame:
    """Per wallet: collections and items held, and what they are worth at each collection's latest trade price."""
    held = all_balances(ledger).where((F.col("balance") > 0) & ~is_system(ledger))
    priced = held.join(latest_prices(ledger), "contract", "left")
    return priced.groupBy("wallet").agg(
        F.count("*").alias("collections"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"),
        whole_sum(F.col("balance")).alias("items"),
        F.sum(F.col("balance").cast("double") * F.col("price")).alias("value"),
    ).withColumn("wallet", hex_text("wallet"))


def wallet_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_wallet_portfolio_value(load(spark, data_dir))
