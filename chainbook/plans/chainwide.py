"""Reports over every collection and token of the chain-wide log at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, MONEY, percent_text, rounded_ratio
from chainbook.functions.timeparts import day_of, hour_of, utc_literal
from chainbook.operators.flows import holder_balances, wallet_flows
from chainbook.operators.ranking import top_k_per_group
from chainbook.operators.trades import legs_per_transaction, pair_totals
from chainbook.plans.common import as_table, dec0, load, one_row, qty0
from chainbook.sources.ledger import Ledger
from chainbook.sources.registry import addresses_with_role

FLOW_COLUMNS = ["contract", "sender", "recipient", "quantity"]

# Default moment of the holder snapshot.
DEFAULT_AS_OF = datetime(2024, 12, 1, 0, 0)


def all_balances(ledger: Ledger) -> DataFrame:
    """Binary contract and wallet with in_qty, out_qty and balance, for every collection."""
    return holder_balances(ledger.nft_events(columns=FLOW_COLUMNS), ["contract"])


def build_balances_all_collections(ledger: Ledger) -> DataFrame:
    return all_balances(ledger).select(
        hex_text("contract").alias("contract"), hex_text("wallet").alias("wallet"), "in_qty", "out_qty", "balance"
    )


def balances_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of balances, written for other jobs to read."""
    return as_table(build_balances_all_collections(load(spark, data_dir)), "balances_all_collections")


def build_collection_holder_counts(ledger: Ledger) -> DataFrame:
    """Per collection: positive holders, wallets seen, minted, burned, supply and transfers."""
    c = ledger.config
    events = ledger.nft_events(columns=FLOW_COLUMNS)
    system = F.col("wallet").isin(c.lit("mint"), c.lit("burn"))
    wallets = (
        wallet_flows(events, ["contract"])
        .where(~system)
        .groupBy("contract")
        .agg(
            F.count(F.when(F.col("ever_received") & (F.col("balance") > 0), F.lit(1))).alias("holders"),
            F.count(F.lit(1)).alias("wallets"),
        )
    )
    zero = F.lit(0).cast(INT38)
    totals = events.groupBy("contract").agg(
        dec0(F.sum(F.when(F.col("sender") == c.lit("mint"), qty0()).otherwise(zero))).alias("minted"),
        dec0(F.sum(F.when(F.col("recipient") == c.lit("burn"), qty0()).otherwise(zero))).alias("burned"),
        dec0(F.sum(F.when(F.col("recipient") == c.lit("mint"), qty0()).otherwise(zero))).alias("returned"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return totals.join(wallets, "contract", "left").select(
        hex_text("contract").alias("contract"),
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
        F.coalesce("wallets", F.lit(0)).cast("long").alias("wallets"),
        "minted",
        "burned",
        dec0(F.col("minted") - F.col("burned") - F.col("returned")).alias("supply"),
        "transfers",
    )


def collection_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_collection_holder_counts(load(spark, data_dir))


def build_top_holders_per_collection(ledger: Ledger, top_n: int | None = None) -> DataFrame:
    """The holder distribution of every collection: top holders, ``Others`` and shares."""
    n = top_n or ledger.config.top_n
    balances = all_balances(ledger).select("contract", "wallet", "balance")
    top = top_k_per_group(balances, ["contract"], [F.desc("balance"), F.asc("wallet")], n)
    totals = balances.groupBy("contract").agg(
        dec0(F.sum("balance")).alias("total"), F.count(F.lit(1)).alias("holders")
    )
    named = top.groupBy("contract").agg(dec0(F.sum("balance")).alias("named"), F.count(F.lit(1)).alias("named_rows"))
    others = totals.join(named, "contract").select(
        "contract",
        F.lit("Others").alias("wallet"),
        F.lit(None).cast("long").alias("rank"),
        dec0(F.when(F.col("holders") > F.col("named_rows"), F.col("total") - F.col("named"))).alias("balance"),
    )
    rows = top.select("contract", hex_text("wallet").alias("wallet"), "rank", "balance").unionByName(others)
    share = percent_text(rounded_ratio("balance", "total", 3, factor=100))
    return rows.join(totals.select("contract", "total"), "contract").select(
        hex_text("contract").alias("contract"), "wallet", "rank", "balance", share.alias("share_pct")
    )


def top_holders_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_holders_per_collection(load(spark, data_dir))


def build_hourly_collection_activity(ledger: Ledger) -> DataFrame:
    """Per collection and block hour: events, items, mints, burns, distinct senders,
    recipients and transactions."""
    c = ledger.config
    events = ledger.nft_events(columns=["block_time", *FLOW_COLUMNS])
    return hourly_activity(events, c)


def hourly_activity(events: DataFrame, config) -> DataFrame:
    zero = F.lit(0).cast(INT38)
    return events.groupBy("contract", hour_of("block_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        dec0(F.sum(qty0())).alias("items"),
        dec0(F.sum(F.when(F.col("sender") == config.lit("mint"), qty0()).otherwise(zero))).alias("minted"),
        dec0(F.sum(F.when(F.col("recipient") == config.lit("burn"), qty0()).otherwise(zero))).alias("burned"),
        F.countDistinct("sender").alias("senders"),
        F.countDistinct("recipient").alias("recipients"),
        F.countDistinct("tx_hash").alias("transactions"),
    ).select(
        hex_text("contract").alias("contract"),
        "hour",
        "events",
        "items",
        "minted",
        "burned",
        "senders",
        "recipients",
        "transactions",
    )


def hourly_collection_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hourly_collection_activity(load(spark, data_dir))


def build_daily_mint_burn(ledger: Ledger) -> DataFrame:
    """Per collection and day from its first event day to the log's last day:
    minted, burned and running net supply, zero-filled."""
    c = ledger.config
    events = ledger.nft_events(columns=["block_time", *FLOW_COLUMNS]).withColumn("day", day_of("block_time"))
    zero = F.lit(0).cast(INT38)
    daily = events.groupBy("contract", "day").agg(
        dec0(F.sum(F.when(F.col("sender") == c.lit("mint"), qty0()).otherwise(zero))).alias("minted"),
        dec0(F.sum(F.when(F.col("recipient") == c.lit("burn"), qty0()).otherwise(zero))).alias("burned"),
    )
    last_day = daily.agg(F.max("day").alias("last_day"))
    calendar = (
        daily.groupBy("contract")
        .agg(F.min("day").alias("first_day"))
        .crossJoin(one_row(last_day))
        .select("contract", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    )
    filled = calendar.join(daily, ["contract", "day"], "left").select(
        "contract",
        "day",
        dec0(F.coalesce("minted", zero)).alias("minted"),
        dec0(F.coalesce("burned", zero)).alias("burned"),
    )
    running = Window.partitionBy("contract").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        hex_text("contract").alias("contract"),
        "day",
        "minted",
        "burned",
        dec0(F.sum(F.col("minted") - F.col("burned")).over(running)).alias("net_supply"),
    )


def daily_mint_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_mint_burn(load(spark, data_dir))


def any_collection_trades(ledger: Ledger) -> DataFrame:
    """Every item event of any collection that has a leg, with its pair totals."""
    events = ledger.nft_events(columns=["block_time", *FLOW_COLUMNS], by_tx=True)
    legs = ledger.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True)
    return pair_totals(events, legs)


def build_daily_trade_volume(ledger: Ledger) -> DataFrame:
    """Per collection and day: pairs, transactions, items, volume, buyers and sellers."""
    trades = any_collection_trades(ledger).withColumn("day", day_of("block_time"))
    return trades.groupBy("contract", "day").agg(
        F.sum("legs").cast("long").alias("pairs"),
        F.countDistinct("tx_hash").alias("transactions"),
        dec0(F.coalesce(F.sum("pair_quantity"), F.lit(0))).alias("items"),
        F.sum("pair_amount").cast(MONEY).alias("volume"),
        F.countDistinct("recipient").alias("buyers"),
        F.countDistinct("sender").alias("sellers"),
    ).select(hex_text("contract").alias("contract"), "day", "pairs", "transactions", "items", "volume", "buyers", "sellers")


def daily_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_trade_volume(load(spark, data_dir))


def build_daily_last_price(ledger: Ledger) -> DataFrame:
    """Per collection and day, the unit price of the day's latest trade.

    The latest event is found with a max over a struct, a partial aggregate,
    so a busy collection-day never lands in one task whole.
    """
    events = ledger.nft_events(columns=["block_time", "contract", "quantity"], by_tx=True)
    per_tx = legs_per_transaction(ledger.token_events(columns=["amount_raw", "amount"], by_tx=True))
    latest = (
        events.join(per_tx.select("tx_hash", "first_leg_amount"), "tx_hash")
        .groupBy("contract", day_of("block_time").alias("day"))
        .agg(F.max(F.struct("block_time", "tx_hash", "log_index", "quantity", "first_leg_amount")).alias("m"))
    )
    q, a = F.col("m.quantity"), F.col("m.first_leg_amount")
    price = F.when((q != 0) & a.isNotNull(), a.cast("double") / q.cast("double"))
    return latest.select(
        hex_text("contract").alias("contract"),
        "day",
        hex_text("m.tx_hash").alias("tx"),
        F.col("m.block_time").alias("block_time"),
        price.alias("price"),
    )


def daily_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_last_price(load(spark, data_dir))


def build_collection_price_candles(ledger: Ledger) -> DataFrame:
    """Per collection and hour: open, high, low and close unit price of its trades.

    A trade's unit price follows the daily price rule: the transaction's
    lowest-indexed payment leg divided by the event's quantity; trades without
    a price (quantity 0 or NULL, unusable amount) are left out.  Open and close
    are the earliest and latest trade by (block_time, tx_hash, log_index),
    found with min and max over structs, which are partial aggregates: a busy
    collection-hour is combined map-side and never reaches one task whole.
    """
    events = ledger.nft_events(columns=["block_time", "contract", "quantity"], by_tx=True)
    per_tx = legs_per_transaction(ledger.token_events(columns=["amount_raw", "amount"], by_tx=True))
    q, a = F.col("quantity"), F.col("first_leg_amount")
    priced = (
        events.join(per_tx.select("tx_hash", "first_leg_amount"), "tx_hash")
        .where((q != 0) & a.isNotNull())
        .withColumn("price", a.cast("double") / q.cast("double"))
    )
    moment = F.struct("block_time", "tx_hash", "log_index", "price")
    candles = priced.groupBy("contract", hour_of("block_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min(moment).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(moment).alias("last"),
    )
    return candles.select(
        hex_text("contract").alias("contract"),
        "hour",
        "trades",
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
    )


def collection_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_collection_price_candles(load(spark, data_dir))


def build_marketplace_share(ledger: Ledger) -> DataFrame:
    """Per marketplace and collection: sales, items, volume and share of the collection's volume."""
    markets = addresses_with_role(ledger.registry, "marketplace")
    operated = ledger.nft.join(markets, ledger.nft["operator"] == markets["address"], "left_semi")
    events = Ledger(operated, ledger.tokens, ledger.config, deduplicated=ledger.deduplicated).nft_events(
        columns=["operator", "contract", "quantity"], by_tx=True
    )
    legs = ledger.paired_with(operated).token_events(columns=["amount_raw", "amount"], by_tx=True)
    sales = pair_totals(events, legs).groupBy("operator", "contract").agg(
        F.count(F.lit(1)).alias("sales"),
        dec0(F.coalesce(F.sum("quantity"), F.lit(0))).alias("items"),
        F.sum("pair_amount").cast(MONEY).alias("volume"),
    )
    per_contract = sales.groupBy("contract").agg(F.sum("volume").cast(MONEY).alias("contract_volume"))
    units = F.lit(10**6)
    share = rounded_ratio(F.col("volume") * units, F.col("contract_volume") * units, 3, factor=100)
    return sales.join(per_contract, "contract").select(
        hex_text("operator").alias("marketplace"),
        hex_text("contract").alias("contract"),
        "sales",
        "items",
        "volume",
        percent_text(share).alias("share_pct"),
    )


def marketplace_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marketplace_share(load(spark, data_dir))


def build_top_buyers_per_collection(ledger: Ledger, k: int = 10) -> DataFrame:
    """The ``k`` largest buyers of each collection by items bought in trades."""
    buyers = any_collection_trades(ledger).groupBy("contract", F.col("recipient").alias("buyer")).agg(
        dec0(F.coalesce(F.sum("pair_quantity"), F.lit(0))).alias("items"),
        F.sum("pair_amount").cast(MONEY).alias("paid"),
        F.countDistinct("tx_hash").alias("trades"),
    )
    top = top_k_per_group(buyers, ["contract"], [F.desc("items"), F.asc("buyer")], k)
    return top.select(
        hex_text("contract").alias("contract"), hex_text("buyer").alias("buyer"), "rank", "items", "paid", "trades"
    )


def top_buyers_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_top_buyers_per_collection(load(spark, data_dir))


def build_holder_snapshot_as_of(ledger: Ledger, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every wallet's balance in every collection from events before ``as_of`` only."""
    events = ledger.nft_events(F.col("block_time") < utc_literal(as_of), FLOW_COLUMNS)
    return holder_balances(events, ["contract"]).select(
        hex_text("contract").alias("contract"), hex_text("wallet").alias("wallet"), "balance"
    )


def holder_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_holder_snapshot_as_of(load(spark, data_dir))
