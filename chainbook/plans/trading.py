"""Trading of the primary and reward collections.

A trade pairs an item transfer with a payment leg of the same transaction.
The default pairing follows the leaderboard's rule: ``m`` item events and
``n`` legs make ``m x n`` pairs, each carrying the event's quantity and the
leg's amount, and a leg in any token counts as dollars with 18 decimals.
Two variants correct this: ``allocated`` counts each transaction's payments
once and splits them over its items, and ``stablecoin`` only pairs legs of
the stablecoin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, MONEY, negated
from chainbook.operators.ranking import rank_rows, running_totals
from chainbook.operators.trades import allocated_totals, legs_per_transaction, matched_pairs, pair_totals
from chainbook.plans.common import collection_name, dec0, load, watched_collections
from chainbook.sources.ledger import Ledger

ROLES = [("primary", "buy"), ("primary", "sell"), ("reward", "buy"), ("reward", "sell")]

NFT_COLUMNS = ["block_time", "contract", "sender", "recipient", "quantity"]
LEG_COLUMNS = ["contract", "amount_raw", "amount"]


def watched_events(ledger: Ledger) -> DataFrame:
    return ledger.nft_events(watched_collections(ledger), NFT_COLUMNS, by_tx=True).withColumn(
        "collection", collection_name(ledger)
    )


def payment_legs(ledger: Ledger, stablecoin_only: bool = False, items: Column | None = None) -> DataFrame:
    """The payment legs of transactions with ``items``, by default events of the two collections."""
    ledger = ledger.paired_with(ledger.nft.where(watched_collections(ledger) if items is None else items))
    where = F.col("contract") == ledger.lit("stablecoin") if stablecoin_only else None
    return ledger.token_events(where, LEG_COLUMNS, by_tx=True)


def trader_positions(ledger: Ledger, mode: str = "pairs", stablecoin_only: bool = False) -> DataFrame:
    """Per (collection, side, binary wallet): quantity and amount over its trades."""
    events = watched_events(ledger)
    legs = payment_legs(ledger, stablecoin_only)
    if mode == "pairs":
        trades = pair_totals(events, legs)
    elif mode == "allocated":
        trades = allocated_totals(events, legs)
    else:
        raise ValueError(f"unknown pairing mode {mode!r}")
    q, a = F.col("pair_quantity"), F.col("pair_amount")
    sides = F.array(
        F.struct(F.lit("buy").alias("side"), F.col("recipient").alias("wallet"), q.alias("q"), a.alias("a")),
        F.struct(F.lit("sell").alias("side"), F.col("sender").alias("wallet"), q.alias("q"), a.alias("a")),
    )
    return (
        trades.select("collection", F.inline(sides))
        .groupBy("collection", "side", "wallet")
        .agg(F.sum("q").cast(INT38).alias("quantity"), F.sum("a").cast(MONEY).alias("amount"))
    )


def ranked_positions(ledger: Ledger, mode: str = "pairs", stablecoin_only: bool = False) -> DataFrame:
    """Positions ranked 1..n by quantity (ties by wallet) within collection and side."""
    positions = trader_positions(ledger, mode, stablecoin_only)
    return rank_rows(
        positions,
        [F.desc_nulls_last("quantity"), F.asc("wallet")],
        group_cols=["collection", "side"],
    )


def fold_roles(ranked: DataFrame) -> DataFrame:
    """One row per wallet with rank, quantity and amount of each of the four roles."""
    columns = []
    for collection, side in ROLES:
        is_role = (F.col("collection") == collection) & (F.col("side") == side)
        prefix = f"{collection}_{side}"
        columns += [
            F.max(F.when(is_role, F.col("rank"))).cast("long").alias(f"{prefix}_rank"),
            F.max(F.when(is_role, F.col("quantity"))).cast(INT38).alias(f"{prefix}_quantity"),
            F.max(F.when(is_role, F.col("amount"))).cast(MONEY).alias(f"{prefix}_amount"),
        ]
    folded = ranked.groupBy("wallet").agg(*columns)
    return folded.orderBy(F.asc_nulls_last("primary_buy_rank"), F.asc("wallet")).select(
        hex_text("wallet").alias("wallet"), *[c for c in folded.columns if c != "wallet"]
    )


def build_trader_leaderboard(ledger: Ledger, mode: str = "pairs", stablecoin_only: bool = False) -> DataFrame:
    """Per wallet: rank, quantity and amount as buyer and seller of both collections."""
    return fold_roles(ranked_positions(ledger, mode, stablecoin_only))


def trader_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trader_leaderboard(load(spark, data_dir))


def trader_leaderboard_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trader_leaderboard(load(spark, data_dir), mode="allocated")


def trader_leaderboard_stablecoin(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trader_leaderboard(load(spark, data_dir), stablecoin_only=True)


def build_trader_rankings(ledger: Ledger) -> DataFrame:
    """The four rankings in long form, before folding by wallet."""
    return ranked_positions(ledger).select(
        "collection", "side", hex_text("wallet").alias("wallet"), "quantity", "amount", "rank"
    )


def trader_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trader_rankings(load(spark, data_dir))


def build_matched_trades(ledger: Ledger) -> DataFrame:
    """Every (item event, payment leg) pair of the watched collections."""
    pairs = matched_pairs(watched_events(ledger), payment_legs(ledger))
    return pairs.select(
        hex_text("tx_hash").alias("tx"),
        F.col("log_index").alias("nft_log_index"),
        "leg_log_index",
        "collection",
        "block_time",
        hex_text("sender").alias("seller"),
        hex_text("recipient").alias("buyer"),
        hex_text("token").alias("token"),
        dec0("quantity").alias("quantity"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def matched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_matched_trades(load(spark, data_dir))


def latest_reward_trade(ledger: Ledger) -> DataFrame:
    """The latest reward pair: zero or one row with tx_hash, block_time, quantity, amount, price.

    Among reward events whose transaction has a leg, the latest by block time
    wins, ties by highest tx_hash and then highest log index; its pair uses the
    transaction's leg with the lowest log index.  A per-task top-1 merged
    once, not a global sort.
    """
    reward = F.col("contract") == ledger.lit("reward")
    events = ledger.nft_events(reward, ["block_time", "quantity"], by_tx=True)
    per_tx = legs_per_transaction(payment_legs(ledger, items=reward)).select("tx_hash", "first_leg_amount")
    latest = (
        events.join(per_tx, "tx_hash")
        .orderBy(F.desc("block_time"), F.desc("tx_hash"), F.desc("log_index"))
        .limit(1)
    )
    price = F.when(
        (F.col("quantity") != 0) & F.col("amount").isNotNull(),
        F.col("amount").cast("double") / F.col("quantity").cast("double"),
    )
    return latest.select(
        "tx_hash",
        "block_time",
        dec0("quantity").alias("quantity"),
        F.col("first_leg_amount").cast(MONEY).alias("amount"),
    ).withColumn("price", price)


def build_last_trade_price(ledger: Ledger) -> DataFrame:
    """The unit price of the latest reward trade, zero or one row."""
    return latest_reward_trade(ledger).select(
        hex_text("tx_hash").alias("tx"), "block_time", "quantity", "amount", "price"
    )


def last_trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_last_trade_price(load(spark, data_dir))


def build_trader_net_flow(ledger: Ledger) -> DataFrame:
    """Per collection and wallet: items bought and sold, cash spent and received."""
    positions = trader_positions(ledger)
    zero_q = F.lit(0).cast(INT38)
    zero_a = F.lit(0).cast(MONEY)
    buy = F.col("side") == "buy"
    flows = positions.groupBy("collection", "wallet").agg(
        F.sum(F.when(buy, F.col("quantity"))).alias("bought"),
        F.sum(F.when(~buy, F.col("quantity"))).alias("sold"),
        F.sum(F.when(buy, F.col("amount"))).alias("spent"),
        F.sum(F.when(~buy, F.col("amount"))).alias("proceeds"),
    )
    bought = dec0(F.coalesce("bought", zero_q))
    sold = dec0(F.coalesce("sold", zero_q))
    spent = F.coalesce("spent", zero_a).cast(MONEY)
    proceeds = F.coalesce("proceeds", zero_a).cast(MONEY)
    return flows.select(
        "collection",
        hex_text("wallet").alias("wallet"),
        bought.alias("bought"),
        sold.alias("sold"),
        spent.alias("spent"),
        proceeds.alias("proceeds"),
        (proceeds - spent).cast(MONEY).alias("net_cash"),
        dec0(bought - sold).alias("net_items"),
    )


def trader_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trader_net_flow(load(spark, data_dir))


def build_wallet_trade_history(ledger: Ledger) -> DataFrame:
    """Per wallet and collection, every trade it took part in, in time order, with
    the running items and cash that trader_net_flow totals.

    Trades and their quantities and amounts are those of the leaderboard: each
    item event of either collection whose transaction has a payment leg, with
    its quantity times the number of legs and the sum of the legs.  A buyer's
    row adds the items and subtracts the cash; a seller's row does the opposite,
    so the last row of each (wallet, collection) equals its net flow.  A wallet
    trading with itself has a buy row followed by a sell row.  The running sums
    are cut into range slices, so that one very active wallet, such as the mint
    address selling every paid mint, is not summed in a single task.
    """
    trades = pair_totals(watched_events(ledger), payment_legs(ledger))
    q = F.coalesce(F.col("pair_quantity"), F.lit(0).cast(INT38))
    a = F.coalesce(F.col("pair_amount"), F.lit(0).cast(MONEY))
    sides = F.array(
        F.struct(
            F.lit("buy").alias("side"),
            F.col("recipient").alias("wallet"),
            q.alias("item_change"),
            negated(a, MONEY).alias("cash_change"),
        ),
        F.struct(
            F.lit("sell").alias("side"),
            F.col("sender").alias("wallet"),
            negated(q).alias("item_change"),
            a.cast(MONEY).alias("cash_change"),
        ),
    )
    rows = trades.select(
        "collection",
        "tx_hash",
        "log_index",
        "block_time",
        dec0("pair_quantity").alias("quantity"),
        F.col("pair_amount").cast(MONEY).alias("amount"),
        F.inline(sides),
    )
    history = running_totals(
        rows,
        ["item_change", "cash_change"],
        [F.asc("block_time"), F.asc("tx_hash"), F.asc("log_index"), F.asc("side")],
        ["wallet", "collection"],
    )
    return history.select(
        hex_text("wallet").alias("wallet"),
        "collection",
        hex_text("tx_hash").alias("tx"),
        "log_index",
        "block_time",
        "side",
        "quantity",
        "amount",
        dec0("running_item_change").alias("net_items"),
        F.col("running_cash_change").cast(MONEY).alias("net_cash"),
    )


def wallet_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_wallet_trade_history(load(spark, data_dir))
