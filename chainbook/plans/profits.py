"""What became of the items a wallet received, first in, first out: trading profit and outcomes of claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, from_units, rounded_ratio, to_units
from chainbook.functions.timeparts import day_of
from chainbook.operators.lots import matched_lots, with_holdings
from chainbook.operators.trades import legs_per_transaction
from chainbook.plans.common import dec0, load
from chainbook.sources.ledger import Ledger

ITEM_COLUMNS = ["block_time", "contract", "operator", "sender", "recipient", "quantity"]


def in_order() -> list[Column]:
    return [F.asc("block_time"), F.asc("tx_hash"), F.asc("log_index")]


def paid_transfers(ledger: Ledger, where: Column | None = None) -> DataFrame:
    """Events that move items between two wallets, with ``sale`` and their ``share`` of the payment.

    ``sale`` tells whether the transaction has a payment leg.  Its payments are split over
    the items it moves; ``share`` is in millionths, rounded half-up.
    """
    moves = (F.col("quantity") > 0) & (F.col("sender") != F.col("recipient"))
    events = ledger.nft_events(moves if where is None else moves & where, ITEM_COLUMNS, by_tx=True)
    paired = ledger if where is None else ledger.paired_with(ledger.nft.where(where))
    legs = legs_per_transaction(paired.token_events(columns=["contract", "amount_raw", "amount"], by_tx=True))
    paid = F.coalesce(to_units("paid", 6), F.lit(0).cast(INT38))
    # One transaction's events fit in a block, so this window stays small.
    moved = F.sum("quantity").over(Window.partitionBy("tx_hash"))
    return events.join(legs.select("tx_hash", "legs", "paid"), "tx_hash", "left").select(
        "tx_hash",
        "log_index",
        *ITEM_COLUMNS,
        F.col("legs").isNotNull().alias("sale"),
        rounded_ratio(F.try_multiply(paid, F.col("quantity").cast(INT38)), moved, 0).alias("share"),
    )


def wallet_moves(transfers: DataFrame, keep: list[str]) -> DataFrame:
    """One row for the recipient and one for the sender of every transfer."""
    q, zero = F.col("quantity").cast(INT38), F.lit(0).cast(INT38)
    sides = F.array(
        F.struct(F.col("recipient").alias("wallet"), q.alias("received"), zero.alias("sent")),
        F.struct(F.col("sender").alias("wallet"), zero.alias("received"), q.alias("sent")),
    )
    return transfers.select("contract", "block_time", "tx_hash", "log_index", *keep, F.inline(sides))


def build_realized_trading_profit(ledger: Ledger) -> DataFrame:
    """Per collection and wallet with sales: items sold, proceeds, what the items had cost, and the profit.

    Sent items use up the ones held longest, whether sold or not.  Items that the
    wallet never received cost nothing and are counted as ``uncosted``.
    """
    wallet = ["contract", "wallet"]
    held = with_holdings(wallet_moves(paid_transfers(ledger), ["sale", "share"]), in_order(), wallet)
    matches = matched_lots(held, wallet, lot=["share", "received"], use=["sale"], uses=F.col("sale"))
    cost = rounded_ratio(F.try_multiply(F.col("lot.share"), F.col("items")), F.col("lot.received"), 0)
    costs = matches.groupBy(*wallet).agg(dec0(F.sum(cost)).alias("cost"))
    sales = held.where("sale AND sent > 0").groupBy(*wallet).agg(
        dec0(F.sum("sent")).alias("sold"),
        dec0(F.sum(F.col("sent") - F.col("covered"))).alias("uncosted"),
        dec0(F.sum("share")).alias("proceeds"),
    )
    spent = F.coalesce("cost", F.lit(0).cast(INT38))
    return sales.join(costs, wallet, "left").select(
        hex_text("contract").alias("contract"),
        hex_text("wallet").alias("wallet"),
        "sold",
        "uncosted",
        from_units(F.col("proceeds"), 6).alias("proceeds"),
        from_units(spent, 6).alias("cost"),
        from_units(F.col("proceeds") - spent, 6).alias("profit"),
    )


def realized_trading_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_realized_trading_profit(load(spark, data_dir))


OUTCOMES = ("staked", "burned", "sold", "passed_on")


def build_claim_outcomes(ledger: Ledger) -> DataFrame:
    """Per day and for free and paid claims: what claimers did with the primary items they minted.

    Items leave a wallet in the order in which it received them.  They were staked in
    the game, burned otherwise, sold, passed on without payment, or are still held.
    """
    c = ledger.config
    transfers = paid_transfers(ledger, F.col("contract") == c.lit("primary"))
    claim = F.col("sender") == c.lit("mint")
    outcome = (
        F.when((F.col("recipient") == c.lit("burn")) & (F.col("operator") == c.lit("game_operator")), "staked")
        .when(F.col("recipient") == c.lit("burn"), "burned")
        .when(F.col("sale"), "sold")
        .otherwise("passed_on")
    )
    marked = transfers.withColumn("outcome", outcome).withColumn("claim", claim).withColumn("day", day_of("block_time"))
    held = with_holdings(wallet_moves(marked, ["outcome", "claim", "day", "sale"]), in_order(), ["wallet"])
    claims = marked.where("claim").groupBy("day", F.col("sale").alias("paid")).agg(
        F.countDistinct("recipient").alias("claimers"), dec0(F.sum("quantity")).alias("claimed")
    )
    used = matched_lots(held, ["wallet"], lot=["claim", "day", "sale"], use=["outcome"]).where("lot.claim")
    zero = F.lit(0).cast(INT38)
    sums = used.groupBy(F.col("lot.day").alias("day"), F.col("lot.sale").alias("paid")).agg(
        *[dec0(F.sum(F.when(F.col("use.outcome") == name, F.col("items")))).alias(name) for name in OUTCOMES]
    )
    filled = claims.join(sums, ["day", "paid"], "left").select(
        "day", "paid", "claimers", "claimed", *[F.coalesce(name, zero).alias(name) for name in OUTCOMES]
    )
    return filled.withColumn("kept", dec0(F.expr(f"claimed - {' - '.join(OUTCOMES)}")))


def claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_claim_outcomes(load(spark, data_dir))
