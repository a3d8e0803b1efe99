"""Laws that tie queries to each other, checked on the sf0.01 tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainbook.plans import (
    activity,
    chainwide,
    estimates,
    game,
    holders,
    ingest,
    supply,
    trading,
)
from chainbook.plans.common import load
from chainbook.plans.trading import fold_roles


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_wallet_balances_sum_to_the_holder_total(spark, data_dir):
    total = holders.wallet_balances(spark, data_dir).agg(F.sum("balance")).first()[0]
    dist = holders.holder_distribution(spark, data_dir).collect()
    assert sum(r["balance"] for r in dist if r["balance"] is not None) == total


def test_rank_all_holders_is_gap_free_and_starts_with_the_top(spark, data_dir):
    ranked = holders.rank_all_holders(spark, data_dir).collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    named = [r["wallet"] for r in holders.holder_distribution(spark, data_dir).collect() if r["wallet"] != "Others"]
    assert {r["wallet"] for r in ranked[:15]} == set(named)
    assert ranked[-1]["cum_balance"] == sum(r["balance"] for r in ranked)


def test_first_claims_agree_with_new_wallets(spark, data_dir):
    ledger = load(spark, data_dir)
    start = ledger.config.start
    claims = activity.first_claims(spark, data_dir).where(F.col("first_hour") >= F.lit(start))
    per_hour = dict(rows(claims.groupBy("first_hour").count()))
    timeline = supply.supply_timeline(spark, data_dir).where("new_wallets > 0").select("bucket", "new_wallets")
    assert dict(rows(timeline)) == per_hour


def test_burn_series_reconciles_the_supply(spark, data_dir):
    ledger = load(spark, data_dir)
    hourly = supply.hourly_supply(ledger).select("bucket", "minted_total", "primary_supply")
    burns = supply.burn_series(spark, data_dir)
    joined = hourly.join(burns, "bucket")
    assert joined.where(F.col("primary_supply") != F.col("minted_total") - F.col("burned_total")).count() == 0
    assert joined.count() == hourly.count()


def test_trader_rankings_fold_into_the_leaderboard(spark, data_dir):
    ledger = load(spark, data_dir)
    ranked = trading.ranked_positions(ledger)
    assert rows(fold_roles(ranked)) == rows(trading.trader_leaderboard(spark, data_dir))


def test_allocated_amounts_sum_to_what_was_paid(spark, data_dir):
    ledger = load(spark, data_dir)
    from chainbook.operators.trades import allocated_totals, legs_per_transaction

    events = trading.watched_events(ledger)
    legs = trading.payment_legs(ledger)
    per_tx = allocated_totals(events, legs).groupBy("tx_hash").agg(
        F.sum("pair_amount").alias("allocated"), F.count(F.lit(1)).alias("n")
    )
    paid = legs_per_transaction(legs).select("tx_hash", "paid")
    off = per_tx.join(paid, "tx_hash").where(
        F.abs(F.col("allocated") - F.col("paid")) > F.col("n") * F.lit(Decimal("0.000001"))
    )
    assert off.count() == 0


def test_trade_history_ends_at_the_net_flow(spark, data_dir):
    history = trading.wallet_trade_history(spark, data_dir)
    last = history.groupBy("wallet", "collection").agg(
        F.max_by(F.struct("net_items", "net_cash"), F.struct("block_time", "tx", "log_index", "side")).alias("m")
    )
    ends = last.select("collection", "wallet", "m.net_items", "m.net_cash")
    flow = trading.trader_net_flow(spark, data_dir).select("collection", "wallet", "net_items", "net_cash")
    assert rows(ends) == rows(flow)


def test_game_rounds_add_up_to_player_stats(spark, data_dir):
    rounds = game.game_rounds(spark, data_dir)
    per_wallet = rounds.groupBy("wallet").agg(
        F.sum(F.when(F.col("kind") == "bet", F.coalesce("quantity", F.lit(0)))).alias("staked"),
        F.count(F.when(F.col("kind") == "payout", F.lit(1))).alias("rounds"),
    )
    stats = game.game_player_stats(spark, data_dir).select("wallet", "staked", "rounds")
    mismatch = per_wallet.join(stats, "wallet", "full").where(
        (F.coalesce(per_wallet["staked"], F.lit(0)) != stats["staked"]) | (per_wallet["rounds"] != stats["rounds"])
    )
    assert mismatch.count() == 0
    winners = {r["wallet"] for r in game.game_leaderboard(spark, data_dir).collect()}
    stakers = {r["wallet"] for r in rounds.where("kind = 'bet'").select("wallet").distinct().collect()}
    positive = {r["wallet"] for r in game.game_player_stats(spark, data_dir).where("net_won > 0").collect()}
    assert winners == stakers & positive


def test_transaction_shapes_count_the_matched_pairs(spark, data_dir):
    pairs = activity.transaction_shapes(spark, data_dir).agg(F.sum("pairs")).first()[0]
    assert pairs == trading.matched_trades(spark, data_dir).count()


def test_chain_wide_reports_agree_with_the_primary_reports(spark, data_dir):
    primary = "0x" + load(spark, data_dir).config.primary
    everyone = chainwide.balances_all_collections(spark, data_dir).where(F.col("contract") == primary).drop("contract")
    assert rows(everyone) == rows(holders.wallet_balances(spark, data_dir))
    tops = chainwide.top_holders_per_collection(spark, data_dir).where(F.col("contract") == primary)
    assert rows(tops.select("wallet", "balance", "share_pct")) == rows(holders.holder_distribution(spark, data_dir))
    buyers = chainwide.top_buyers_per_collection(spark, data_dir).where(F.col("contract") == primary)
    board = trading.trader_leaderboard(spark, data_dir).where("primary_buy_rank <= 10")
    assert rows(buyers.select("buyer", "rank")) == rows(board.select("wallet", "primary_buy_rank"))


def test_snapshot_after_the_last_block_equals_all_balances(spark, data_dir):
    ledger = load(spark, data_dir)
    late = chainwide.build_holder_snapshot_as_of(ledger, as_of=__import__("datetime").datetime(2100, 1, 1))
    everyone = chainwide.balances_all_collections(spark, data_dir).select("contract", "wallet", "balance")
    assert rows(late) == rows(everyone)


def test_hourly_balance_history_ends_at_the_balance(spark, data_dir):
    history = activity.hourly_balance_history(spark, data_dir)
    last = history.groupBy("wallet").agg(F.max_by("balance", "hour").alias("balance"))
    balances = holders.wallet_balances(spark, data_dir).select("wallet", "balance")
    assert rows(last.join(balances.select("wallet"), "wallet")) == rows(balances)


def test_estimates_stay_within_their_bounds(spark, data_dir):
    ledger = load(spark, data_dir)
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient"])
    from chainbook.functions.addresses import hex_text
    from chainbook.functions.timeparts import hour_of

    exact = (
        events.select(
            hex_text("contract").alias("contract"),
            hour_of("block_time").alias("hour"),
            F.explode(F.array("sender", "recipient")).alias("w"),
        )
        .groupBy("contract", "hour")
        .agg(F.countDistinct("w").alias("d"))
    )
    approx = estimates.approx_distinct_wallets_hourly(spark, data_dir)
    bad = approx.join(exact, ["contract", "hour"]).where(
        F.abs(F.col("wallets") - F.col("d")) > F.greatest(F.lit(1.0), F.col("d") * 0.05)
    )
    assert bad.count() == 0
    heavy = estimates.approx_heavy_wallets(spark, data_dir)
    assert heavy.where("share < 0.001").count() == 0


def test_incremental_and_streamed_ledgers_equal_the_one_shot_ingest(spark, data_dir):
    from chainbook.streaming import jobs

    once = rows(ingest.ingest_nft_transfers(spark, data_dir))
    assert rows(ingest.ledger_incremental_merge(spark, data_dir)) == once
    assert rows(jobs.stream_ledger_ingest(spark, data_dir)) == once
