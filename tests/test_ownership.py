"""Lasting holders, concentration and linked claimers: laws, worked answers and brute force."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from ledger_rows import A, B, C, D, MARKET, OTHER_NFT, PRIMARY, USD, ZERO, addr, at, ledger, text
from pyspark.sql import functions as F

from chainbook.plans import chainwide, communities, ownership
from chainbook.plans.common import load
from chainbook.sources.ledger import Ledger
from chainbook.sources.schemas import REGISTRY_SCHEMA


def with_registry(spark, found: Ledger, known=()) -> Ledger:
    rows = [("0x" + address.hex(), "token", "made up", None, None) for address in known]
    found.registry = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    return found


def seconds(report) -> dict:
    return {(r.contract, r.wallet): r.item_seconds for r in report.collect()}


def test_adjoining_periods_add_up(spark, data_root):
    found = load(spark, os.path.join(data_root, "sf0.01"))
    start, middle, end = datetime(2024, 9, 26, 15), datetime(2024, 10, 20, 7, 3, 2, 123457), datetime(2024, 12, 1)
    parts = [seconds(ownership.build_time_weighted_holdings(found, a, b)) for a, b in ((start, middle), (middle, end))]
    whole = seconds(ownership.build_time_weighted_holdings(found, start, end))
    assert whole == {k: parts[0].get(k, 0) + parts[1].get(k, 0) for k in parts[0] | parts[1]}


def test_holdings_are_weighted_with_the_time_they_last(spark):
    rows = [
        (1, 0, "09:00", PRIMARY, A, ZERO, A, 10),
        (2, 0, "10:30", PRIMARY, A, A, B, 4),
        # Passed on at once: adds nothing for C.
        (3, 0, "11:00", PRIMARY, A, A, C, 6),
        (3, 1, "11:00", PRIMARY, A, C, B, 6),
        # D sends what it never received, and gets it back later.
        (4, 0, "11:00", PRIMARY, A, D, B, 5),
        (5, 0, "11:30", PRIMARY, A, B, D, 6),
    ]
    report = ownership.build_time_weighted_holdings(ledger(spark, rows), at("10:00"), at("12:00"))
    hour = 3600
    expected = {A: 10 * hour / 2 + 6 * hour / 2, B: 4 * hour / 2 + 15 * hour / 2 + 9 * hour / 2, D: hour / 2}
    assert seconds(report) == {(text(PRIMARY), text(w)): Decimal(n) for w, n in expected.items()}
    assert abs(sum(r.share for r in report.collect()) - 1) < 1e-12


def test_an_absurd_collection_stops_no_report(spark):
    huge = 9 * 10**37
    rows = [(1, 0, "10:00", PRIMARY, A, ZERO, A, 10), *[(k, 0, "10:00", OTHER_NFT, A, ZERO, B, huge) for k in (2, 3)]]
    found = ledger(spark, rows)
    assert seconds(ownership.build_time_weighted_holdings(found, at("09:00"), at("12:00"))) == {(text(PRIMARY), text(A)): 72000}
    for build in (chainwide.build_top_holders_per_collection, chainwide.build_balances_all_collections):
        assert any(r.contract == text(PRIMARY) and r.balance == 10 for r in build(found).collect())
    one = ledger(spark, [*rows[:1], (2, 0, "10:00", OTHER_NFT, A, ZERO, B, 10**34)])
    shares = {r.contract: r.share_pct for r in chainwide.build_top_holders_per_collection(one).collect() if r.rank == 1}
    assert shares[text(PRIMARY)] == "100.000%"


def test_last_concentration_agrees_with_the_holder_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    last = ownership.holder_concentration_daily(spark, folder).groupBy("contract").agg(F.max_by("holders", "day").alias("holders"))
    counts = chainwide.collection_holder_counts(spark, folder)
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in counts.select("contract", "holders").collect()}


@pytest.mark.parametrize(("first", "end"), [(19990, 19991), (20000, 20033), (1, 65536), (16384, 32768), (19967, 65536)])
def test_day_blocks_cover_each_day_once(spark, first, end):
    blocks = spark.range(1).select(F.inline(ownership.day_blocks(F.lit(first), F.lit(end)))).collect()
    days = [d for b in blocks for d in range(b.block << b.level, (b.block + 1) << b.level)]
    assert sorted(days) == list(range(first, end)) and len(blocks) <= 32


def test_portfolio_uses_the_latest_trade(spark):
    rows = [
        (1, 0, "09:00", PRIMARY, A, ZERO, A, 10),
        (2, 0, "10:00", OTHER_NFT, A, ZERO, A, 3),
        (7, 0, "14:00", PRIMARY, MARKET, A, B, 2),
        (9, 0, "14:20", PRIMARY, MARKET, A, C, 4),
    ]
    legs = [(7, 1, USD, B, A, "100"), (9, 2, USD, C, A, "999"), (9, 1, USD, C, A, "6")]
    found = {r.wallet: tuple(r)[1:] for r in ownership.build_wallet_portfolio_value(ledger(spark, rows, legs)).collect()}
    assert found == {text(A): (2, 1, 7, 6.0), text(B): (1, 0, 2, 3.0), text(C): (1, 0, 4, 6.0)}


def test_claimers_are_linked_by_unpaid_transfers_only(spark):
    known, middle = addr(50), addr(9)
    rows = [
        *[(k, 0, "09:00", PRIMARY, w, ZERO, w, k) for k, w in enumerate((A, B, C, D), 1)],
        # A and B are linked through a wallet that never minted; C pays, and D goes through a known address.
        (11, 0, "14:00", PRIMARY, A, A, middle, 1),
        (12, 0, "14:00", PRIMARY, B, B, middle, 1),
        (13, 0, "14:00", PRIMARY, C, C, A, 1),
        (14, 0, "14:00", PRIMARY, D, D, known, 1),
        (15, 0, "14:00", PRIMARY, D, known, A, 1),
        (16, 0, "14:00", PRIMARY, D, D, A, 0),
    ]
    found = with_registry(spark, ledger(spark, rows, [(13, 1, USD, A, C, "1")]), [ZERO, known])
    report = {r.wallet: tuple(r)[1:] for r in communities.build_linked_claim_wallets(found).collect()}
    group = (text(A), 3, 2, 3)
    assert report == {text(A): group, text(B): group, text(C): (text(C), 1, 1, 3), text(D): (text(D), 1, 1, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_claimers_equal_union_find(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    config = load(spark, folder).config
    nft = pq.read_table(f"{folder}/nft_transfers.parquet").to_pandas().drop_duplicates(["tx_hash", "log_index"])
    paid = set(pq.read_table(f"{folder}/token_transfers.parquet", columns=["tx_hash"])["tx_hash"].to_pylist())
    typed = pq.read_table(f"{folder}/known_addresses.parquet")["address"].to_pylist()
    known = {bytes.fromhex(a.strip().lower().removeprefix("0x")) for a in typed}
    nft = nft[nft.contract == bytes.fromhex(config.primary)]
    root, minted = {}, {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for r in nft.itertuples():
        if r.sender == bytes.fromhex(config.mint) and r.recipient not in known:
            minted[r.recipient] = minted.get(r.recipient, 0) + (r.quantity or 0)
            find(r.recipient)
        elif not {r.sender, r.recipient} & known and (r.quantity or 0) > 0 and r.tx_hash not in paid:
            low, high = sorted((find(r.sender), find(r.recipient)))
            root[high] = low
    groups = {}
    for wallet in root:
        groups.setdefault(find(wallet), []).append(wallet)
    expected = set()
    for low, wallets in groups.items():
        own = [w for w in wallets if w in minted]
        expected |= {(text(w), text(low), len(wallets), len(own), sum(minted[m] for m in own)) for w in own}
    assert {tuple(r) for r in communities.linked_claim_wallets(spark, folder).collect()} == expected


def test_first_claims_are_the_first_in_the_sequence(spark, data_root):
    from chainbook.plans.activity import first_claims

    folder = os.path.join(data_root, "sf0.01")
    first = communities.claim_sequence(spark, folder).where("claim_number = 1").select("wallet", "block_time", "tx")
    assert set(first.collect()) == set(first_claims(spark, folder).select("wallet", F.col("first_time").alias("block_time"), F.col("first_tx").alias("tx")).collect())
