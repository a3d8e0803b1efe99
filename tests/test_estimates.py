"""Estimates stay within their bounds, also when daily sketches are combined and when wallets outgrow the summary."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from chainbook.functions.addresses import hex_text
from chainbook.functions.timeparts import day_of
from chainbook.plans import estimates
from chainbook.plans.common import load


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_days_combine_to_any_period(spark, data_root, folder):
    ledger = load(spark, os.path.join(data_root, folder))
    daily = estimates.daily_wallet_sketches(ledger)
    events = ledger.nft_events(columns=["block_time", "contract", "sender", "recipient"]).withColumn("day", day_of("block_time"))
    for period in (F.lit(True), F.col("day").between(date(2024, 10, 1), date(2024, 11, 7))):
        found = estimates.holder_counts(estimates.combined_sketches(daily.where(period), "contract"))
        exact = events.where(period).select("contract", "recipient", F.explode(F.array("sender", "recipient")).alias("wallet"))
        exact = exact.groupBy(hex_text("contract").alias("contract")).agg(
            (F.count("*") / 2).alias("events"), F.countDistinct("recipient").alias("recipients"), F.countDistinct("wallet").alias("addresses")
        )
        expected = {r.contract: r for r in exact.collect()}
        rows = found.collect()
        assert len(rows) == len(expected) > 0
        for r in rows:
            e = expected[r.contract]
            assert r.events == e.events
            assert all(abs(r[c] - e[c]) <= max(1, 0.05 * e[c]) for c in ("recipients", "addresses"))


@pytest.mark.parametrize("tracked", [98_000, 12_000])
def test_heavy_wallets_stay_within_their_bounds(spark, data_root, monkeypatch, tracked):
    ledger = load(spark, os.path.join(data_root, "sf0.1"))
    # The smaller summary, with room for 16,384 wallets at most, overflows.
    overcount = estimates.OVERCOUNT if tracked == 98_000 else 3.5 / 2**14
    monkeypatch.setattr(estimates, "TRACKED_WALLETS", tracked)
    monkeypatch.setattr(estimates, "OVERCOUNT", overcount)
    events = ledger.nft_events(columns=["sender", "recipient"])
    n = events.count()
    parties = events.select(F.explode(F.array_distinct(F.array("sender", "recipient"))).alias("wallet"))
    exact = {r.wallet: r["count"] for r in parties.groupBy(hex_text("wallet").alias("wallet")).count().collect()}
    found = {r.wallet: r.events for r in estimates.build_approx_heavy_wallets(ledger).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(found)
    assert all(exact[w] - 2 * overcount * n <= e <= exact[w] for w, e in found.items())
    if tracked == 98_000:
        assert all(exact[w] >= 0.0009 * n and e >= exact[w] - 0.0001 * n for w, e in found.items())
