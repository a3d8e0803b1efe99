"""Payment legs of other transactions are dropped before they are shuffled, with the same result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainbook.plans import  trading
from chainbook.plans.common import load, watched_collections


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_legs_are_bounded_by_time_and_matched_before_the_shuffle(spark, data_root):
    found = load(spark, os.path.join(data_root, "sf0.01"))
    text = plan(trading.payment_legs(found))
    scan = text[text.rindex("== Physical Plan =="):]
    assert "PushedFilters: [IsNotNull(block_time), GreaterThanOrEqual(block_time" in scan
    # In the printed tree, what runs later stands above.
    assert scan.index("Exchange hashpartitioning(tx_hash") < scan.index("BroadcastHashJoin")
    legs, wanted = trading.payment_legs(found), found.nft.where(watched_collections(found)).select("tx_hash")
    assert legs.join(wanted, "tx_hash", "left_anti").count() == 0
    assert legs.count() == found.token_events().join(wanted, "tx_hash", "left_semi").count() > 0


def test_no_items_have_no_legs(spark, data_root):
    found = load(spark, os.path.join(data_root, "sf0.001"))
    assert found.paired_with(found.nft.where(F.lit(False))).tokens.count() == 0
