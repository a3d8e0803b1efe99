"""First-in-first-out matching equals a plain queue, also where a busy wallet is cut into slices."""

from __future__ import annotations

from collections import deque
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainbook.operators.components import connected_components
from chainbook.operators.lots import matched_lots, with_holdings

SCHEMA = "wallet long, t long, received decimal(38,0), sent decimal(38,0)"


def queue(rows):
    """``{(wallet, receipt, sent event): items}`` by taking from each wallet's queue."""
    held, found = {}, {}
    for wallet, t, received, sent in sorted(rows):
        own = held.setdefault(wallet, deque())
        if received:
            own.append([t, received])
        while sent and own:
            n = min(sent, own[0][1])
            found[wallet, own[0][0], t] = n
            own[0][1] -= n
            sent -= n
            if not own[0][1]:
                own.popleft()
    return found


@pytest.mark.parametrize("seed", range(4))
def test_matches_equal_a_queue(spark, seed):
    random, rows = np.random.default_rng(seed), []
    for t in range(600):
        # Wallet 0 makes most events; wallets also send more than they hold.
        wallet = int(random.integers(0, 6)) if t % 3 == 0 else 0
        n, receives = int(random.integers(1, 30)), random.random() < 0.5
        rows.append((wallet, t, n if receives else 0, 0 if receives else n))
    df = spark.createDataFrame([(w, t, Decimal(r), Decimal(s)) for w, t, r, s in rows], SCHEMA)
    held = with_holdings(df, [F.asc("t")], ["wallet"], partitions=5)
    found = matched_lots(held, ["wallet"], lot=["t"], use=["t"], partitions=5)
    assert {(r.wallet, r.lot.t, r.use.t): int(r["items"]) for r in found.collect()} == queue(rows)
    covered = {(r.wallet, r.t): int(r.covered) for r in held.where("sent > 0").collect()}
    expected = dict.fromkeys(covered, 0)
    for (wallet, _, t), n in queue(rows).items():
        expected[wallet, t] += n
    assert covered == expected


def test_a_busy_wallet_is_spread_over_tasks(spark):
    rows = [(7, t, Decimal(t % 2), Decimal(1 - t % 2)) for t in range(1, 2000)]
    held = with_holdings(spark.createDataFrame(rows, SCHEMA), [F.asc("t")], ["wallet"], partitions=8)
    found = matched_lots(held, ["wallet"], ["t"], ["t"], partitions=8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 999


def union_find(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("shape", ["random", "chain", "hub"])
def test_components_equal_union_find(spark, shape):
    random = np.random.default_rng(5)
    if shape == "random":
        pairs = random.integers(0, 300, (220, 2)).tolist()
    elif shape == "chain":
        names = random.permutation(200).tolist()
        pairs = list(zip(names, names[1:]))
    else:
        pairs = [(77, k) for k in range(500) if k != 77]
    pairs = [(a, b) for a, b in pairs if a != b]
    links = spark.createDataFrame([(a.to_bytes(4, "big"), b.to_bytes(4, "big")) for a, b in pairs], "a binary, b binary")
    found = {int.from_bytes(r.id, "big"): int.from_bytes(r.component, "big") for r in connected_components(links).collect()}
    assert found == union_find(pairs)
