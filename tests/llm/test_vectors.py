"""Vector codes, hard negatives and shards against brute force, on small rows that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainbook.llm.hard_negatives import anchor_block, coded, hard_negatives, intervals
from chainbook.llm.sharding import sharded
from chainbook.llm.vector_codes import Grid, vector_codes
from chainbook.llm.vectors import LARGEST, matrix, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, `row.n` int"


def vectors(n: int, width: int, seed: int = 3) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(n, width)).astype(np.float32)


def table(spark, values, labels):
    rows = [(k, None if v is None else [float(x) if x is not None else None for x in v], label, "clash", 0) for k, (v, label) in enumerate(zip(values, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """300 vectors with ties, and one row of every kind that cannot be used."""
    some = vectors(300, 20)
    some[50:60] = some[7]
    values, labels = [*some], [k * k % 4 for k in range(300)]
    unusable = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [float(LARGEST)] * 20]
    return table(spark, [*values, *unusable, some[0]], [*labels, *[1] * len(unusable), None])


def whole(odd) -> list:
    return whole_vectors(odd).orderBy("vec_id").collect()


def test_unusable_vectors_are_left_out_and_components_round_down(odd):
    rows = whole(odd)
    assert [r.vec_id for r in rows] == [*range(300), 305]
    assert rows[3].vector == np.floor(vectors(300, 20)[3].astype(float) * 256).astype(int).tolist()


def test_grid_finds_the_first_of_the_nearest_entries():
    parts = np.random.default_rng(1).integers(-40, 40, (3000, 3))
    entries = parts[:50].copy()
    entries[20:25] = entries[3]
    nearest, distance = Grid(entries).nearest(parts)
    all_distances = ((parts[:, None] - entries) ** 2).sum(2)
    assert (nearest == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


@pytest.mark.parametrize("parts", [4, 3])
def test_codes_equal_plain_clustering(odd, parts):
    rows = whole(odd)
    width = -(-20 // parts)
    own = np.zeros((len(rows), parts * width), int)
    own[:, :20] = [r.vector for r in rows]
    own = own.reshape(-1, parts, width)
    books = own[:16].transpose(1, 0, 2).copy()
    for _ in range(3):
        distances = ((own[:, :, None] - books[None]) ** 2).sum(3)
        nearest, before = distances.argmin(2), books.copy()
        for p in range(parts):
            for e in set(nearest[:, p].tolist()):
                books[p, e] = own[nearest[:, p] == e, p].sum(0) // (nearest[:, p] == e).sum()
    codes, found = vector_codes(odd, parts=parts, entries=16, rounds=2)
    assert (found == before).all()
    codes = codes.orderBy("vec_id").collect()
    assert [r.code for r in codes] == nearest.tolist()
    assert [r.error for r in codes] == distances.min(2).sum(1).tolist()


def test_bit_codes_bound_every_inner_product(odd):
    rows = coded(whole_vectors(odd), 20).toArrow()
    anchors = anchor_block(rows.slice(0, 40), 20)
    low, high = intervals(matrix(rows["codes"], 4).view(np.uint64), matrix(rows["alignments"], 4, float), rows["rest"].to_numpy(), anchors)
    exact = matrix(rows["vector"], 20) @ anchors.vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    # The bounds tell something: they are closer than two random vectors' products spread.
    assert np.median(high - low) < 2 * exact.std()


@pytest.mark.parametrize("width", [20, 70])
def test_hard_negatives_equal_brute_force(spark, odd, width):
    df = odd if width == 20 else table(spark, vectors(200, width), [k % 3 for k in range(200)])
    rows = [r for r in whole(df) if r.label is not None]
    expected = []
    for a in (r for r in rows if r.vec_id % 10 == 0):
        scored = sorted((-int(np.dot(a.vector, r.vector)), r.vec_id, r.label) for r in rows if r.vec_id != a.vec_id)
        for positive, positive_id, _ in [s for s in scored if s[2] == a.label][:5]:
            fits = [s for s in scored if s[2] != a.label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:3]
            expected += [(a.vec_id, positive_id, n + 1, s[1], -positive, -s[0]) for n, s in enumerate(fits)]
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, negatives=3)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_empty_tables_and_repeated_anchors(spark, odd):
    empty = odd.limit(0)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    codes, _ = vector_codes(empty)
    assert codes.count() == 0
    assert sharded(odd.limit(0), 3, size=F.lit(8)).count() == 0
    twice = odd.where("vec_id < 40")
    twice = twice.union(twice)
    found = hard_negatives(twice, F.col("vec_id") == 0).collect()
    assert all(0 not in (r.positive_id, r.negative_id) for r in found)


def test_shards_hold_every_row_once_in_random_order(spark):
    texts = [None, "", "É" * 5000, *["same text"] * 600, *map(str, range(400))]
    rows = spark.createDataFrame([(min(k, 900), text, k, 1) for k, text in enumerate(texts)], "doc_id long, text string, slot int, shard int")
    found = sharded(rows, 7, bucket_bytes=4096).select("shard", "slot", "record.*").toPandas()
    found.columns = ["shard", "slot", "doc_id", "text", "own_slot", "own_shard"]
    # The input's columns keep their names inside ``record``.
    assert sorted(found.own_slot) == list(range(len(texts)))
    sizes = found.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    placed = found.sort_values(["shard", "slot"]).own_slot.to_numpy()
    assert abs(np.corrcoef(placed, np.arange(len(placed)))[0, 1]) < 0.2
    again = sharded(rows, 7, bucket_bytes=4096).select("shard", "slot", F.col("record.slot").alias("own")).toPandas()
    assert again.sort_values(["shard", "slot"]).own.tolist() == placed.tolist()
