"""Distributed ranking equals a plain window, with and without groups and ties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainbook.operators.ranking import rank_rows, running_totals, top_k_per_group


def plain_rank(df, group, order):
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("long"))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), min_size=0, max_size=120)


@settings(max_examples=10, deadline=None)
@given(rows)
def test_rank_rows_matches_row_number(spark, values):
    df = spark.createDataFrame([(g, q, i) for i, (g, q) in enumerate(values)], "g int, q int, w int")
    order = [F.desc("q"), F.asc("w")]
    assert as_set(rank_rows(df, order, ["g"], partitions=3)) == as_set(plain_rank(df, ["g"], order))
    assert as_set(rank_rows(df, order, partitions=5)) == as_set(plain_rank(df, [], order))


def test_rank_rows_survives_one_huge_tie(spark):
    df = spark.range(5000).select(F.lit(1).alias("q"), F.col("id").alias("w"))
    ranked = rank_rows(df, [F.desc("q"), F.asc("w")], partitions=8)
    got = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(got) == (1, 5000, 5000)
    assert ranked.where(F.col("rank") != F.col("w") + 1).count() == 0


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, q) for g in range(3) for q in range(10)], "g int, q int")
    got = top_k_per_group(df, ["g"], [F.desc("q")], 2)
    assert as_set(got) == sorted((g, q, 10 - q) for g in range(3) for q in (9, 8))


def brute_running(values):
    """Running sums per group by plain Python, in (group, t) order."""
    out, totals = [], {}
    for g, t, v, u in sorted(values, key=lambda r: (r[0], r[1])):
        a, b = totals.get(g, (0, 0))
        totals[g] = (a + v, b + u)
        out.append((g, t, v, u, a + v, b + u))
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5), st.integers(-5, 5)), min_size=0, max_size=150))
def test_running_totals_match_a_plain_running_sum(spark, values):
    # Group 0 gets most rows, so it is cut into several slices.
    rows = [(0 if i % 3 else g, i, v, u) for i, (g, v, u) in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, t int, v long, u long")
    got = running_totals(df, ["v", "u"], [F.asc("t")], ["g"], partitions=5)
    assert got.columns == ["g", "t", "v", "u", "running_v", "running_u"]
    assert sorted(tuple(r) for r in got.collect()) == brute_running(rows)


def test_running_totals_split_one_hot_group_over_slices(spark):
    rows = [(7, i, 1) for i in range(400)] + [(8, i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, t int, v long")
    got = running_totals(df, ["v"], [F.asc("t")], ["g"], partitions=4)
    slices = got.select(F.spark_partition_id().alias("p"), "g").where("g = 7").distinct().count()
    assert slices > 1
    assert {(r.g, r.t): r.running_v for r in got.collect()} == {
        **{(7, i): i + 1 for i in range(400)},
        **{(8, i): 2 * (i + 1) for i in range(5)},
    }
