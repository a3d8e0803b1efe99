"""Connected components of a link table, by repeated regrouping around the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``, of any type with an order).

    ``component`` is the smallest id reachable.  Each pass hangs every larger
    neighbour of an id below the smallest one, then every smaller neighbour,
    until each id points straight at its root.  Chains shorten geometrically.
    The smallest neighbour comes from an aggregate, never from a collected
    neighbourhood, so a hub with very many links is no single task's work.
    Ids linked only with themselves and links with a NULL end are left out.

    Each pass is written to the shared folder, so a lost executor costs no earlier pass.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def settled(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{step}")

    links, step = settled(_ordered(links.select("a", "b")), 0), 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("low"))
        large = both.join(least, both.a == least.u).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _ordered(large)
        low = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("low"))
        small = large.join(low, large.a == low.u).select(F.col("b").alias("a"), F.col("low").alias("b"))
        step += 1
        after = settled(_ordered(small.union(low.select("u", "low"))), step)
        if _digest(after) == _digest(links):
            break
        links = after
    roots = after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame):
    # Two independent sums over distinct links tell whether a pass changed anything.
    mixed = [F.sum(F.xxhash64("a", "b", F.lit(seed)).cast("decimal(20,0)")) for seed in (1, 2)]
    return links.agg(F.count("*"), *mixed).first()
