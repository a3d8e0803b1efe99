"""Rankings that stay distributed.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`rank_rows` gives the same numbers from a range-partitioned sort: each
task numbers its own sorted slice, a tiny table of per-slice row counts gives
each slice its offset, and the offset is added back.  Large ties and hot
groups are split across slices like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.session import ensure_checkpoint_dir, has_shared_root


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sliced(df: DataFrame, keys: Sequence[Column], n: int) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys``, each row tagged with its
    ``_slice`` and an increasing ``_pos`` within it.

    The result is read more than once.  Read lazily, each read could plan its
    own range exchange with its own sampled bounds, and the slices would not
    agree.  So it is materialised once: checkpointed to the shared folder when
    the session names one, otherwise persisted.
    """
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    spark = df.sparkSession
    if has_shared_root(spark):
        ensure_checkpoint_dir(spark)
        return tagged.checkpoint()
    return tagged.persist(StorageLevel.MEMORY_AND_DISK)


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    few_groups: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order`` within each group of ``group_cols``.

    ``order`` must be a total order within a group (end it with a unique
    column), which makes the numbering deterministic and safe to recompute.
    With ``few_groups`` the offsets table, whose size is bounded by the
    number of slices plus the number of groups, is broadcast.
    """
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    n = partitions or _shuffle_partitions(df)
    tagged = _sliced(df, keys, n)
    slices = tagged.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    by_slice = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop(
        "_rows"
    )
    if few_groups:
        offsets = F.broadcast(offsets)
    ranked = tagged.join(offsets, ["_slice", *group_cols])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    return ranked.withColumn(rank_col, rank).drop("_slice", "_pos", "_first", "_offset")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark cut every group to ``k`` rows
    inside each map task before the shuffle, so a hot group never reaches a
    single task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("long"))
        .where(F.col(rank_col) <= k)
    )


def running_sum(df: DataFrame, value: str, order: str, out: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Running total of ``value`` in ``order`` (current row included).

    Meant for small, already aggregated series (one row per hour or day).
    """
    w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(order)
    return df.withColumn(out, F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))


class Slices:
    """Rows in group and time order, cut into slices, for running values that stay distributed.

    A window partitioned by the group alone puts a hot group in one task.
    Here the rows are range-partitioned on (group, order) instead, so a large
    group is cut into several slices.  Each slice works out its own part, and only
    the groups cut by a slice boundary need to know what came before.  There are at
    most two per slice, so that table has at most two rows per slice, whatever
    the data size.  ``order`` must be a total order within a group, and group
    columns must not be NULL.

    ``rows`` are read several times, from one materialisation.  Running values can build on
    one another: add a column to ``rows``, then take its running value.
    """

    # How the slices before a row combine with its own slice.
    _FOLDS = {"sum": (F.sum, lambda a, b: a + b), "min": (F.min, F.least), "max": (F.max, F.greatest)}

    def __init__(self, df: DataFrame, order: Sequence[Column], group_cols: Sequence[str], partitions: int | None = None):
        self.order, self.group_cols = list(order), list(group_cols)
        keys = [F.col(g).asc() for g in group_cols] + self.order
        self.rows = _sliced(df, keys, partitions or _shuffle_partitions(df)).drop("_pos")
        group = F.struct(*group_cols)
        edges = self.rows.groupBy("_slice").agg(F.min(group).alias("_lo"), F.max(group).alias("_hi"))
        # A group is cut when it is the last group of one slice and the first of a later one.
        ends = edges.select(F.explode(F.array("_lo", "_hi")).alias("_g")).groupBy("_g").count()
        self.cut = ends.where(F.col("count") > 1).select(F.col("_g.*"))

    def add_running(self, fold: str, values: Sequence[str], prefix: str) -> None:
        """Add ``prefix + value``: the running ``sum``, ``min`` or ``max`` of each value, current row included."""
        aggregate, combine = self._FOLDS[fold]
        own = ["_slice", *self.group_cols]
        parts = self.rows.join(F.broadcast(self.cut), self.group_cols, "left_semi").groupBy(*own)
        parts = parts.agg(*[aggregate(v).alias(f"_part_{v}") for v in values])
        earlier = Window.partitionBy(*self.group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        offsets = parts.select(*own, *[aggregate(f"_part_{v}").over(earlier).alias(f"_offset_{v}") for v in values])
        within = Window.partitionBy(*own).orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        out = self.rows.join(F.broadcast(offsets), own, "left")
        for v in values:
            before = F.col(f"_offset_{v}")
            if fold == "sum":
                before = F.coalesce(before, F.lit(0).cast(self.rows.schema[v].dataType))
            out = out.withColumn(f"{prefix}{v}", combine(before, aggregate(v).over(within)))
        self.rows = out.drop(*[f"_offset_{v}" for v in values])


def running_totals(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[Column],
    group_cols: Sequence[str],
    prefix: str = "running_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + value``: the running sum of each of ``values`` within its
    group of ``group_cols``, in ``order``, current row included (see :class:`Slices`).
    """
    slices = Slices(df, order, group_cols, partitions)
    slices.add_running("sum", values, prefix)
    return slices.rows.drop("_slice")
