"""Hard negatives: rows of another label that score almost as high as an anchor's true partners.

Every vector is stored with a few one-bit codes of its randomly rotated form.  The
first holds the signs of the components, each further one the signs of what the
codes before it leave over.  With each code's alignment (its inner product with what
it describes) and the length of the final rest, counting bits gives an inner product
with an anchor up to a bound that always holds, by the Cauchy-Schwarz inequality.
Only rows whose interval reaches the scores wanted are scored, in integers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.tables import scratch_path, settled
from chainbook.llm.vectors import lists, longest, matrix, whole_vectors

# One-bit codes per vector, and bits per component of a rotated anchor.
CODES = 4
ANCHOR_BITS = 6
# Anchors sent to all tasks at once, and pairs compared at once in a task.
ANCHOR_BLOCK = 4096
PAIRS = 1 << 18

NOTHING, ANYTHING = np.iinfo(np.int64).max, np.iinfo(np.int64).min


class Anchors(NamedTuple):
    """A block of anchors; ``planes`` holds the bits of their rotated and rounded components."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    base: np.ndarray
    step: np.ndarray
    total: np.ndarray
    length: np.ndarray
    rounding: np.ndarray


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation for vectors of ``width`` components, filled up to whole 64-bit words."""
    size = -(-width // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0][:width]


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """The last axis of a boolean array as 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def coded(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with ``codes``, their ``alignments`` and the length of the ``rest`` that they leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            rest, codes, alignments = matrix(batch["vector"], width) @ turn, [], []
            for _ in range(CODES):
                signs = rest > 0
                codes.append(packed_bits(signs))
                alignments.append(np.abs(rest).mean(1))
                rest = rest - alignments[-1][:, None] * np.where(signs, 1, -1)
            added = [lists(np.concatenate(codes, 1).view(np.int64)), lists(np.stack(alignments, 1)), pa.array(np.linalg.norm(rest, axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "codes", "alignments", "rest"])

    schema = "vec_id long, label long, vector array<int>, codes array<long>, alignments array<double>, rest double"
    return vectors.mapInArrow(run, schema)


def anchor_block(rows: pa.Table, width: int) -> Anchors:
    """The anchors in ``rows``, ready to be compared with coded vectors."""
    vectors = matrix(rows["vector"], width)
    turned = vectors @ rotation(width)
    base = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - base) / (2**ANCHOR_BITS - 1), 1e-9)
    levels = np.rint((turned - base[:, None]) / step[:, None]).astype(np.int64)
    planes = np.stack([packed_bits(levels >> bit & 1 > 0) for bit in range(ANCHOR_BITS)], 1)
    off = np.linalg.norm(turned - base[:, None] - levels * step[:, None], axis=1)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    return Anchors(ids, labels, vectors, planes, base, step, levels.sum(1), np.linalg.norm(turned, axis=1), off)


def intervals(codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray, anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Bounds ``[row, anchor]`` of every inner product, from counted bits."""
    words = anchors.planes.shape[2]
    estimate = np.zeros((len(codes), len(anchors.ids)))
    for code, alignment in zip(np.split(codes, CODES, axis=1), alignments.T, strict=True):
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        common = np.zeros(estimate.shape, np.int32)
        for bit in range(ANCHOR_BITS):
            for word in range(words):
                common += np.bitwise_count(code[:, word, None] & anchors.planes[:, bit, word]).astype(np.int32) << bit
        # A code stands for +1 and -1, so it counts its ones twice and takes off the whole.
        signed = anchors.base * (2 * ones - 64 * words)[:, None] + anchors.step * (2 * common - anchors.total)
        estimate += alignment[:, None] * signed
    # The anchor's rounding meets at most what the codes describe; the rest meets the whole anchor.
    described = alignments.sum(1) * np.sqrt(64 * words)
    slack = np.outer(rest, anchors.length) + np.outer(described, anchors.rounding)
    slack += 1 + 1e-9 * np.outer(described + rest, anchors.length)
    return estimate - slack, estimate + slack


def scores(vectors: np.ndarray, anchors: Anchors, row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of pairs."""
    out, size = np.zeros(len(row), np.int64), max(1, (1 << 20) // vectors.shape[1])
    for k in range(0, len(row), size):
        pair = slice(k, k + size)
        out[pair] = np.einsum("ij,ij->i", vectors[row[pair]], anchors.vectors[anchor[pair]])
    return out


class Best:
    """The first ``k`` rows of each group, by falling score and then by id."""

    def __init__(self, groups: int, k: int):
        self.k, self.groups = k, groups
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        ranked = group[order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < self.k]
        self.group, self.score, self.id = group[order], score[order], ids[order]

    def least(self) -> np.ndarray:
        """The score that a further row of each group must reach."""
        low = np.full(self.groups, NOTHING)
        np.minimum.at(low, self.group, self.score)
        return np.where(np.bincount(self.group, minlength=self.groups) == self.k, low, ANYTHING)


def _chunks(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple]:
    """Rows in small groups, each with its bounds against all anchors."""
    width, size = anchors.vectors.shape[1], max(1, PAIRS // max(1, len(anchors.ids)))
    for batch in batches:
        for first in range(0, batch.num_rows, size):
            part = batch.slice(first, size)
            codes = matrix(part["codes"], CODES * anchors.planes.shape[2]).view(np.uint64)
            low, high = intervals(codes, matrix(part["alignments"], CODES, float), part["rest"].to_numpy(), anchors)
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width), low, high


def _found(best: Best) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (best.group, best.id, best.score)], ["spot", "id", "score"])


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each spot over all tasks, numbered in ``rank``."""
    order = Window.partitionBy("spot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def partners(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """``(spot, id, score, rank)``: the ``k`` best other rows of each anchor's label; ``spot`` numbers the anchors."""
    share = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = share.value
        best = Best(len(anchors.ids), k)
        for ids, labels, vectors, _, high in _chunks(batches, anchors):
            wanted = (labels[:, None] == anchors.labels) & (ids[:, None] != anchors.ids) & (high >= best.least())
            row, anchor = np.nonzero(wanted)
            best.add(anchor, scores(vectors, anchors, row, anchor), ids[row])
        yield _found(best)

    return _first(rows.mapInArrow(run, "spot long, id long, score long"), k)


def rivals(rows: DataFrame, anchors: Anchors, positives: np.ndarray, k: int, least: int, most: int) -> DataFrame:
    """``(spot, id, score, rank)``: the first ``k`` rows of another label within reach of each positive's score.

    ``positives[anchor, n]`` holds scores, ``NOTHING`` where there are fewer; ``spot`` numbers them.
    """
    share = rows.sparkSession.sparkContext.broadcast((anchors, positives))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = share.value
        some = positives != NOTHING
        known = np.where(some, positives, 0)
        top = np.where(some, np.floor(known * (most / 100)) + 1, -np.inf)
        bottom = np.where(some, np.ceil(known * (least / 100)) - 1, np.inf)
        best = Best(positives.size, k)
        for ids, labels, vectors, low, high in _chunks(batches, anchors):
            other = (labels[:, None] != anchors.labels) & (ids[:, None] != anchors.ids)
            reach = np.maximum(bottom, best.least().reshape(positives.shape))
            near = np.zeros(other.shape, bool)
            for n in range(positives.shape[1]):
                near |= (high >= reach[:, n]) & (low <= top[:, n])
            row, anchor = np.nonzero(other & near)
            score = scores(vectors, anchors, row, anchor)
            fits = some[anchor] & (least * known[anchor] <= 100 * score[:, None]) & (100 * score[:, None] <= most * known[anchor])
            pair, n = np.nonzero(fits)
            best.add(anchor[pair] * positives.shape[1] + n, score[pair], ids[row[pair]])
        yield _found(best)

    return _first(rows.mapInArrow(run, "spot long, id long, score long"), k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of the integer vectors of :func:`whole_vectors`.  An anchor's
    positives are the ``positives`` best other rows of its label.  The hard negatives of each
    are the first ``negatives`` rows of another label that score between ``least`` and ``most``
    percent of it.  Higher scores come first, and of equal ones the smaller id.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``.  Rows without a label or a usable
    vector take no part.  Shorter vectors count as ending in zeros.  Repeated rows are rows of
    their own, but none is a partner of an anchor with its id.  If several rows with one id
    are anchors, the one with the smallest label and vector stands for them.

    Anchors go to the tasks in blocks of bounded size, and all rows stay where they are.
    """
    spark = rows.sparkSession
    vectors = settled(whole_vectors(rows, scale).where("label IS NOT NULL"), "vectors")
    width = longest(vectors)
    stored = settled(coded(vectors, width), "coded-vectors")
    chosen = vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    blocks = max(1, -(-vectors.where(is_anchor).count() // ANCHOR_BLOCK))
    # Dealt out in turn, so that no block holds more than its share.
    chosen = settled(chosen.repartition(blocks).withColumn("block", F.spark_partition_id()), "anchors")
    path = f"{scratch_path(spark, 'hard-negatives')}/{uuid.uuid4().hex}"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        anchors = anchor_block(chosen.where(F.col("block") == block).toArrow(), width)
        if not len(anchors.ids):
            continue
        # A few rows per anchor of the block.
        found = partners(stored, anchors, positives).toArrow()
        at = found["spot"].to_numpy(), found["rank"].to_numpy() - 1
        own, score = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), NOTHING)
        own[at], score[at] = found["id"].to_numpy(), found["score"].to_numpy()
        spots = np.arange(own.size), np.repeat(anchors.ids, positives), own.ravel(), score.ravel()
        pairs = spark.createDataFrame(
            pa.table(dict(zip(("spot", "anchor_id", "positive_id", "positive_score"), map(pa.array, spots), strict=True)))
        )
        near = rivals(stored, anchors, score, negatives, least, most)
        near.join(pairs, "spot").select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
