"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Space is cut into a coarse grid.  For each cell that a part falls into, the entries
that can be nearest anywhere in the cell are worked out once and remembered; parts
in the cell are then compared with these entries alone, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled
from chainbook.llm.vectors import lists, longest, matrix, whole_vectors
from chainbook.llm.words import mix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Cells remembered per part before a task starts afresh, and cells worked out at once.
REMEMBERED_CELLS = 1 << 16
NEW_CELLS = 1 << 10


class Grid:
    """Nearest entries of one part's codebook, with the candidates of each grid cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Cells of about half the entries' spread keep both the cells and their candidates few.
        self.side = max(1, int(entries.std() / 2))
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.starts, self.sizes, self.candidates = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Remember the entries that no other entry beats everywhere in the cell."""
        found = []
        for first in range(0, len(cells), NEW_CELLS):
            low = (cells[first : first + NEW_CELLS] * self.side)[:, None]
            below, above = low - self.entries, self.entries - (low + self.side - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
            most = (np.maximum(-below, -above).clip(np.maximum(below, above)) ** 2).sum(2)
            found.append(least <= most.min(axis=1, keepdims=True))
        near = np.concatenate(found)
        sizes = near.sum(1)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.starts = np.concatenate([self.starts, len(self.candidates) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.candidates = np.concatenate([self.candidates, np.nonzero(near)[1]])
        self.keys, self.cells = keys[order], np.concatenate([self.cells, cells])[order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and the squared distance."""
        cells = parts // self.side
        keys = np.zeros(len(cells), np.uint64)
        for axis in cells.T:
            keys = mix(keys ^ axis.astype(np.uint64)) + np.uint64(1)
        met, row = np.unique(keys, return_index=True)
        new = ~np.isin(met, self.keys)
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED_CELLS:
                self.forget()
                new[:] = True
            self.learn(met[new], cells[row[new]])
        at = np.searchsorted(self.keys, keys)
        # Two cells with one key are told apart by their coordinates; the second one gets all entries.
        own = (self.cells[at] == cells).all(axis=1)
        sizes = np.where(own, self.sizes[at], len(self.entries))
        firsts = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
        entry = np.where(np.repeat(own, sizes), self.candidates[(np.repeat(self.starts[at], sizes) + within) % len(self.candidates)], within)
        distance = ((parts[np.repeat(np.arange(len(parts)), sizes)] - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, firsts)
        return best % len(self.entries), best // len(self.entries)


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """Each batch with its parts ``[row, part, component]``, nearest entries and squared distances ``[row, part]``."""
    parts, _, width = codebooks.shape
    grids = [Grid(entries) for entries in codebooks]
    for batch in batches:
        if batch.num_rows:
            own = matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            nearest, distances = zip(*(grid.nearest(own[:, k]) for k, grid in enumerate(grids)), strict=True)
            yield batch, own, np.stack(nearest, 1), np.stack(distances, 1)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after every entry moves to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, own, nearest, _ in _assigned(batches, codebooks):
            slot = (nearest + np.arange(parts) * entries).ravel()
            np.add.at(sums, slot, own.reshape(-1, width))
            counts += np.bincount(slot, minlength=len(counts))
        slot = np.repeat(np.arange(parts * entries), width)
        axis = np.tile(np.arange(width), parts * entries)
        used = np.repeat(counts, width) > 0
        columns = [slot, axis, sums.ravel(), np.repeat(counts, width)]
        yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], ["slot", "axis", "total", "n"])

    partial = vectors.select("vector").mapInArrow(run, "slot long, axis long, total long, n long")
    means = partial.groupBy("slot", "axis").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    # One row per codebook component, however many vectors there are.
    after = codebooks.reshape(-1, width).copy()
    for r in means.collect():
        after[r.slot, r.axis] = r.total // r.n
    return after.reshape(codebooks.shape)


def vector_codes(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for every usable row, and the codebooks ``[part, entry, component]``.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``; see :func:`whole_vectors` for the
    rows that are left out.  Vectors are cut into ``parts`` equal pieces, filled up with
    zeros where they are shorter than the longest one.  ``code`` holds one entry index per
    part, and ``error`` the squared distance to the entries.  The codebooks start from
    the vectors with the smallest ids, fewer than ``entries`` if there are fewer vectors,
    and are refined ``rounds`` times over all vectors.  Repeated rows count each time.
    """
    vectors = settled(whole_vectors(rows, scale), "vectors")
    width = -(-longest(vectors) // parts)
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"]
    codebooks = matrix(first, parts * width).reshape(-1, parts, width).transpose(1, 0, 2)
    if not codebooks.size:
        codebooks = np.zeros((parts, 1, width), np.int64)
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distances in _assigned(batches, codebooks):
            columns = [batch["vec_id"], batch["label"], lists(nearest.astype(np.int32)), pa.array(distances.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(encode, "vec_id long, label long, code array<int>, error long"), codebooks
