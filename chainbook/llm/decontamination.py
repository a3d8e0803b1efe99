"""Benchmark items that appear inside documents, found by MinHash containment.

An item's size decides the length of its sketch and the number of sketch values that a
document must hold before the item's full shingle set is looked up in it. A short item
is therefore found in a document of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled
from chainbook.llm.words import mix, shingles

# Longest sketch; smaller items are sketched whole.
SKETCH = 32
# Shingles of benchmark items held by a task at once; more items take more passes.
BLOCK_SHINGLES = 1 << 21


class ItemIndex:
    """Sketches and full shingle sets of a block of benchmark items."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], threshold: float, widths: list[int]):
        self.ids, self.sets, self.threshold, self.widths = ids, sets, threshold, widths
        values, owners, self.bars = [], [], np.zeros(len(ids), dtype=np.int64)
        for k, own in enumerate(sets):
            size = min(len(own), SKETCH)
            values.append(own[np.argsort(mix(own), kind="stable")[:size]])
            owners.append(np.full(size, k))
            # Five standard deviations below the expected hits; no slack if the sketch is the whole set.
            slack = 5 * np.sqrt(threshold * (1 - threshold) * size * (1 - size / len(own)))
            self.bars[k] = max(1, np.ceil(threshold * size - slack - 1e-9))
        values, owners = np.concatenate([np.zeros(0, np.uint64), *values]), np.concatenate([np.zeros(0, np.int64), *owners])
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]

    def found_in(self, document: np.ndarray) -> list[tuple[int, float]]:
        """``(item id, containment)`` of the items that the sorted distinct shingles hold."""
        first, last = (np.searchsorted(self.values, document, side) for side in ("left", "right"))
        hit = np.flatnonzero(last > first)
        if not len(hit):
            return []
        owners = np.concatenate([self.owners[first[k] : last[k]] for k in hit])
        items, hits = np.unique(owners, return_counts=True)
        found = []
        for k in items[hits >= self.bars[items]].tolist():
            shared = len(np.intersect1d(self.sets[k], document, assume_unique=True)) / len(self.sets[k])
            if shared >= self.threshold - 1e-9:
                found.append((self.ids[k], shared))
        return found


def item_indexes(items: DataFrame, width: int, threshold: float) -> Iterator[ItemIndex]:
    """The items in blocks of a bounded number of shingles, each fit to be sent to every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, widths = [], []
            for k, (hashes, n) in enumerate(shingles(batch["text"], width)):
                if 0 < n < width:
                    hashes, _ = next(shingles(batch["text"].slice(k, 1), n))
                sets.append(np.unique(hashes).view(np.int64))
                widths.append(min(n, width))
            columns = [batch["item_id"], pa.array(sets, pa.list_(pa.int64())), pa.array(widths, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "hashes", "width"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    sets = settled(rows.mapInArrow(run, "item_id long, hashes array<long>, width int").where("size(hashes) > 0"), "items")
    total = sets.agg(F.sum(F.size("hashes"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_SHINGLES))
    for block in range(blocks):
        own = sets.where(F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)) == block).collect()
        hashes = [np.array(r.hashes, np.int64).view(np.uint64) for r in own]
        yield ItemIndex([r.item_id for r in own], hashes, threshold, sorted({width, *(r.width for r in own)}))


def _sorted_sets(texts: pa.Array, widths: list[int]) -> Iterator[np.ndarray]:
    """For each text, the distinct hashes of its shingles of all ``widths``."""
    return (np.unique(np.concatenate([hashes for hashes, _ in own])) for own in zip(*(shingles(texts, w) for w in widths), strict=True))


def leaked_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every benchmark item that a document holds.

    An item is held when at least ``threshold`` of its distinct ``width``-word
    shingles occur in the document.  An item with fewer words is its own only
    shingle and is held by documents in which these words follow each other.  NULL,
    empty and blank texts hold nothing and are held by nothing.  Repeated rows give
    repeated results.  Other columns are ignored.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                found = [(d, *hit) for d, own in zip(ids, _sorted_sets(batch["text"], index.value.widths), strict=True) for hit in index.value.found_in(own)]
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "containment"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, containment double")

    share = docs.sparkSession.sparkContext.broadcast
    return reduce(DataFrame.union, [search(share(index)) for index in item_indexes(items, width, threshold)])


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns included, that hold no benchmark item (see :func:`leaked_items`)."""

    def keep(docs, index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(position)
                clean = [not index.value.found_in(own) for own in _sorted_sets(texts, index.value.widths)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    position = docs.columns.index("text")
    share = docs.sparkSession.sparkContext.broadcast
    return reduce(keep, [share(index) for index in item_indexes(items, width, threshold)], docs)
