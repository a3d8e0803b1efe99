"""Near-duplicate documents by SetSketch registers, joint likelihood and exact verification.

Each text's word shingles are summarised by registers that hold exponentially
spaced, truncated minima.  Register values are banded to find candidates, a
likelihood over both sketches drops the improbable ones, and the full shingle
sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled, text_key
from chainbook.llm.words import mix, shingles
from chainbook.operators.components import connected_components

REGISTERS = 256
BANDS, BAND_ROWS = 36, 7
# Neighbouring register values differ by this factor in the minimum they stand for.
SPACING = 1.2
# Rate of the exponential draws; it keeps the registers of tiny sets above zero.
RATE = 20.0
# Members compared with one copy of their bucket's leader; rows and shingles per block of a bucket.
BLOCK = 512
BLOCK_SHINGLES = 1 << 19
# Pairs of sketches compared at once.
PAIRS = 1 << 14
# Candidates stay while a similarity at the threshold is at most this much less likely (in log units).
SLACK = 12.0

_SKETCH = (
    "doc_id long, text_key long, n_shingles long, set_a long, set_b long, registers binary, buckets array<long>"
)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of distinct 64-bit hashes, one byte each.

    Every element scatters a Poisson process of points over the registers, and a
    register keeps the earliest.  Points after ``horizon`` are generated only if
    a register is still empty, so large sets cost little more than one draw each.
    """
    horizon = (np.log(REGISTERS) + 4) / len(hashes)
    while True:
        first = np.full(REGISTERS, np.inf)
        active, reached, drawn = hashes, np.zeros(len(hashes)), 0
        step = max(1, int(np.ceil(REGISTERS * horizon)))
        while len(active):
            at = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bits = mix(active[:, None] + at)
            gaps = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / REGISTERS
            arrival = reached[:, None] + np.cumsum(gaps, axis=1)
            early = arrival <= horizon
            np.minimum.at(first, (bits[early] % np.uint64(REGISTERS)).astype(np.int64), arrival[early])
            active, reached, drawn = active[early[:, -1]], arrival[early[:, -1], -1], drawn + step
        if np.isfinite(first).all():
            return np.clip(np.floor(1 - np.log(first / RATE) / np.log(SPACING)), 0, 255).astype(np.uint8)
        horizon *= 2


def bucket_ids(registers: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of register values."""
    bands = registers[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    ids = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        ids = mix(ids * np.uint64(257) + bands[:, k])
    return ids.view(np.int64)


def likely_similar(left: np.ndarray, right: np.ndarray, n_left, n_right, threshold: float) -> np.ndarray:
    """Whether sketches (rows of registers) may have a Jaccard similarity of ``threshold`` or more.

    The counts of larger, smaller and equal registers have a multinomial
    likelihood given the similarity and both known set sizes.
    """
    close = np.minimum(n_left, n_right) >= threshold * np.maximum(n_left, n_right) - 1e-9
    if not close.all():
        close[close] = likely_similar(left[close], right[close], n_left[close], n_right[close], threshold)
        return close
    total = (n_left + n_right).astype(float)
    u, v = n_left / total, n_right / total
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    top = np.minimum(u / v, v / u)

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)

    def likelihood(similarity):
        # A register is larger on the side that holds the earlier of the two minima.
        p_more, p_less = chance(u - v * similarity), chance(v - u * similarity)
        p_same = 1 - p_more - p_less
        parts = ((more, p_more), (less, p_less), (left.shape[1] - more - less, p_same))
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in parts)

    grid = np.linspace(0, 1, 41)
    best = np.max([likelihood(top * x) for x in grid], axis=0)
    near = np.max([likelihood(np.minimum(top, threshold + (1 - threshold) * x)) for x in grid[::4]], axis=0)
    return near >= best - SLACK


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, 128-bit set digest, registers and buckets of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, registers, buckets = [], [], [], []
            for hashes, _ in shingles(batch["text"], width):
                own = np.unique(hashes)
                sizes.append(len(own))
                digests.append([int(mix(own + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)])
                values = sketch(own) if len(own) else None
                registers.append(None if values is None else values.tobytes())
                buckets.append(None if values is None else bucket_ids(values))
            digests = np.array(digests, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    pa.array(registers, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "registers", "buckets"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, _SKETCH)


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their distinct
    ``width``-word shingles is at least ``threshold``.  ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` marks that document.

    NULL, empty and blank texts have no shingles and no links.  Texts with fewer
    than ``width`` words have one shingle, their whole sequence.  Rows that repeat
    a ``doc_id`` belong to the same document.  Rows without a ``doc_id`` link with
    nothing: their ``component_id`` is NULL and they are kept.  Other columns are ignored.
    """
    found = settled(sketches(docs, width), "sketches")
    members = found.where("n_shingles > 0 and doc_id is not null")
    # Equal sets share one representative, so copies never multiply candidates.
    classes = members.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_key")).alias("node"))
    nodes = settled(
        members.withColumn("node", F.struct("doc_id", "text_key"))
        .join(classes, ["set_a", "set_b", "node"], "left_semi")
        .select("node", "n_shingles", "registers", "buckets")
        .dropDuplicates(["node"]),
        "nodes",
    )
    shared = settled(_shared_buckets(nodes), "shared-buckets")
    same = members.join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("node.doc_id").alias("b"))
    same = same.where("a <> b").distinct()
    links = settled(_verified(docs, _probable(_starred(shared), nodes, threshold), width, threshold).union(same), "verified")
    components = settled(connected_components(links), "components")
    across = settled(_across(docs, nodes, shared, components, width, threshold), "across")
    if not across.isEmpty():
        components = settled(connected_components(links.union(across)), "components")
    named = found.select("doc_id", "n_shingles").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return named.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns included, but for near copies of a document that stays (see :func:`near_duplicates`)."""
    dropped = near_duplicates(docs, width, threshold).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    # Written first, so that its true size decides how it is joined.
    dropped = settled(dropped, "dropped")
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["dropped"], "left_anti")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(bucket, band, node, n_shingles, leader)`` for buckets of two or more; ``leader`` is the smallest member."""
    entries = nodes.select("node", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    leaders = entries.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return entries.join(leaders.drop("n"), "bucket")


def _starred(shared: DataFrame) -> DataFrame:
    """Each document paired with one other: of its buckets' leaders, the one it shares most buckets with."""
    pairs = shared.where("node <> leader").groupBy("node", "leader").agg(F.count("*").alias("n"))
    best = pairs.groupBy("node").agg(F.max(F.struct("n", "leader")).alias("best"))
    return best.select("best.leader", F.col("node").alias("member"))


def _blocks(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components, dealt to pairs of blocks ``(bucket, i, j)``.

    Members of a bucket's largest component need no comparison among themselves.  They have
    blocks of their own, which meet only the blocks of all others.  So where few members are left
    apart, each member is sent once or a few times, however large the bucket is.
    """
    entries = (
        shared.select("node", "n_shingles", F.col("node.doc_id").alias("id"), "band", "bucket")
        .join(components, "id", "left")
        .select("band", "bucket", "node", "n_shingles", F.coalesce("component", "id").alias("component"))
    )

    def blocks(members: Column) -> Column:
        shingles_ = F.sum(F.when(members, F.col("n_shingles")))
        return F.greatest(F.ceil(F.count_if(members) / BLOCK), F.ceil(shingles_ / BLOCK_SHINGLES)).cast("int")

    shares = entries.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = shares.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    largest = largest.where("components > 1").select("bucket", F.col("main.component").alias("main"))
    split = entries.join(largest, "bucket").withColumn("apart", F.col("component") != F.col("main"))
    sizes = split.groupBy("bucket").agg(blocks(~F.col("apart")).alias("first"), blocks(F.col("apart")).alias("others"))
    sizes = sizes.select("bucket", "first", (F.col("first") + F.col("others")).alias("blocks"))
    near, far = F.pmod(F.xxhash64("node"), "first"), F.pmod(F.xxhash64("node"), F.col("blocks") - F.col("first"))
    placed = split.join(sizes, "bucket").withColumn("own", F.when(F.col("apart"), F.col("first") + far).otherwise(near).cast("int"))
    start = F.when(F.col("apart"), 0).otherwise(F.col("first"))
    return placed.withColumn("other", F.explode(F.sequence(start, F.col("blocks") - 1))).select(
        "bucket",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        "own",
        "band",
        "component",
        "node",
    )


def _likely_pairs(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks that are of different components and probably similar, the most similar pairs first.

    A pair that already shares an earlier band is left to that band's bucket.
    """
    own, component, sizes = (table[c].to_numpy() for c in ("own", "component", "n_shingles"))
    band = table["band"][0].as_py()
    registers = np.stack([np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in table["registers"]])
    first = own == own.min()
    within = first.all()
    rows, columns = np.flatnonzero(first), np.arange(len(own)) if within else np.flatnonzero(~first)
    step, found = max(1, PAIRS // len(columns)), []
    for at in range(0, len(rows), step):
        some = rows[at : at + step, None]
        apart = (component[some] != component[columns]) & ((columns > some) | (not within))
        i, j = np.nonzero(apart)
        i, j = some[i, 0], columns[j]
        equal = registers[i] == registers[j]
        shared = equal[:, : band * BAND_ROWS].reshape(len(i), band, BAND_ROWS).all(axis=2).any(axis=1)
        i, j, equal = i[~shared], j[~shared], equal[~shared].sum(axis=1)
        likely = likely_similar(registers[i], registers[j], sizes[i], sizes[j], threshold)
        found.append((i[likely], j[likely], equal[likely]))
    i, j, equal = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(-equal, kind="stable")
    return i[order], j[order]


def _across(
    docs: DataFrame, nodes: DataFrame, shared: DataFrame, components: DataFrame, width: int, threshold: float
) -> DataFrame:
    """The links ``(a, b)`` that join documents which earlier links left in different components.

    Blocks of a bucket are first compared on registers.  Texts then follow only for members
    with a probable partner, once for each pair of blocks.  A task confirms pairs on full
    shingle sets until its members' components are joined, and returns just the links that did it.
    """
    dealt = _blocks(shared, components).join(nodes.select("node", "n_shingles", "registers"), "node")
    schema = dealt.schema

    def involved(table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.unique(np.concatenate(_likely_pairs(table, threshold)))))

    def confirm(table: pa.Table) -> pa.Table:
        root, left, right = {}, [], []

        def find(x: int) -> int:
            while x in root:
                x = root[x]
            return x

        component, ids = table["component"].to_pylist(), [x["doc_id"] for x in table["node"].to_pylist()]
        sets = [np.unique(hashes) for hashes, _ in shingles(table["text"], width)]
        for i, j in zip(*(x.tolist() for x in _likely_pairs(table, threshold)), strict=True):
            a, b = find(component[i]), find(component[j])
            if a != b and similar(sets[i], sets[j], threshold):
                root[a] = b
                left.append(ids[i])
                right.append(ids[j])
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    pair = ["bucket", "i", "j"]
    wanted = dealt.groupBy(*pair).applyInArrow(involved, schema)
    texts = docs.select(F.struct(F.col("doc_id").cast("long"), text_key().alias("text_key")).alias("node"), "text")
    # Written first, so that few members are sent to the texts and not the texts to them.
    return settled(wanted, "wanted").join(texts, "node").groupBy(*pair).applyInArrow(confirm, "a long, b long")


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sets of distinct hashes have a Jaccard similarity of ``threshold`` or more."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both >= threshold * (len(left) + len(right) - both) - 1e-9


def _probable(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose sketches may be similar enough."""
    sides = [
        nodes.select(F.col("node").alias(side), F.struct("n_shingles", "registers").alias(f"{side}_sketch"))
        for side in ("leader", "member")
    ]

    def probable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = [batch[f"{side}_sketch"].flatten() for side in ("leader", "member")]
                rows = [np.stack([np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in p[1]]) for p in parts]
                mask = likely_similar(*rows, parts[0][0].to_numpy(), parts[1][0].to_numpy(), threshold)
                yield batch.select(["leader", "member"]).filter(pa.array(mask))

    sketched = pairs.join(sides[0], "leader").join(sides[1], "member").select("leader", "member", "leader_sketch", "member_sketch")
    return settled(sketched.mapInArrow(probable, pairs.select("leader", "member").schema), "likely")


def _verified(docs: DataFrame, likely: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose full shingle sets are similar enough."""
    texts = docs.select(F.struct(F.col("doc_id").cast("long"), text_key().alias("text_key")).alias("node"), "text")
    # A leader's text is sent once for each block of its members, not once for each member.
    blocks = likely.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    heads = blocks.select(F.col("leader").alias("node"), "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    tails = likely.join(blocks, "leader").select(
        F.col("member").alias("node"), "leader", F.pmod(F.xxhash64("member"), "blocks").cast("int").alias("block")
    )
    rows = heads.withColumn("is_member", F.lit(False)).union(tails.withColumn("is_member", F.lit(True)))
    rows = rows.join(texts, "node").select("leader", "block", "is_member", F.col("node.doc_id").alias("doc_id"), "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, reference = None, None
        for batch in batches:
            left, right = [], []
            keys, members, ids = (batch[c].to_pylist() for c in ("leader", "is_member", "doc_id"))
            for key, member, doc_id, (hashes, _) in zip(keys, members, ids, shingles(batch["text"], width), strict=True):
                own = np.unique(hashes)
                if not member:
                    leader, reference = key, own
                elif key == leader and similar(reference, own, threshold):
                    left.append(key["doc_id"])
                    right.append(doc_id)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return (
        rows.repartition("leader", "block")
        .sortWithinPartitions("leader", "block", "is_member")
        .mapInArrow(confirm, "a long, b long")
    )
