"""Passages that occur more than once in a corpus, found with run-length indexes.

Every window of the given length is routed by the least hash of the short pieces inside
it, so equal windows meet wherever they stand.  Neighbouring windows with one route form a
context.  Routes taken once hold nothing repeated, and contexts with equal digests are
repeated whole.  The remaining contexts are gathered in blocks, and each block gets a
run-compressed Burrows-Wheeler transform.  Match lengths are computed at the sampled run ends
only; all others follow from these, and long ones are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled, text_key
from chainbook.llm.words import RunHashes, mix, slices

PASSAGE_BYTES = 200
# Text in an index; a route with more than this in different contexts is split by window digests instead.
BLOCK_BYTES = 1 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def contexts_of(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The contexts of a slice of texts.

    ``row``, and ``first`` and ``last`` for the windows' starts in it, say where a context
    is.  ``looped`` marks those whose routing piece occurs twice, as equal windows inside
    one context need.
    """
    piece = max(1, length // 5)
    width = length - piece + 1
    if len(data) < length:
        nothing = np.zeros(0, np.int64)
        return dict.fromkeys(("row", "first", "last"), nothing) | {"route": nothing, "context": nothing, "looped": nothing > 0}
    hashes = RunHashes(data)
    starts = np.arange(len(data) - piece + 1)
    pieces = hashes.of(starts, starts + piece)
    routes = _least(pieces, width)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(routes)]
    inside = np.flatnonzero(np.arange(length, len(routes) + length) <= bounds[row + 1])
    new = np.flatnonzero(np.r_[True, (np.diff(inside) != 1) | (routes[inside[1:]] != routes[inside[:-1]])]) if len(inside) else inside
    first, last = inside[new], inside[np.r_[new[1:], len(inside)] - 1] if len(inside) else inside
    sizes = last - first + width
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(first - (ends - sizes), sizes)
    same = pieces[at] == np.repeat(routes[first], sizes)
    times = np.add.reduceat(same, ends - sizes, dtype=np.int64) if len(first) else first
    begin = bounds[row[first]]
    return {
        "row": row[first],
        "first": first - begin,
        "last": last - begin,
        "route": routes[first].view(np.int64),
        "context": hashes.of(first, last + length).view(np.int64),
        "looped": times > 1,
    }


def _packed(ranks: np.ndarray, top: int, step: int) -> tuple[np.ndarray, int]:
    """As many ranks at distance ``step`` as fit in 63 bits, as one number, and how many these are."""
    bits = int(top + 1).bit_length()
    parts = 63 // bits
    keys = np.zeros(len(ranks), np.int64)
    for k in range(parts):
        keys <<= bits
        keys[: max(0, len(ranks) - k * step)] |= ranks[k * step :] + 1
    return keys, parts


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order."""
    ranks, top, step = symbols, int(symbols.max(initial=0)), 1
    while True:
        keys, parts = _packed(ranks, top, step)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
        if new[-1] == len(symbols) - 1:
            return order
        ranks = np.empty(len(symbols), np.int64)
        ranks[order] = new
        top, step = int(new[-1]), step * parts


def repeated_windows(texts: list[np.ndarray], length: int) -> np.ndarray:
    """Marks the positions of the joined ``texts`` (a terminator after each) where a string of ``length`` bytes starts that starts elsewhere too."""
    # Terminators are all different and below every byte, so that no match runs past one.
    symbols = np.concatenate([x for k, text in enumerate(texts) for x in (text.astype(np.int64) + len(texts), [k])])
    order = suffix_order(symbols)
    before = symbols[order - 1]
    heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    left, right = order[heads[1:]], order[heads[1:] - 1]
    sampled, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        reach = sampled[active]
        active = active[symbols[left[active] + reach] == symbols[right[active] + reach]]
        sampled[active] += 1
    # Inside a run each match is one shorter than the one that starts a byte earlier in the text.
    positions = np.arange(len(symbols))
    source = np.full(len(symbols), -1)
    source[order[heads]] = order[heads]
    source = np.maximum.accumulate(source)
    known = np.zeros(len(symbols), np.int64)
    known[left] = sampled
    # The text's first position follows a terminator, so its run end is always sampled.
    long = known[source] - (positions - source) >= length
    marked = long.copy()
    marked[order[:-1]] |= long[order[1:]]
    return marked


def _spans(marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the bytes under each run of marked windows."""
    edges = np.diff(np.r_[False, marked, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + length - 1


def _contexts(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                found = contexts_of(data, bounds, length)
                rows = pa.array(found.pop("row") + first)
                columns = [batch["doc_id"].take(rows), batch["text_key"].take(rows)]
                found["first"], found["last"] = found["first"].astype(np.int64), found["last"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found.values())], ["doc_id", "text_key", *found])

    return docs.mapInArrow(run, "doc_id long, text_key long, first long, last long, route long, context long, looped boolean")


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``(doc_id, text_key, first, end)``: bytes under strings of ``length`` bytes that start more than once.

    The spans of a document may overlap and cover all such bytes together.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    found = settled(_contexts(texts, length), "contexts")
    routes = found.groupBy("route").agg(F.count("*").alias("n"), F.max("looped").alias("looped")).where("n > 1 or looped")
    found = settled(found.join(routes.select("route"), "route", "left_semi"), "routed")

    place = F.struct("doc_id", "text_key", "first", "last")
    classes = found.groupBy("route", "context").agg(F.count("*").alias("n"), F.min(place).alias("place"), F.max("looped").alias("looped"))
    classes = settled(classes, "classes")
    mixed = classes.groupBy("route").agg(F.count("*").alias("n"), F.max("looped").alias("looped")).where("n > 1 or looped")
    unclear = classes.where("n = 1").select("route").distinct().join(mixed.select("route"), "route", "left_semi")
    wanted = classes.join(unclear, "route", "left_semi").select("route", "context", (F.col("n") > 1).alias("repeated"), "place.*")
    marked = _marked(settled(_bodies(texts, wanted, length), "bodies"), length)

    whole = classes.where("n > 1").select("route", "context", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("stop"))
    spans = found.join(whole.union(marked), ["route", "context"])
    end = F.coalesce(F.col("first") + F.col("stop"), F.col("last") + length)
    return spans.select("doc_id", "text_key", (F.col("first") + F.col("start")).alias("first"), end.alias("end"))


def _bodies(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` contexts with their bytes."""
    own = wanted.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_list(F.struct("route", "context", "repeated", "first", (F.col("last") + length).alias("end"))).alias("parts")
    )
    rows = texts.join(own, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    data = F.col("text").cast("binary")
    part = F.explode("parts").alias("part")
    body = F.substring(F.col("data"), F.col("part.first").cast("int") + 1, (F.col("part.end") - F.col("part.first")).cast("int"))
    return rows.select(data.alias("data"), part).select("part.route", "part.context", "part.repeated", body.alias("body"))


def _marked(bodies: DataFrame, length: int) -> DataFrame:
    """``(route, context, start, stop)``: the repeated bytes of contexts that are not repeated whole."""
    sizes = bodies.groupBy("route").agg(F.sum(F.octet_length("body")).alias("bytes"))
    large = settled(sizes.where(F.col("bytes") > BLOCK_BYTES).select("route"), "large")
    total = bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-2 * total // BLOCK_BYTES))

    def index(rows: pa.Table) -> pa.Table:
        # A repeated row brings its contexts twice.
        _, once = np.unique(np.stack([rows["route"].to_numpy(), rows["context"].to_numpy()]), axis=1, return_index=True)
        rows = rows.take(pa.array(once))
        texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in rows["body"]]
        flags, at, found = repeated_windows(texts, length), 0, []
        for k, (text, repeated) in enumerate(zip(texts, rows["repeated"].to_pylist(), strict=True)):
            if not repeated:
                found += [(k, a, b) for a, b in zip(*_spans(flags[at : at + len(text)], length), strict=True)]
            at += len(text) + 1
        which, start, stop = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return pa.table({"route": rows["route"].take(which), "context": rows["context"].take(which), "start": start, "stop": stop})

    schema = "route long, context long, start long, stop long"
    block = F.pmod(F.xxhash64("route"), F.lit(blocks)).alias("block")
    found = bodies.join(large, "route", "left_anti").select("*", block).groupBy("block").applyInArrow(index, schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, body in enumerate(batch["body"]):
                data = np.frombuffer(body.as_buffer(), np.uint8)
                starts = np.arange(len(data) - length + 1)
                one = RunHashes(data).of(starts, starts + length)
                two = RunHashes(data, mix(np.arange(1, 257, dtype=np.uint64))).of(starts, starts + length)
                own = [pa.array(np.full(len(starts), batch[c][k].as_py())) for c in ("route", "context", "repeated")]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (starts, one.view(np.int64), two.view(np.int64)))], ["route", "context", "repeated", "start", "one", "two"])

    rows = bodies.join(large, "route", "left_semi").dropDuplicates(["route", "context"])
    rows = settled(rows.mapInArrow(digests, "route long, context long, repeated boolean, start long, one long, two long"), "windows")
    twice = rows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    split = rows.where("not repeated").join(twice, ["one", "two"]).select("route", "context", "start", (F.col("start") + length).alias("stop"))
    return found.union(split)


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs``, with texts as UTF-8 bytes.

    ``spans`` lists ``first`` and ``end`` of the maximal runs of bytes that lie in a string of
    ``length`` bytes which starts anywhere else too, in the same document or another.
    ``kept`` holds the other bytes.  All occurrences count, the first included, and matches
    never cross documents.  NULL texts are empty.  A repeated row is a document like any
    other, so its text repeats that of its twin.  Other columns are ignored.
    """
    spans = (
        repeated_spans(docs, length)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    rows = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            merged, kept, sizes = [], [], []
            for data, spans in zip(batch["data"], batch["spans"], strict=True):
                data = data.as_py()
                runs, parts, at = [], [], 0
                if spans.is_valid:
                    first, end = (spans.values.field(c).to_numpy() for c in ("first", "end"))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate(end[order])
                    new = np.r_[True, first[1:] > end[:-1]]
                    runs = list(zip(first[new].tolist(), end[np.r_[new[1:], True]].tolist(), strict=True))
                for a, b in runs:
                    parts.append(data[at:a])
                    at = b
                merged.append([{"first": a, "end": b} for a, b in runs])
                kept.append(b"".join([*parts, data[at:]]))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    schema = "doc_id long, n_bytes long, spans array<struct<first: long, end: long>>, kept binary"
    return rows.select("doc_id", "data", "spans").mapInArrow(cut, schema)
