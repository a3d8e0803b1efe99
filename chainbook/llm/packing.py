"""Packing of documents into fixed-length token sequences by exact complements.

The number of pieces of each length is all that a packing depends on, and there
are at most as many lengths as tokens in a sequence.  So the layout of every
sequence is planned on that short table, in bulk, and the pieces then take their
numbered places in parallel.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.tables import settled, text_key
from chainbook.llm.words import slices

SEQUENCE_LENGTH = 2048
# Text and new words encoded at once, which bounds the temporaries.
ENCODED_BYTES = 1 << 22
ENCODED_WORDS = 1 << 12
# Size at which a worker's table of encoded words drops those not met lately.
KNOWN_BYTES = 1 << 23
# Letters that no normal form changes, and the words made of them, with full stops or commas after.
CAPITALS = string.ascii_uppercase + "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7)
SMALL = string.ascii_lowercase + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
PLAIN_WORD = f"^[{CAPITALS}{SMALL}]+[.,]*$"
# Pieces of one length are numbered in this many independent slices.
SLICES = 256


class Lengths:
    """How many pieces of each length are left, with an index of the sums of two of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.some = (counts > 0).astype(np.int64)
        # Ordered pairs of different lengths, and equal ones if there are two such pieces.
        self.pairs = np.convolve(self.some, self.some)[: len(counts)]
        once = np.flatnonzero(counts == 1)
        self.pairs[2 * once[2 * once < len(counts)]] -= 1

    def take(self, length: int, times: int = 1) -> None:
        before = self.counts[length]
        self.counts[length] = after = before - times
        if before >= 2 > after and 2 * length < len(self.counts):
            self.pairs[2 * length] -= 1
        if before and not after:
            self.some[length] = 0
            self.pairs[length:] -= 2 * self.some[: len(self.some) - length]

    def pair(self, gap: int) -> list[int]:
        """Two lengths that add up to ``gap``, the first as long as can be, or none."""
        left = self.counts[gap - gap // 2 : gap]
        right = self.counts[gap // 2 : 0 : -1]
        fits = np.minimum(left, right) > 0
        if gap % 2 == 0 and gap:
            fits[0] = left[0] > 1
        found = np.flatnonzero(fits)
        return [gap - gap // 2 + int(found[-1]), gap // 2 - int(found[-1])] if len(found) else []

    def complement(self, gap: int) -> list[int]:
        """One to three lengths that fill ``gap`` exactly, or none; longer ones first."""
        if self.counts[gap]:
            return [gap]
        if self.pairs[gap]:
            return self.pair(gap)
        for longest in (np.flatnonzero(self.some[1:gap] * self.pairs[gap - 1 : 0 : -1])[::-1] + 1).tolist():
            # The pair must not need the very piece that is taken with it.
            self.counts[longest] -= 1
            found = self.pair(gap - longest)
            self.counts[longest] += 1
            if found:
                return [longest, *found]
        return []


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """``(lengths in a sequence, number of such sequences)`` that use up ``counts[length]`` pieces.

    Every sequence starts with the longest piece left.  Its gap is filled exactly
    if some single length, pair or triple does it; otherwise the best fitting
    piece goes in and the rest of the gap is tried again.  A layout is repeated for
    as long as its lengths last, so the plan is short for any number of pieces.
    """
    left, layouts = Lengths(counts), []
    while left.some.any():
        gap, layout = len(counts) - 1, []
        while gap:
            fits = np.flatnonzero(left.some[: gap + 1])
            if not len(fits):
                break
            for length in (layout and left.complement(gap)) or [int(fits[-1])]:
                layout.append(length)
                left.take(length)
                gap -= length
        lengths, uses = np.unique(layout, return_counts=True)
        more = int((left.counts[lengths] // uses).min())
        for length, n in zip(lengths.tolist(), uses.tolist(), strict=True):
            left.take(length, more * n)
        layouts.append((layout, more + 1))
    return layouts


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size - 1`` of every run, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordEncoder:
    """Token ids of texts, from a table of the words met so far, so that each is encoded once.

    Right for tokenizers that treat white space as a mere boundary.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Whether plain words reach the tokenizer's model as one piece of small letters, and what follows them as another.
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))] if normalizer and splitter else []

        # How the model spells each letter.
        self.spelling = {ord(c): "".join(pieces(c)) for c in SMALL}
        self.plain = all(pieces(x + ".,") == [x.lower().translate(self.spelling), ".,"] for x in (CAPITALS, SMALL))
        self.words = pa.array([], pa.large_string())
        self.bounds, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def keep(self, known: np.ndarray) -> None:
        """Drop all words but those at the places ``known``."""
        self.words = self.words.take(pa.array(known))
        self.flat = self.flat[spread(self.bounds[known], np.diff(self.bounds)[known])]
        self.bounds = np.append(0, np.cumsum(np.diff(self.bounds)[known]))

    def ids(self, words: pa.Array, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has.  ``plain`` ones of small letters go straight to the model."""
        ids, sizes, model = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], self.tokenizer.model
        for first in range(0, len(words), ENCODED_WORDS):
            part = words.slice(first, ENCODED_WORDS).to_pylist()
            if plain:
                found = [[t.id for t in model.tokenize(w)] for w in "\n".join(part).translate(self.spelling).split("\n")]
            else:
                found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        return np.concatenate(ids), np.concatenate(sizes)

    def learn(self, words: pa.Array) -> None:
        """Add new words.  Plain ones that differ only in capitals or in what follows them are encoded once."""
        plain = pc.match_substring_regex(words, PLAIN_WORD) if self.plain else pa.array([False] * len(words))
        ends = words.filter(plain)
        stems = pc.utf8_rtrim(ends, ".,")
        stems, ends = pc.utf8_lower(stems).dictionary_encode(), pc.utf8_ltrim(ends, CAPITALS + SMALL).dictionary_encode()
        tables = [self.ids(stems.dictionary, True), self.ids(ends.dictionary, False), self.ids(words.filter(pc.invert(plain)), False)]
        flat, sizes = (np.concatenate(x) for x in zip(*tables, strict=True))
        starts = np.cumsum(sizes) - sizes
        # Each word is a stem and its end, or a word of its own and nothing.
        is_plain = plain.to_numpy(zero_copy_only=False)
        parts = np.full((len(words), 2), len(sizes))
        parts[is_plain] = np.c_[stems.indices.to_numpy(), len(stems.dictionary) + ends.indices.to_numpy()]
        parts[~is_plain, 0] = len(stems.dictionary) + len(ends.dictionary) + np.arange((~is_plain).sum())
        starts, sizes = np.append(starts, 0)[parts], np.append(sizes, 0)[parts]
        self.words = pa.concat_arrays([self.words, words])
        self.flat = np.concatenate([self.flat, flat[spread(starts.ravel(), sizes.ravel())]])
        self.bounds = np.append(0, np.cumsum(np.append(np.diff(self.bounds), sizes.sum(axis=1))))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; NULL has none."""
        words = pc.split_pattern_regex(texts.cast(pa.large_string()).fill_null(""), r"[\x20\x09-\x0D]+")
        coded = words.flatten().dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        if self.words.nbytes + self.flat.nbytes > KNOWN_BYTES:
            self.keep(known.drop_null().to_numpy())
            known = pc.index_in(coded.dictionary, value_set=self.words)
        new, before = known.is_null().to_numpy(zero_copy_only=False), len(self.words)
        self.learn(coded.dictionary.filter(pa.array(new)))
        known = known.fill_null(0).to_numpy().astype(np.int64)
        # New words follow the known ones in their own order.
        known[new] = before + np.arange(new.sum())
        starts, sizes = self.bounds[known], np.diff(self.bounds)[known]
        index, bounds = coded.indices.to_numpy(), words.offsets.to_numpy()
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = index[a:b]
            yield self.flat[spread(starts[own], sizes[own])]


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, one after another."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``(doc_id, text_key, piece, start, length, ids)``: every document's tokens, closed by ``end_id``.

    Only documents longer than ``length`` are cut, and only their last piece can be
    shorter.  ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer_file``
    must be readable at the same path on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for first, _, bounds in slices(batch["text"], ENCODED_BYTES):
                part, rows = batch.slice(first, len(bounds) - 1), []
                for row, ids in enumerate(encoder.encode(part["text"])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(row, k, s, ids[s : s + length]) for k, s in enumerate(range(0, len(ids), length))]
                row, piece, start, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(row)),
                        part["text_key"].take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "text_key", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``length`` tokens.

    ``pieces`` needs a column ``length`` of 1 to ``length`` tokens.  Sequences have no
    gaps, and ids run from 0.  Equal rows get places of their own.  Read ``pieces`` from a
    written table, since its rows are counted before they are placed.
    """
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*others).alias("row"), F.col("length").cast("int").alias("size"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(SLICES)).cast("int"))
    sizes = {(r.size, r.slice): r.n for r in rows.groupBy("size", "slice").agg(F.count("*").alias("n")).collect()}
    # At most ``length`` lengths times SLICES slices, however many pieces there are.
    before = np.zeros((length + 1, SLICES + 1), dtype=np.int64)
    for (size, part), n in sizes.items():
        before[size, part + 1] = n
    before = before.cumsum(axis=1)

    spots, first = [], 0
    for layout, times in plan(before[:, -1]):
        offsets = np.cumsum([0, *layout[:-1]]).tolist()
        spots += [(size, times, first, offset) for size, offset in zip(layout, offsets, strict=True)]
        first += times
    size, times, base, offset = np.array(spots, dtype=np.int64).reshape(-1, 4).T
    order = np.argsort(size, kind="stable")
    size, times, base, offset = size[order], times[order], base[order], offset[order]
    # Places are numbered by length; a length's first place follows the last one of the shorter lengths.
    ends = np.cumsum(times)
    start_of = np.r_[0, ends][np.searchsorted(size, np.arange(length + 1))]
    share = pieces.sparkSession.sparkContext.broadcast((before, ends, times, base, offset, start_of))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ends, times, base, offset, start_of = share.value
        for batch in batches:
            size, part, number = (batch[c].to_numpy() for c in ("size", "slice", "number"))
            rank = start_of[size] + before[size, part] + number - 1
            spot = np.searchsorted(ends, rank, side="right")
            sequence = base[spot] + rank - (ends[spot] - times[spot])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sequence), pa.array(offset[spot])], ["row", "sequence_id", "offset"])

    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("size", "slice").orderBy(F.lit(1))))
    schema = rows.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's token pieces with their ids and places in sequences of at most ``length`` tokens.

    NULL and empty texts are the closing ``end_id`` alone.  Repeated rows are packed
    once each.  Rows without a ``doc_id`` are packed too.  Other columns are ignored.
    """
    pieces = settled(token_pieces(docs, tokenizer_file, end_id, length), "pieces")
    return packed(pieces, length).drop("text_key")
