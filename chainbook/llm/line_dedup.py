"""Repeated passages, found by content-defined contexts of words and chunks of lines.

Some words are cuts, chosen by their own hash.  All windows of a passage's least length
whose first cut is the same word form a context, and the words from the cut on are its
route, so equal windows have equal routes whatever surrounds them.  Contexts that occurred
before are repeated whole.  Only those that share no more than their route with others,
at the edges of repeated passages, are compared window by window.

Digests only propose what is repeated.  Each proposed passage is compared with the words of
its first occurrence before it goes.

Shorter passages of several lines are found by chunks, whose boundaries a hash over
neighbouring lines picks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.tables import settled, text_key

# A repeated passage of this many words goes, wherever its lines break.
PASSAGE_WORDS = 50
# One boundary in this many, so chunks have this many lines on average.
LINES_PER_CHUNK = 3
# One cut in about this many words.
WORDS_PER_CUT = 12
# Words in a route; windows without a cut ahead of their last words are routed by all their words.
ROUTE_WORDS = 8
# Bytes that stand for one word when runs of words are digested.
CODE_BYTES = 16

_OWN = ["doc_id", "text_key"]
_SPACE = " \t\n\x0b\f\r"


def pieces(text: Column) -> Column:
    """The words of ``text``, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(r"^\s+|\S++\s*+"), F.lit(0))


def _hashes(pieces: Column) -> Column:
    return F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece, F.lit(_SPACE))))


def _codes(hashes: Column) -> Column:
    """All ``hashes`` in one binary value, so that any run of words is a plain piece of it."""
    # With this bit set, every hash has as many digits.
    digits = F.transform(hashes, lambda x: F.hex(x.bitwiseOR(F.lit(1 << 60))))
    return F.array_join(digits, "").cast("binary")


def _digest(codes: Column, first: Column, size: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.substring(codes, first * CODE_BYTES + 1, size * CODE_BYTES))


def _with_codes(spans: Column, digested: Callable[[Column, Column], Column]) -> Column:
    """``digested(codes, span)`` for all ``spans``; a binary column is copied whenever it is read, so it is read once."""
    return F.flatten(F.transform(F.array("codes"), lambda codes: F.transform(spans, lambda s: digested(codes, s))))


def _span(first: Column, end: Column, at: Column, size: Column) -> Column:
    return F.struct(first.alias("first"), end.alias("end"), at.alias("at"), size.alias("size"))


def _pairs(low: Column, high: Column) -> Column:
    return F.arrays_zip(low.alias("low"), high.alias("high"))


def _contexts(texts: DataFrame, words: int, lines_per_chunk: int) -> DataFrame:
    """``(doc_id, text_key, first, end, route, context)`` for all contexts and chunks of several lines."""
    route = min(ROUTE_WORDS, words)
    reach, latest = words - route, F.col("n") - words

    def windows(cut: Column) -> Column:
        # The windows between two cuts: those near the second form a context, earlier ones stand alone.
        near = F.greatest(cut["low"] + 1, cut["high"] - reach)
        last = F.least(cut["high"], latest)
        context = F.when(near <= last, F.array(_span(near, last + words, cut["high"], F.lit(route))))
        start, stop = cut["low"] + 1, F.least(cut["high"] - reach - 1, latest)
        alone = F.when(start <= stop, F.transform(F.sequence(start, stop), lambda s: _span(s, s + words, s, F.lit(words))))
        return F.concat(F.coalesce(context, F.array()), F.coalesce(alone, F.array()))

    # The number of words up to the end of each line.
    ends = F.array_compact(F.transform("pieces", lambda piece, i: F.when(F.contains(piece, F.lit("\n")), i + 1)))
    rows = texts.select(*_OWN, pieces(F.col("text")).alias("pieces"))
    rows = rows.select(*_OWN, _hashes(F.col("pieces")).alias("hashes"), ends.alias("ends"), F.size("pieces").alias("n"))
    cuts = F.array_compact(F.transform("hashes", lambda x, i: F.when(x % WORDS_PER_CUT == 0, i)))
    lines = F.filter(_pairs(F.concat(F.array(F.lit(0)), "ends"), F.concat("ends", F.array("n"))), lambda x: x["low"] < x["high"])
    rows = rows.withColumns({"cuts": cuts, "lines": lines})
    line_hash = F.transform("lines", lambda x: F.xxhash64(F.lit(0), F.slice("hashes", x["low"] + 1, x["high"] - x["low"])))
    rows = rows.withColumns({"line_hashes": line_hash, "codes": _codes(F.col("hashes"))})
    # The last line has no successor; it ends a chunk in any case.
    bounds = F.transform(
        "line_hashes",
        lambda x, i: F.when((i + 1 == F.size("lines")) | (F.pmod(F.xxhash64(x, F.get("line_hashes", i + 1)), F.lit(lines_per_chunk)) == 0), i + 1),
    )
    rows = rows.withColumn("bounds", F.array_compact(bounds))

    def chunk(lines: Column) -> Column:
        first, end = F.get("lines", lines["low"])["low"], F.get("lines", lines["high"] - 1)["high"]
        return _span(first, end, first, end - first)

    several = F.filter(_pairs(F.concat(F.array(F.lit(0)), "bounds"), F.col("bounds")), lambda x: x["high"] - x["low"] > 1)
    gaps = _pairs(F.concat(F.array(F.lit(-1)), "cuts"), F.concat("cuts", F.array(F.col("n") + words)))
    spans = F.concat(F.flatten(F.transform(gaps, windows)), F.transform(several, chunk))
    found = _with_codes(
        spans,
        lambda codes, s: F.struct(
            s["first"].alias("first"),
            s["end"].alias("end"),
            _digest(codes, s["at"], s["size"], 1).alias("route"),
            _digest(codes, s["first"], s["end"] - s["first"], 2).alias("context"),
        ),
    )
    return rows.select(*_OWN, F.inline(found))


def _earliest(words: int, *key: str) -> Column:
    """Where the first span with this ``key`` is, if in an earlier text, or ahead in the same one with no window in both."""
    order = [F.col("doc_id").asc_nulls_last(), "text_key", "first"]
    earliest = F.first(F.struct(*_OWN, "first", "end")).over(Window.partitionBy(*key).orderBy(*order))
    same = F.col("doc_id").eqNullSafe(earliest["doc_id"]) & (F.col("text_key") == earliest["text_key"])
    repeated = ~same | (F.col("first") >= F.least(earliest["end"], earliest["first"] + words))
    return F.when(repeated, F.struct(*(earliest[name].alias(name) for name in (*_OWN, "first"))))


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))


def repeated_spans(texts: DataFrame, words: int = PASSAGE_WORDS, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``(doc_id, text_key, first, end, source)``: words whose digests occurred before, and where; the spans may overlap."""
    route = Window.partitionBy("route")
    found = _contexts(texts, words, lines_per_chunk).withColumns(
        {"n": F.count("*").over(route), "least": F.min("context").over(route), "most": F.max("context").over(route)}
    )
    found = found.where("n > 1").withColumn("source", _earliest(words, "route", "context"))
    found = settled(found.where("source is not null or least < most").select(*_OWN, "first", "end", "source"), "contexts")

    unclear = found.where(F.col("source").isNull() & (F.col("end") - F.col("first") >= words))
    unclear = unclear.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("first", "end")).alias("contexts")
    )
    rows = texts.join(unclear, _same_text()).select(*_OWN, _codes(_hashes(pieces(F.col("text")))).alias("codes"), "contexts")
    starts = F.flatten(F.transform("contexts", lambda c: F.sequence(c["first"], c["end"] - words)))
    windows = _with_codes(
        starts,
        lambda codes, s: F.struct(
            s.alias("first"),
            (s + words).alias("end"),
            _digest(codes, s, F.lit(words), 1).alias("one"),
            _digest(codes, s, F.lit(words), 2).alias("two"),
        ),
    )
    windows = rows.select(*_OWN, F.inline(windows)).withColumn("source", _earliest(words, "one", "two"))
    return found.union(windows.select(found.columns)).where("source is not null")


def passage_places(spans: DataFrame) -> DataFrame:
    """``(doc_id, text_key, source, places)``: ``spans`` joined where they go on alike in both texts.

    A text can repeat one ``source`` many times, so it has one row with all ``places``.  The
    words from a place's ``start`` on are in no run ahead.
    """
    own = Window.partitionBy(*_OWN).orderBy("first", F.desc("end"))
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.coalesce(F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifted = F.struct("source.doc_id", "source.text_key", (F.col("first") - F.col("source.first")).alias("shift"))
    spans = spans.select(*_OWN, F.greatest("first", reached).alias("start"), "first", "end", shifted.alias("source")).where("start < end")
    goes_on = (F.lag("end").over(own) >= F.col("first")) & (F.lag("source").over(own) == F.col("source"))
    spans = spans.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first")))
    runs = spans.withColumn("run", F.max("new").over(so_far)).groupBy(*_OWN, "run", "source").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    first, end = F.col("run") - F.col("source.shift"), F.col("end") - F.col("source.shift")
    source = F.struct("source.doc_id", "source.text_key", first.alias("first"), end.alias("end"))
    runs = runs.select(*_OWN, source.alias("source"), F.struct("start", F.col("run").alias("first"), "end").alias("place"))
    return runs.groupBy(*_OWN, "source").agg(F.collect_list("place").alias("places"))


def _with_passages(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, key, runs)``: the ``runs`` of each text, with the ``passage`` that stands at their source."""
    wanted = runs.groupBy(F.col("source.doc_id").alias("id"), F.col("source.text_key").alias("key")).agg(F.collect_set("source").alias("sources"))

    def passages(pieces: Column) -> Column:
        return F.transform("sources", lambda s: F.struct(s.alias("source"), _text(pieces, s["first"], s["end"]).alias("passage")))

    # A text is split once for all its passages.
    sources = texts.join(wanted, _same_text()).select(F.inline(F.flatten(F.transform(F.array(pieces(F.col("text"))), passages))))
    # A repeated row brings its passages twice; the set drops them again.
    found = runs.join(sources, "source")
    return found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("places", "passage")).alias("runs")
    )


def _text(pieces: Column, first: Column, end: Column) -> Column:
    """The ``pieces`` from ``first`` to ``end``, without the white space after them."""
    return F.rtrim(F.array_join(F.slice(pieces, first + 1, end - first), ""), F.lit(_SPACE))


def _confirmed(run: Column, passage: Column, words: int) -> Column:
    """The spans of ``run`` whose words are those of ``passage``: all of it, unless different words share a digest."""
    size = run["end"] - run["first"]

    def between(others: Column) -> Column:
        gaps = _pairs(F.concat(F.array(F.lit(-1)), others), F.concat(others, F.array(size)))
        gaps = F.filter(gaps, lambda x: x["high"] - x["low"] > F.least(size, F.lit(words)))
        spans = F.transform(
            gaps,
            lambda x: F.struct(
                F.greatest(run["start"], run["first"] + x["low"] + 1).alias("first"), (run["first"] + x["high"]).alias("end")
            ),
        )
        return F.filter(spans, lambda s: s["first"] < s["end"])

    own = F.slice("pieces", run["first"] + 1, size)
    differ = F.zip_with(own, pieces(passage), lambda a, b: ~F.rtrim(a, F.lit(_SPACE)).eqNullSafe(F.rtrim(b, F.lit(_SPACE))))
    others = F.array_compact(F.transform(differ, lambda x, i: F.when(x, i)))
    whole = F.array(F.struct(run["start"].alias("first"), run["end"].alias("end")))
    equal = _text(F.col("pieces"), run["first"], run["end"]) == passage
    return F.when(equal, whole).otherwise(F.flatten(F.transform(F.array(others), between)))


def _to_sentence_ends(kept: Column, reach: int) -> Column:
    """The ``kept`` spans with up to ``reach`` words more, where these complete a sentence or line.

    Different sentences around a passage often start or end with the same word by chance.
    """

    def stops(at: Column) -> Column:
        return F.get("pieces", at).rlike(r"[.!?]\s*$|\n")

    def widened(span: Column) -> Column:
        back = F.when((span["first"] == 0) | stops(span["first"] - 1), 0)
        ahead = F.when((span["end"] == F.size("pieces")) | stops(span["end"] - 1), 0)
        for k in range(1, reach + 1):
            back, ahead = back.when(stops(span["first"] - 1 - k), k), ahead.when(stops(span["end"] - 1 + k), k)
        return F.struct((span["first"] - back.otherwise(0)).alias("first"), (span["end"] + ahead.otherwise(0)).alias("end"))

    return F.transform(kept, widened)


def _joined(kept: Column) -> Column:
    """The words in the ``kept`` spans; a line that ended in a removed passage still ends."""

    def part(span: Column, i: Column) -> Column:
        words = F.array_join(F.slice("pieces", span["first"] + 1, span["end"] - span["first"]), "")
        ahead, removed = F.get(kept, i - 1)["end"], F.get("pieces", span["first"] - 1)
        broken = (i > 0) & F.contains(removed, F.lit("\n")) & ~F.contains(F.get("pieces", ahead - 1), F.lit("\n"))
        return F.when(broken, F.concat(F.lit("\n"), words)).otherwise(words)

    text = F.array_join(F.transform(kept, part), "")
    # Without its last words, a text ends as it did with them.
    end = F.regexp_extract(F.element_at("pieces", -1), r"\s*$", 0)
    cut = F.element_at(kept, -1)["end"] < F.size("pieces")
    return F.when(F.size(kept) == 0, "").when(cut, F.concat(F.rtrim(text, F.lit(_SPACE)), end)).otherwise(text)


def without_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``docs`` with every repeated passage removed but for its first occurrence.

    A passage is any run of at least ``words`` words, wherever its lines break, or a
    shorter chunk of two or more written lines.  Passages are equal if their words are;
    the white space between the words may differ.  Digests find the first occurrence, and
    words that differ from it stay even if their digests are equal.  All words of a
    repeated passage go, but for up to ``words // 16`` at either end that belong to a
    sentence or line which differs.

    The first occurrence is that in the smallest ``doc_id``, then the earliest in
    its text.  All rows and columns stay, only ``text`` changes; a copy of a whole
    document can end up with an empty one.  NULL and empty texts are returned as
    they are.  Exactly repeated rows count as one document, and rows without a
    ``doc_id`` come last.
    """
    # All joins with the texts read the same columns, so they can share one exchange.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"), "text")
    texts = rows.drop("row")
    runs = settled(passage_places(repeated_spans(texts, words, lines_per_chunk)), "runs")
    runs = _with_passages(runs, texts)
    joined = rows.join(runs, _same_text(), "left").withColumn("pieces", F.when(F.col("runs").isNotNull(), pieces(F.col("text"))))

    def confirmed(run: Column) -> Column:
        return F.flatten(F.transform(run["places"], lambda place: _confirmed(place, run["passage"], words)))

    joined = joined.withColumn("removed", F.sort_array(F.flatten(F.transform("runs", confirmed))))
    # What lies between the removed spans is kept.
    starts, ends = F.concat(F.array(F.lit(0)), "removed.end"), F.concat("removed.first", F.array(F.size("pieces")))
    joined = joined.withColumn("kept", F.filter(F.arrays_zip(starts.alias("first"), ends.alias("end")), lambda s: s["first"] < s["end"]))
    joined = joined.withColumn("kept", _to_sentence_ends(F.col("kept"), words // 16))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(_joined(F.col("kept")))
    changed = {"doc_id": F.col("doc_id"), "text": text}
    return joined.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
