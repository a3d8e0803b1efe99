"""Exact duplicates through counting quotient filters and byte verification.

Each partition builds a filter of its texts' fingerprints: the leading bits (the
quotient) name a run, and the run keeps the sorted remaining bits with counts.
Runs of one quotient merge without loss.  Only texts whose fingerprint counts
more than one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainbook.llm.tables import settled

# White space that does not count when texts are compared.
SPACE = " \t\n\x0b\x0c\r"
# A merged run holds about this many remainders, whatever the number of texts.
RUN_ROWS = 1 << 18


def without_space(text: Column) -> Column:
    """``text`` (NULL counts as empty) with its white space deleted."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def merged_run(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted remainders with their summed counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(remainders) else []
    return remainders[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once among ``rows`` rows."""
    quotient_bits = min(40, max(4, int(np.ceil(np.log2(max(1, rows) / RUN_ROWS)))))
    shift = np.uint64(64 - quotient_bits)
    mask = np.uint64((1 << (64 - quotient_bits)) - 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch["fingerprint"].to_numpy().view(np.uint64)
            kept, counts = merged_run(np.r_[kept, new], np.r_[counts, np.ones(len(new), np.int64)])
        if len(kept):
            quotients = (kept >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
            offsets = pa.array(np.r_[cuts, len(kept)].astype(np.int32))
            remainders = pa.array((kept & mask).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(quotients[cuts]),
                    pa.ListArray.from_arrays(offsets, remainders),
                    pa.ListArray.from_arrays(offsets, pa.array(counts)),
                ],
                ["quotient", "remainders", "counts"],
            )

    def merge(runs: pa.Table) -> pa.Table:
        flat = [runs[c].combine_chunks().flatten().to_numpy() for c in ("remainders", "counts")]
        remainders, counts = merged_run(flat[0].view(np.uint64), flat[1])
        quotient = np.uint64(runs["quotient"][0].as_py())
        return pa.table({"fingerprint": ((quotient << shift) | remainders[counts > 1]).view(np.int64)})

    runs = fingerprints.mapInArrow(build, "quotient long, remainders array<long>, counts array<long>")
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are identical after deleting white space; NULL
    counts as empty.  Of equal texts the row with the most characters stays, then
    the smallest ``doc_id``, with NULL ids last.  Repeated rows of the document
    that stays are all ``kept``.  Other columns are ignored.
    """
    bare = without_space(F.col("text"))
    thin = settled(
        docs.select(
            F.col("doc_id").cast("long"),
            F.length(F.coalesce("text", F.lit(""))).alias("chars"),
            F.xxhash64(bare).alias("fingerprint"),
            F.sha2(F.encode(bare, "UTF-8"), 256).alias("text_sha256"),
        ),
        "fingerprints",
    )
    repeated = settled(repeated_fingerprints(thin.select("fingerprint"), thin.count()), "repeated")
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("last"), "doc_id")
    groups = (
        docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), bare.alias("bare"))
        .withColumn("fingerprint", F.xxhash64("bare"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "bare")
        .agg(F.min(order).alias("best"), F.count("*").alias("n"))
        .select("fingerprint", F.sha2(F.encode("bare", "UTF-8"), 256).alias("text_sha256"), "best", "n")
    )
    best = F.coalesce("best", order)
    return thin.join(groups, ["fingerprint", "text_sha256"], "left").select(
        "doc_id",
        best["doc_id"].alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (best == order).alias("kept"),
        "text_sha256",
    )
