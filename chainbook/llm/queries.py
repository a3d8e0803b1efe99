"""Reports over whole tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import hashlib
import os
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.llm.chat import formatted_conversations, parsed_turns, unescaped
from chainbook.llm.decontamination import leaked_items
from chainbook.llm.exact_dedup import exact_duplicates
from chainbook.llm.hard_negatives import hard_negatives
from chainbook.llm.line_dedup import without_repeated_lines
from chainbook.llm.near_dedup import near_duplicates
from chainbook.llm.packing import packed_documents
from chainbook.llm.passages import without_repeated_passages
from chainbook.llm.personal_data import EXACT, personal_data
from chainbook.llm.quality import quality_scores
from chainbook.llm.sharding import sharded, text_size
from chainbook.llm.tables import read_table, settled
from chainbook.llm.vector_codes import vector_codes
from chainbook.llm.warc import PAGE, read_archives, written_archives


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to, by two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2, threshold=0.8)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after passages that occurred before are removed."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stands for all texts equal to its own but for white space."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 2048 tokens, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32)

    pieces = packed_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation: its turns and the text under the loss mask."""
    formatted = formatted_conversations(turns)
    read = formatted.select(
        "conv_id",
        parsed_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(
                "loss_spans", lambda span: unescaped(F.substr(F.col("formatted"), span["start"] + 1, span["length"]))
            ),
            "",
        ).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality scores and whether it is kept."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data: counts and a digest of the exact formats, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rows = found.withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    digest = F.sha2(F.encode(listed(F.col("exact")), "UTF-8"), 256)
    return rows.select("doc_id", *map(count, EXACT), digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives that are written from the table of pages."""
    records = read_archives(written_archives(read_table(spark, folder, "pages")), payloads=False)

    def page(column: str) -> Column:
        return F.nullif(F.replace(column, F.lit(PAGE), F.lit("")), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur more than once, and a digest of the rest."""
    found = without_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards of equal size, in random order."""
    text = F.coalesce("record.text", F.lit(""))
    return sharded(read_table(spark, folder, "documents"), shards=24).select(
        "record.doc_id",
        text_size("record.text").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def confusable_vectors(rows: DataFrame) -> DataFrame:
    """Hard negatives for one row in a hundred."""
    return hard_negatives(rows, is_anchor=F.col("vec_id") % 100 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code with its error, the errors of its label together, and a digest of the codebooks."""
    codes, codebooks = vector_codes(read_table(spark, folder, "embeddings"))
    codes = settled(codes, "codes")
    # Written first, so that Spark knows its size and sends it to all tasks only if it is small.
    labels = settled(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["label"])).select(
        "vec_id",
        F.array_join(F.transform("code", lambda k: F.lpad(F.lower(F.hex(k)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
