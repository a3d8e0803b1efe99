"""Ingest jobs: raw feeds in, clean event ledgers out.

The raw feeds repeat some deliveries and carry unusable values.  The clean
ledgers hold one row per event ``(tx_hash, log_index)``, partitioned by
block date; rows that cannot be used go to a quarantine table with the
reason.  A full ingest overwrites its tables, and an incremental merge adds each
event once and shows it in one step, so reruns and restarts neither lose nor double events.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.amounts import VALID_RAW_AMOUNT, raw_amount_decimal
from chainbook.functions.timeparts import day_of, utc_literal
from chainbook.plans import donations, game, holders, supply, trading
from chainbook.session import new_run_dir
from chainbook.sources.ledger import Ledger, read_nft_transfers, read_token_transfers
from chainbook.sources.registry import clean_registry, config_from_registry, read_registry, required_addresses
from chainbook.sources.schemas import EVENT_KEY, NFT_SCHEMA, TOKEN_SCHEMA
from chainbook.sources.versions import VersionedTables

NFT_COLUMNS = [f.name for f in NFT_SCHEMA.fields]
LEG_COLUMNS = [f.name for f in TOKEN_SCHEMA.fields if f.name not in ("raw_amount", "ingested_at")] + [
    "amount_raw",
    "ingested_at",
]


def one_per_event(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(EVENT_KEY).withColumn("block_date", day_of("block_time"))


def clean_nft_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ledger rows, quarantined rows)`` of a raw NFT batch, one row per event.

    Events without a quantity are quarantined; zero quantities, self-transfers
    and late rows are valid.  Repeated deliveries are exact copies, so rows are told apart
    first, and each event is deduplicated in one of the two tables only.
    """
    missing = F.col("quantity").isNull()
    good = one_per_event(raw.where(~missing)).select(*NFT_COLUMNS, "block_date")
    bad = one_per_event(raw.where(missing)).select(*NFT_COLUMNS, "block_date", F.lit("missing quantity").alias("reason"))
    return good, bad


def clean_token_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ledger rows, quarantined rows)`` of a raw payment-leg batch, one row per event.

    ``amount_raw`` is the exact integer amount; amounts that are NULL, longer
    than 38 digits or not all digits are quarantined with the reason instead
    of being wrapped or rounded.
    """
    raw_amount = F.col("raw_amount")
    valid = F.coalesce(raw_amount.rlike(VALID_RAW_AMOUNT), F.lit(False))
    reason = (
        F.when(raw_amount.isNull(), F.lit("missing amount"))
        .when(raw_amount.rlike(r"^[0-9]+\z"), F.lit("amount over 38 digits"))
        .otherwise(F.lit("malformed amount"))
    )
    good = one_per_event(raw.where(valid)).withColumn("amount_raw", raw_amount_decimal(raw_amount)).select(
        *LEG_COLUMNS, "block_date"
    )
    bad = one_per_event(raw.where(~valid)).withColumn("reason", reason)
    return good, bad


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a ledger partitioned by block date, sorted by event inside each file.

    Rows are gathered by date first, so that a date has few files however many tasks
    held its rows.  Adaptive execution splits the dates that are too large for one task.
    """
    (
        df.hint("rebalance", F.col("block_date"))
        .sortWithinPartitions("block_date", *EVENT_KEY)
        .write.mode(mode)
        .partitionBy("block_date")
        .parquet(path)
    )


def ingest_nft_to(spark: SparkSession, raw_path: str, out_dir: str) -> str:
    """Ingest the raw NFT feed at ``raw_path`` into ``out_dir``/ledger and /quarantine."""
    good, bad = clean_nft_events(read_nft_transfers(spark, raw_path))
    write_by_date(good, f"{out_dir}/ledger")
    write_by_date(bad, f"{out_dir}/quarantine")
    return f"{out_dir}/ledger"


def ingest_tokens_to(spark: SparkSession, raw_path: str, out_dir: str) -> str:
    """Ingest the raw payment-leg feed at ``raw_path`` into ``out_dir``/ledger and /quarantine."""
    good, bad = clean_token_events(read_token_transfers(spark, raw_path))
    write_by_date(good, f"{out_dir}/ledger")
    write_by_date(bad, f"{out_dir}/quarantine")
    return f"{out_dir}/ledger"


def ingest_nft_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean NFT ledger of the feed in ``data_dir``, written to a fresh shared folder."""
    out = new_run_dir(spark, "ingest_nft_transfers")
    path = ingest_nft_to(spark, os.path.join(data_dir, "nft_transfers.parquet"), out)
    return spark.read.parquet(path)


def ingest_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment-leg ledger of the feed in ``data_dir``, written to a fresh shared folder."""
    out = new_run_dir(spark, "ingest_token_transfers")
    path = ingest_tokens_to(spark, os.path.join(data_dir, "token_transfers.parquet"), out)
    return spark.read.parquet(path)


def load_address_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean registry: one row per (role, address); invalid entries go to a
    side table, and a missing or doubled required role fails the job."""
    clean, rejected = clean_registry(read_registry(spark, os.path.join(data_dir, "known_addresses.parquet")))
    required_addresses(clean)
    out = new_run_dir(spark, "load_address_registry")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    clean.write.mode("overwrite").parquet(f"{out}/registry")
    return spark.read.parquet(f"{out}/registry")


# --- incremental merge -------------------------------------------------------


def new_events_only(batch: DataFrame, table: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose event is not yet in ``table``.

    Only the block dates present in the batch are read from the table; they
    are few (a batch spans days, not years), so the filter prunes the scan to
    those partitions.
    """
    if table is None:
        return batch
    # One row per date, however many events there are.
    dates = [r["block_date"] for r in batch.select("block_date").distinct().collect()]
    present = table.where(F.col("block_date").isin(dates)).select(*EVENT_KEY, "block_date")
    return batch.join(present, [*EVENT_KEY, "block_date"], "left_anti").select(*batch.columns)


def versioned_ledger(spark: SparkSession, root: str) -> VersionedTables:
    """The clean ledger and its quarantine below ``root``, changed together or not at all."""
    return VersionedTables(spark, root, write=write_by_date)


def merge_batch_into(tables: VersionedTables, good: DataFrame, bad: DataFrame, bound: str) -> None:
    """Add the events that the ledger and the quarantine do not hold yet, and record ``bound``."""
    version = tables.latest()
    changes = {"ledger": good, "quarantine": bad}
    tables.commit({name: new_events_only(rows, tables.read(name, version)) for name, rows in changes.items()}, bound)


def merge_arrivals(spark: SparkSession, raw: DataFrame, root: str, upper: datetime) -> None:
    """Merge raw rows of either feed that arrived after the committed bound and up to ``upper``.

    A run that stops before it commits leaves the tables as they were, and the next
    run takes the same rows again.  Running twice adds nothing.
    """
    tables = versioned_ledger(spark, root)
    window = F.col("ingested_at") <= utc_literal(upper)
    lower = tables.latest().bound
    if lower is not None:
        window &= F.col("ingested_at") > utc_literal(datetime.fromisoformat(lower))
    clean = clean_token_events if "raw_amount" in raw.columns else clean_nft_events
    merge_batch_into(tables, *clean(raw.where(window)), upper.isoformat())


def arrival_bounds(raw: DataFrame, batches: int) -> list[datetime]:
    """Ingestion-time bounds that cut the feed into about ``batches`` batches.

    Only ``batches`` quantiles and the maximum reach the driver.
    """
    probs = [i / batches for i in range(1, batches)]
    row = raw.agg(
        F.percentile_approx("ingested_at", probs, 1000).alias("q"), F.max("ingested_at").alias("last")
    ).first()
    cuts = sorted(set(row["q"] or []))
    return [c for c in cuts if c < row["last"]] + [row["last"]]


def merge_feed(spark: SparkSession, raw: DataFrame, root: str, batches: int) -> DataFrame:
    """The clean ledger of ``raw`` after merging it in ``batches`` steps, in order of arrival."""
    for upper in arrival_bounds(raw, batches):
        merge_arrivals(spark, raw, root, upper)
    return versioned_ledger(spark, root).read("ledger")


def ledger_incremental_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The clean NFT ledger, built by merging the feed batch by batch; the payment legs are merged beside it.

    The result equals a one-shot ingest of the feed.
    """
    out = new_run_dir(spark, "ledger_incremental_merge")
    merge_feed(spark, read_token_transfers(spark, os.path.join(data_dir, "token_transfers.parquet")), f"{out}/tokens", batches)
    return merge_feed(spark, read_nft_transfers(spark, os.path.join(data_dir, "nft_transfers.parquet")), f"{out}/nft", batches)


# --- report refresh ----------------------------------------------------------

REPORTS = {
    "supply_timeline": supply.build_supply_timeline,
    "trader_leaderboard": trading.build_trader_leaderboard,
    "holder_distribution": holders.build_holder_distribution,
    "donation_summary": donations.build_donation_summary,
    "game_leaderboard": game.build_game_leaderboard,
}


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest both feeds, load the configuration, and rewrite all five reports.

    Returns one row per report with the table it was written to and its row count.
    """
    ingest_nft_to(spark, os.path.join(data_dir, "nft_transfers.parquet"), f"{out_dir}/nft")
    ingest_tokens_to(spark, os.path.join(data_dir, "token_transfers.parquet"), f"{out_dir}/tokens")
    registry, _ = clean_registry(read_registry(spark, os.path.join(data_dir, "known_addresses.parquet")))
    config = config_from_registry(registry)
    ledger = Ledger.from_clean(spark, f"{out_dir}/nft", f"{out_dir}/tokens", config, registry=registry)
    summaries = []
    for name, build in REPORTS.items():
        path = f"{out_dir}/reports/{name}"
        build(ledger).write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_reports(spark, data_dir, new_run_dir(spark, "report_refresh"))
