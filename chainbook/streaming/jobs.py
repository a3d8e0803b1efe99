"""Streaming jobs over the NFT and payment-leg feeds.

Every job is a Structured Streaming query over a folder of feed files,
processed in ``foreachBatch`` with ``trigger(availableNow=True)``: it takes
whatever has arrived, commits its progress in the checkpoint folder and
stops.  Run it again (or on a schedule) to pick up new files; a run that
dies mid-batch replays that batch, and what it writes replaces what the stopped
run had written.  Lateness is unbounded by design: the ledger tables, not a
watermark, decide whether an event is new.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.config import LedgerConfig
from chainbook.functions.addresses import hex_text
from chainbook.functions.amounts import INT38, MONEY, raw_amount_decimal
from chainbook.functions.timeparts import day_of, hour_of, utc_literal
from chainbook.operators.flows import wallet_flows
from chainbook.plans.chainwide import hourly_activity
from chainbook.plans.common import hour_ceiling
from chainbook.plans.ingest import clean_nft_events, merge_batch_into, new_events_only, versioned_ledger, write_by_date
from chainbook.plans.supply import assemble_supply, supply_measures, supply_report
from chainbook.plans.trading import build_matched_trades
from chainbook.session import ensure_checkpoint_dir, new_run_dir, read_parquet_if_exists
from chainbook.sources.ledger import Ledger
from chainbook.sources.registry import clean_registry, config_from_registry, read_registry
from chainbook.sources.schemas import EVENT_KEY, NFT_SCHEMA, TOKEN_SCHEMA
from chainbook.sources.versions import VersionedTables
from chainbook.streaming.tables import keyed_table, merge_batch, overwrite_partitions, put_deltas

NFT_FEED = "nft_transfers*.parquet"
TOKEN_FEED = "token_transfers*.parquet"
# Files taken in one batch.  Each batch looks up the events stored before, so many small ones would read them again and again.
BATCH_BYTES = 256 << 20


def read_feed(spark: SparkSession, folder: str, pattern: str, schema) -> DataFrame:
    """The feed in ``folder`` as a stream, oldest files first.

    What matches ``pattern`` may be single files or tables, that is, folders of files.
    """
    # The braces make any name a pattern; Spark would take a plain path for a folder.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{folder}/{{{pattern}}}")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def registry_config(spark: SparkSession, data_dir: str) -> tuple[LedgerConfig, DataFrame]:
    clean, _ = clean_registry(read_registry(spark, os.path.join(data_dir, "known_addresses.parquet")))
    return config_from_registry(clean), clean


def distinct_events(batch: DataFrame) -> DataFrame:
    return batch.dropDuplicates(EVENT_KEY).withColumn("block_date", day_of("block_time"))


# --- ledger ------------------------------------------------------------------


def stream_nft_ledger(spark: SparkSession, feed_dir: str, out_dir: str, pattern: str = NFT_FEED) -> DataFrame:
    """Merge the NFT feed into the ledger (and quarantine) below ``out_dir``, dropping repeats; returns the ledger."""
    tables = versioned_ledger(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into(tables, *clean_nft_events(batch), str(batch_id))

    run_available(read_feed(spark, feed_dir, pattern, NFT_SCHEMA), handle, f"{out_dir}/_checkpoint")
    return tables.read("ledger")


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_nft_ledger(spark, data_dir, new_run_dir(spark, "stream_ledger_ingest"), "nft_transfers.parquet")


# --- hourly activity ---------------------------------------------------------


def stream_hourly_activity(
    spark: SparkSession, feed_dir: str, out_dir: str, config: LedgerConfig, pattern: str = NFT_FEED
) -> str:
    """Keep per-collection hourly activity current; late rows rewrite their own day."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = merge_batch(session, distinct_events(batch), f"{out_dir}/events", batch_id)
        days = [r["block_date"] for r in fresh.select("block_date").distinct().collect()]
        if not days:
            return
        events = session.read.parquet(f"{out_dir}/events").where(F.col("block_date").isin(days))
        report = hourly_activity(events, config).withColumn("day", F.to_date("hour"))
        overwrite_partitions(report, f"{out_dir}/report", "day")

    run_available(read_feed(spark, feed_dir, pattern, NFT_SCHEMA), handle, f"{out_dir}/_checkpoint")
    return f"{out_dir}/report"


def stream_hourly_collection_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    config, _ = registry_config(spark, data_dir)
    out = new_run_dir(spark, "stream_hourly_collection_activity")
    path = stream_hourly_activity(spark, data_dir, out, config, "nft_transfers.parquet")
    return spark.read.parquet(path).drop("day")


# --- holder balances ---------------------------------------------------------


def balances_table(spark: SparkSession, out_dir: str) -> VersionedTables:
    """What every wallet received and sent of every collection, one row each."""
    sums = {"in_qty": F.try_sum("in_qty"), "out_qty": F.try_sum("out_qty"), "ever_received": F.max("ever_received")}
    return keyed_table(spark, f"{out_dir}/balances", ["contract", "wallet"], sums)


def stream_balances(spark: SparkSession, feed_dir: str, out_dir: str, pattern: str = NFT_FEED) -> DataFrame:
    """Keep every (collection, wallet) balance current, each event counted once; returns the balances."""
    balances = balances_table(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = merge_batch(batch.sparkSession, distinct_events(batch), f"{out_dir}/events", batch_id)
        put_deltas(balances, wallet_flows(fresh, ["contract"]).drop("balance"), batch_id)

    run_available(read_feed(spark, feed_dir, pattern, NFT_SCHEMA), handle, f"{out_dir}/_checkpoint")
    return balances.read("rows")


def stream_holder_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    balances = stream_balances(spark, data_dir, new_run_dir(spark, "stream_holder_balances"), "nft_transfers.parquet")
    return balances.where("ever_received").select(
        hex_text("contract").alias("contract"),
        hex_text("wallet").alias("wallet"),
        "in_qty",
        "out_qty",
        (F.col("in_qty") - F.col("out_qty")).cast(INT38).alias("balance"),
    )


# --- trade matching ----------------------------------------------------------

_COMMON = [
    ("block_time", "timestamp_ntz"),
    ("block_number", "bigint"),
    ("tx_hash", "binary"),
    ("log_index", "bigint"),
    ("contract", "binary"),
    ("operator", "binary"),
    ("sender", "binary"),
    ("recipient", "binary"),
    ("token_id", "decimal(38,0)"),
    ("quantity", "decimal(38,0)"),
    ("raw_amount", "string"),
    ("ingested_at", "timestamp_ntz"),
]


def _tagged(stream: DataFrame, side: str) -> DataFrame:
    cols = [
        (F.col(name) if name in stream.columns else F.lit(None)).cast(kind).alias(name) for name, kind in _COMMON
    ]
    return stream.select(F.lit(side).alias("side"), *cols)


def stream_trades(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    config: LedgerConfig,
    nft_pattern: str = NFT_FEED,
    token_pattern: str = TOKEN_FEED,
) -> str:
    """Append every (item event, payment leg) pair once, whichever side arrives first.

    Per batch: new item events pair with all legs seen so far plus the new
    legs, and the new legs pair with the item events seen before.  Pairs are
    written before the ledgers grow, and keyed against what is written, so a
    replayed batch neither misses nor repeats a pair.
    """
    nft_dir, leg_dir, trades_dir = f"{out_dir}/nft", f"{out_dir}/tokens", f"{out_dir}/trades"
    watched = F.col("contract").isin(config.lit("primary"), config.lit("reward"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ensure_checkpoint_dir(session)
        items = distinct_events(batch.where((F.col("side") == "nft") & watched).drop("side", "raw_amount"))
        legs = (
            distinct_events(batch.where(F.col("side") == "token").select(*[f.name for f in TOKEN_SCHEMA.fields]))
            .withColumn("amount_raw", raw_amount_decimal("raw_amount"))
            .drop("raw_amount")
        )
        old_items = read_parquet_if_exists(session, nft_dir)
        old_legs = read_parquet_if_exists(session, leg_dir)
        new_items = new_events_only(items, old_items).checkpoint()
        new_legs = new_events_only(legs, old_legs).checkpoint()
        all_legs = new_legs if old_legs is None else old_legs.unionByName(new_legs)
        pairs = build_matched_trades(Ledger(new_items, all_legs, config, deduplicated=True))
        if old_items is not None:
            pairs = pairs.unionByName(build_matched_trades(Ledger(old_items, new_legs, config, deduplicated=True)))
        pairs = pairs.withColumn("block_date", F.to_date("block_time"))
        done = read_parquet_if_exists(session, trades_dir)
        if done is not None:
            pairs = pairs.join(done.select("tx", "nft_log_index", "leg_log_index"), ["tx", "nft_log_index", "leg_log_index"], "left_anti")
        pairs.write.mode("append").partitionBy("block_date").parquet(trades_dir)
        write_by_date(new_items, nft_dir, mode="append")
        write_by_date(new_legs, leg_dir, mode="append")

    nft = _tagged(read_feed(spark, feed_dir, nft_pattern, NFT_SCHEMA), "nft")
    tokens = _tagged(read_feed(spark, feed_dir, token_pattern, TOKEN_SCHEMA), "token")
    run_available(nft.unionByName(tokens), handle, f"{out_dir}/_checkpoint")
    return trades_dir


def stream_trade_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    config, _ = registry_config(spark, data_dir)
    out = new_run_dir(spark, "stream_trade_matching")
    path = stream_trades(spark, data_dir, out, config, "nft_transfers.parquet", "token_transfers.parquet")
    return spark.read.parquet(path).drop("block_date")


# --- donations ---------------------------------------------------------------


def stream_donors(
    spark: SparkSession, feed_dir: str, out_dir: str, config: LedgerConfig, pattern: str = TOKEN_FEED
) -> DataFrame:
    """Keep each donor's first and last gift, count, largest gift and total current; returns them."""
    is_donation = (F.col("contract") == config.lit("stablecoin")) & (F.col("recipient") == config.lit("treasury"))
    merge = {
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "donations": F.sum("donations"),
        "largest": F.max("largest"),
        "total": F.sum("total"),
    }
    donors = keyed_table(spark, f"{out_dir}/donors", ["sender"], merge)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        gifts = distinct_events(batch.where(is_donation))
        fresh = merge_batch(session, gifts, f"{out_dir}/donations", batch_id)
        legs = Ledger(fresh.drop("block_date"), fresh, config, deduplicated=True)
        amounts = legs.token_events(columns=["block_time", "sender", "amount"])
        deltas = amounts.groupBy("sender").agg(
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("last_time"),
            F.count(F.lit(1)).alias("donations"),
            F.max("amount").cast(MONEY).alias("largest"),
            F.sum("amount").cast(MONEY).alias("total"),
        )
        put_deltas(donors, deltas, batch_id)

    run_available(read_feed(spark, feed_dir, pattern, TOKEN_SCHEMA), handle, f"{out_dir}/_checkpoint")
    return donors.read("rows")


def stream_donation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    config, _ = registry_config(spark, data_dir)
    out = new_run_dir(spark, "stream_donation_totals")
    return stream_donors(spark, data_dir, out, config, "token_transfers.parquet").select(
        hex_text("sender").alias("wallet"), "first_time", "last_time", "donations", "largest", "total"
    )


# --- supply timeline ---------------------------------------------------------


def stream_supply(
    spark: SparkSession, feed_dir: str, out_dir: str, config: LedgerConfig, pattern: str = NFT_FEED
) -> str:
    """Keep the hourly supply report current.

    Two small tables carry the state: per-hour measures (additive) and each
    minter's first primary mint (a minimum).  After each batch the report is
    rebuilt from them, and only the days from the earliest changed hour on
    are rewritten, because a late row moves every later running total.
    """
    start = hour_ceiling(config.start)
    is_first_mint = (F.col("contract") == config.lit("primary")) & (F.col("sender") == config.lit("mint"))
    sums = {c: F.sum(c) for c in ("primary_minted", "burned", "reward_minted")}
    hours_table = keyed_table(spark, f"{out_dir}/hours", ["bucket"], sums)
    firsts_table = keyed_table(spark, f"{out_dir}/first_mints", ["wallet"], {"first_time": F.min("first_time")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = merge_batch(session, distinct_events(batch), f"{out_dir}/events", batch_id)
        put_deltas(hours_table, supply_measures(fresh, config), batch_id)
        firsts = fresh.where(is_first_mint).groupBy(F.col("recipient").alias("wallet")).agg(
            F.min("block_time").alias("first_time")
        )
        put_deltas(firsts_table, firsts, batch_id)
        changed = fresh.agg(F.min("block_time")).first()[0]
        if changed is None:
            return
        hours, first_mints = hours_table.read("rows"), firsts_table.read("rows")
        newcomers = (
            first_mints.where(F.col("first_time") >= utc_literal(start))
            .groupBy(hour_of("first_time").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("new_wallets"))
        )
        spine = hours.where(F.col("bucket") >= utc_literal(start)).select("bucket")
        report = supply_report(assemble_supply(spine, hours, newcomers))
        changed_day = F.to_date(utc_literal(changed))
        rows = report.withColumn("day", F.to_date("bucket")).where(F.col("day") >= changed_day)
        overwrite_partitions(rows, f"{out_dir}/report", "day")

    run_available(read_feed(spark, feed_dir, pattern, NFT_SCHEMA), handle, f"{out_dir}/_checkpoint")
    return f"{out_dir}/report"


def stream_supply_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    config, _ = registry_config(spark, data_dir)
    out = new_run_dir(spark, "stream_supply_timeline")
    path = stream_supply(spark, data_dir, out, config, "nft_transfers.parquet")
    return spark.read.parquet(path).drop("day").orderBy(F.desc("bucket"))
