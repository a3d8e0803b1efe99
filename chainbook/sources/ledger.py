"""The two transfer logs with their configuration, and event-level access to them."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.config import LedgerConfig
from chainbook.functions.amounts import raw_amount_decimal, scaled_amount
from chainbook.functions.timeparts import utc_literal
from chainbook.sources.registry import clean_registry, config_from_registry, read_registry
from chainbook.sources.schemas import EVENT_KEY, NFT_SCHEMA, TOKEN_SCHEMA

# Item events up to which the hashes of their transactions go to all tasks, about 50 MB.
BROADCAST_EVENTS = 1 << 20


def read_nft_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The raw NFT transfer feed, read with its declared schema."""
    return spark.read.schema(NFT_SCHEMA).parquet(path)


def read_token_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment-leg feed, read with its declared schema."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def _read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    from chainbook.session import read_parquet_if_exists

    return read_parquet_if_exists(spark, path)


class Ledger:
    """Both logs, the configuration and, optionally, the cleaned registry.

    The raw feeds repeat some deliveries as exact copies.  ``nft_events`` and
    ``token_events`` filter and prune first and then collapse copies by the
    event key ``(tx_hash, log_index)``, so the deduplicating shuffle only
    carries the rows and columns a report needs.  A ledger built from the
    clean tables (already one row per event) skips that shuffle.
    """

    def __init__(
        self,
        nft: DataFrame,
        tokens: DataFrame,
        config: LedgerConfig,
        registry: DataFrame | None = None,
        deduplicated: bool = False,
    ) -> None:
        self.nft = nft
        self.tokens = tokens
        self.config = config
        self.registry = registry
        self.deduplicated = deduplicated

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: LedgerConfig | None = None,
        **config_options,
    ) -> "Ledger":
        """Read ``nft_transfers``, ``token_transfers`` and ``known_addresses`` from a folder."""
        nft = read_nft_transfers(spark, os.path.join(data_dir, "nft_transfers.parquet"))
        tokens = read_token_transfers(spark, os.path.join(data_dir, "token_transfers.parquet"))
        registry = read_registry(spark, os.path.join(data_dir, "known_addresses.parquet"))
        clean, _ = clean_registry(registry)
        if config is None:
            config = config_from_registry(clean, **config_options)
        elif config_options:
            config = config.with_options(**config_options)
        return cls(nft, tokens, config, registry=clean)

    @classmethod
    def from_clean(
        cls,
        spark: SparkSession,
        nft_dir: str,
        token_dir: str,
        config: LedgerConfig,
        registry: DataFrame | None = None,
    ) -> "Ledger":
        """Read the tables written by the ingest jobs: one row per event.

        Each folder holds ``ledger`` and ``quarantine``.  Quarantined events
        still count where the reports count them (an event without a quantity
        is still an event, a leg without a usable amount still pairs), so both
        are read, the quarantined legs with a NULL ``amount_raw``.
        """
        nft_cols = [f.name for f in NFT_SCHEMA.fields]
        nft = spark.read.parquet(f"{nft_dir}/ledger").select(*nft_cols)
        held = _read_optional(spark, f"{nft_dir}/quarantine")
        if held is not None:
            nft = nft.unionByName(held.select(*nft_cols))
        leg_cols = [f.name for f in TOKEN_SCHEMA.fields if f.name != "raw_amount"]
        tokens = spark.read.parquet(f"{token_dir}/ledger").select(*leg_cols, "amount_raw")
        held = _read_optional(spark, f"{token_dir}/quarantine")
        if held is not None:
            tokens = tokens.unionByName(held.select(*leg_cols, F.lit(None).cast("decimal(38,0)").alias("amount_raw")))
        return cls(nft, tokens, config, registry=registry, deduplicated=True)

    def lit(self, role: str) -> Column:
        return self.config.lit(role)

    def paired_with(self, items: DataFrame) -> "Ledger":
        """This ledger with only those payment legs that can belong to transactions of ``items``.

        ``items`` are rows of the item log.  A transaction's events share its block, so legs outside
        the blocks' time span are never read.  If there are few items, their transactions'
        hashes go to all tasks, and other legs are dropped before any shuffle.  Beyond
        that, legs of other transactions remain; the join on ``tx_hash`` drops them.
        The items are counted when this is called.
        """
        n, first, last = items.agg(F.count("*"), F.min("block_time"), F.max("block_time")).first()
        legs = self.tokens
        if n:
            legs = legs.where(F.col("block_time").between(utc_literal(first), utc_literal(last)))
        if n <= BROADCAST_EVENTS:
            # Two hashes in one 64-bit key only let a needless leg through.
            wanted = F.broadcast(items.select(F.xxhash64("tx_hash").alias("wanted")))
            legs = legs.join(wanted, F.xxhash64(legs["tx_hash"]) == wanted["wanted"], "left_semi")
        return Ledger(self.nft, legs, self.config, self.registry, self.deduplicated)

    def _events(
        self,
        df: DataFrame,
        where: Column | None,
        columns: Iterable[str] | None,
        by_tx: bool = False,
    ) -> DataFrame:
        """Filter, prune, then collapse repeated deliveries.

        The feeds promise that rows sharing ``(tx_hash, log_index)`` are exact
        copies, so a ``distinct`` over the pruned columns keeps one row per
        event.  It plans as a hash aggregate with map-side combining, where a
        keyed ``dropDuplicates`` would sort every row (it has to carry binary
        columns through ``first()``).  The ingest jobs, which must guarantee
        one row per key whatever the feed sends, deduplicate by key instead.

        ``by_tx`` hash-partitions by ``tx_hash`` first.  The deduplication,
        any per-transaction aggregate and a join on ``tx_hash`` then all reuse
        that one exchange.  One transaction's events are bounded by the block
        gas limit, so no ``tx_hash`` partition can grow with the data.
        """
        if where is not None:
            df = df.where(where)
        if columns is not None:
            wanted = list(dict.fromkeys([*EVENT_KEY, *columns]))
            df = df.select(*wanted)
        if by_tx:
            df = df.repartition("tx_hash")
        return df if self.deduplicated else df.distinct()

    def nft_events(
        self, where: Column | None = None, columns: Iterable[str] | None = None, by_tx: bool = False
    ) -> DataFrame:
        """Distinct NFT events, filtered by ``where`` and pruned to ``columns`` (plus the key)."""
        return self._events(self.nft, where, columns, by_tx)

    def token_events(
        self, where: Column | None = None, columns: Iterable[str] | None = None, by_tx: bool = False
    ) -> DataFrame:
        """Distinct payment legs with ``amount_raw`` (exact integer or NULL) and ``amount``.

        ``amount`` is ``amount_raw`` x 10^-18 rounded half-up to 6 places; it is
        NULL when the raw amount is NULL or longer than 38 digits.
        """
        has_raw_text = "raw_amount" in self.tokens.columns
        source_cols = None
        if columns is not None:
            source_cols = [c for c in columns if c not in ("amount", "amount_raw")]
            source_cols.append("raw_amount" if has_raw_text else "amount_raw")
        legs = self._events(self.tokens, where, source_cols, by_tx)
        if has_raw_text:
            legs = legs.withColumn("amount_raw", raw_amount_decimal("raw_amount"))
        legs = legs.withColumn("amount", scaled_amount("amount_raw", self.config.token_decimals))
        if columns is not None:
            legs = legs.select(*dict.fromkeys([*EVENT_KEY, *columns]))
        return legs
