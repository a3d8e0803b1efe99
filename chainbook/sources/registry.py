"""The hand-kept address registry: read, clean, validate and turn into a config."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainbook.config import DEFAULT_START, DEFAULT_TOP_N, REQUIRED_ROLES, LedgerConfig
from chainbook.functions.addresses import normalize_hex
from chainbook.sources.schemas import REGISTRY_SCHEMA


class RegistryError(ValueError):
    """The registry lacks a required role or gives one role several addresses."""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def clean_registry(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise spellings and merge repeated entries.

    Returns ``(clean, rejected)``.  ``clean`` has one row per distinct
    ``(role, address)``, the address written ``0x`` + 40 lowercase hex digits,
    the trimmed label of the latest listing (ties: smallest label) and the
    largest known ``decimals``.  ``rejected`` keeps the entries whose address
    is not 40 hex digits or whose role is missing, with a ``reason``.
    """
    digits = normalize_hex("address")
    valid_address = F.coalesce(digits.rlike(r"^[0-9a-f]{40}$"), F.lit(False))
    role = F.lower(F.trim("role"))
    has_role = role.isNotNull() & (role != "")

    rejected = registry.where(~(valid_address & has_role)).withColumn(
        "reason",
        F.when(~has_role, F.lit("missing role")).otherwise(F.lit("invalid address")),
    )
    entries = registry.where(valid_address & has_role).select(
        role.alias("role"),
        F.concat(F.lit("0x"), digits).alias("address"),
        F.trim("label").alias("label"),
        "decimals",
        "listed_at",
    )
    same_entry = Window.partitionBy("role", "address")
    latest_first = same_entry.orderBy(F.desc_nulls_last("listed_at"), F.asc_nulls_last("label"))
    clean = (
        entries.withColumn("_order", F.row_number().over(latest_first))
        .withColumn("decimals", F.max("decimals").over(same_entry))
        .where(F.col("_order") == 1)
        .select("role", "address", "label", F.col("decimals").cast("int").alias("decimals"))
    )
    return clean, rejected


def required_addresses(clean: DataFrame) -> dict[str, str]:
    """Check that every required role has exactly one address and return them.

    Only the required roles are brought to the driver: at most a handful of
    rows, whatever the registry's size.
    """
    rows = (
        clean.where(F.col("role").isin(*REQUIRED_ROLES))
        .groupBy("role")
        .agg(F.sort_array(F.collect_set("address")).alias("addresses"))
        .collect()
    )
    found = {r["role"]: list(r["addresses"]) for r in rows}
    missing = [r for r in REQUIRED_ROLES if r not in found]
    doubled = {r: a for r, a in found.items() if len(a) > 1}
    if missing or doubled:
        raise RegistryError(f"registry roles missing: {missing}; with several addresses: {doubled}")
    return {role: addresses[0] for role, addresses in found.items()}


def config_from_registry(
    clean: DataFrame,
    start: datetime = DEFAULT_START,
    top_n: int = DEFAULT_TOP_N,
) -> LedgerConfig:
    """Build a :class:`LedgerConfig` from a cleaned registry (see :func:`clean_registry`)."""
    addresses = required_addresses(clean)
    return LedgerConfig(
        primary=addresses["primary"],
        reward=addresses["reward"],
        stablecoin=addresses["stablecoin"],
        treasury=addresses["treasury"],
        game_operator=addresses["game_operator"],
        mint=addresses["mint"],
        burn=addresses["burn"],
        start=start,
        top_n=top_n,
    )


def addresses_with_role(clean: DataFrame, role: str) -> DataFrame:
    """The binary addresses of one role, e.g. every marketplace, as column ``address``."""
    return (
        clean.where(F.col("role") == role)
        .select(F.unhex(F.substring("address", 3, 40)).alias("address"))
        .distinct()
    )
