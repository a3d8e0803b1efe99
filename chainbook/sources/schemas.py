"""Declared schemas of the raw feeds and the clean ledgers."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT38 = DecimalType(38, 0)

# One row per single-item transfer event of a multi-token collection.
NFT_SCHEMA = StructType(
    [
        StructField("block_time", TimestampNTZType()),
        StructField("block_number", LongType()),
        StructField("tx_hash", BinaryType()),
        StructField("log_index", LongType()),
        StructField("contract", BinaryType()),
        StructField("operator", BinaryType()),
        StructField("sender", BinaryType()),
        StructField("recipient", BinaryType()),
        StructField("token_id", INT38),
        StructField("quantity", INT38),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# One row per fungible-token transfer (a payment leg); the amount is raw text.
TOKEN_SCHEMA = StructType(
    [
        StructField("block_time", TimestampNTZType()),
        StructField("block_number", LongType()),
        StructField("tx_hash", BinaryType()),
        StructField("log_index", LongType()),
        StructField("contract", BinaryType()),
        StructField("sender", BinaryType()),
        StructField("recipient", BinaryType()),
        StructField("raw_amount", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# The clean NFT ledger: the feed's columns plus the block date it is partitioned by.
CLEAN_NFT_SCHEMA = StructType(NFT_SCHEMA.fields + [StructField("block_date", DateType())])

# The clean payment-leg ledger: the amount parsed to an exact 38-digit integer.
CLEAN_TOKEN_SCHEMA = StructType(
    [f for f in TOKEN_SCHEMA.fields if f.name not in ("raw_amount", "ingested_at")]
    + [
        StructField("amount_raw", INT38),
        StructField("ingested_at", TimestampNTZType()),
        StructField("block_date", DateType()),
    ]
)

# The hand-kept registry of configured addresses.
REGISTRY_SCHEMA = StructType(
    [
        StructField("address", StringType()),
        StructField("role", StringType()),
        StructField("label", StringType()),
        StructField("decimals", IntegerType()),
        StructField("listed_at", TimestampNTZType()),
    ]
)

EVENT_KEY = ["tx_hash", "log_index"]
