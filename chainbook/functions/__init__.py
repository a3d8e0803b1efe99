"""Column expressions shared by every operator."""

from chainbook.functions.addresses import address_literal, hex_text, normalize_hex, tx_text
from chainbook.functions.amounts import (
    percent_text,
    raw_amount_decimal,
    rounded_ratio,
    scaled_amount,
    to_units,
)
from chainbook.functions.timeparts import day_of, hour_of

__all__ = [
    "address_literal",
    "hex_text",
    "normalize_hex",
    "tx_text",
    "percent_text",
    "raw_amount_decimal",
    "rounded_ratio",
    "scaled_amount",
    "to_units",
    "day_of",
    "hour_of",
]
