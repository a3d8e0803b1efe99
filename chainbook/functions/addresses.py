"""Addresses and transaction hashes: raw bytes inside, ``0x`` + lowercase hex outside."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX40 = re.compile(r"^[0-9a-f]{40}$")


def clean_hex(text: str) -> str:
    """Normalise a hand-typed address: trim, drop a ``0x`` prefix, lowercase.

    Raises ``ValueError`` unless exactly 40 hex digits remain.
    """
    value = text.strip()
    if value[:2] in ("0x", "0X"):
        value = value[2:]
    value = value.lower()
    if not _HEX40.match(value):
        raise ValueError(f"not a 20-byte hex address: {text!r}")
    return value


def address_literal(text: str) -> Column:
    """A binary literal for an address given as text, with or without ``0x``."""
    return F.lit(bytes.fromhex(clean_hex(text)))


def normalize_hex(col: Column | str) -> Column:
    """Spark-side twin of :func:`clean_hex`: trimmed, prefix-free, lowercase text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.trim(c), r"^0[xX]", ""))


def hex_text(col: Column | str) -> Column:
    """Binary address or hash rendered as ``0x`` + lowercase hex digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


tx_text = hex_text
