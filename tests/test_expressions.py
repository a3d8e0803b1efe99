"""Exact amount arithmetic, address text and time buckets."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainbook.functions.addresses import address_literal, clean_hex, hex_text
from chainbook.functions.amounts import exact_signed_tokens, negated, raw_amount_decimal, rounded_ratio, scaled_amount
from chainbook.functions.timeparts import day_of, hour_of


def expected_ratio(a: int, b: int, digits: int, factor: int) -> Decimal | None:
    if b == 0:
        return None
    exact = Decimal(factor * a) / Decimal(b)
    q = Decimal(1).scaleb(-digits)
    magnitude = (abs(Decimal(factor * a)) / abs(Decimal(b))).quantize(q, rounding=ROUND_HALF_UP)
    return -magnitude if exact < 0 and magnitude != 0 else magnitude


pairs = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**12), 10**12)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_rounded_ratio_matches_decimal_half_up(spark, values):
    df = spark.createDataFrame(values, "a long, b long")
    got = df.select("a", "b", rounded_ratio("a", "b", 3, factor=100).alias("r")).collect()
    for row in got:
        assert row["r"] == expected_ratio(row["a"], row["b"], 3, 100), (row["a"], row["b"])


def test_rounded_ratio_rounds_once(spark):
    # 0.0004999996 must round to 0.000, not via 0.000500 to 0.001.
    df = spark.createDataFrame([(4999996, 10**10)], "a long, b long")
    assert df.select(rounded_ratio("a", "b", 3)).first()[0] == Decimal("0.000")


def test_exact_halves_round_up(spark):
    df = spark.createDataFrame([(1, 16), (-1, 16), (5, 2000)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 3)).collect()]
    assert got == [Decimal("0.063"), Decimal("-0.063"), Decimal("0.003")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 10**38 - 1), min_size=1, max_size=30))
def test_scaled_amount_rounds_half_up_to_six_places(spark, raws):
    df = spark.createDataFrame([(str(r),) for r in raws], "raw string")
    got = df.select(scaled_amount(raw_amount_decimal("raw")).alias("a")).collect()
    for raw, row in zip(raws, got):
        want = (Decimal(raw) / Decimal(10**18)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert row["a"] == want


def test_raw_amounts_outside_38_digits_are_null(spark):
    # Made-up amounts: a 39-digit value, signs, blanks and an empty string.
    df = spark.createDataFrame([("1" * 38,), ("1" * 39,), ("-5",), (" 5",), ("",), (None,), ("007",)], "raw string")
    got = [r[0] for r in df.select(raw_amount_decimal("raw")).collect()]
    assert got == [Decimal("1" * 38), None, None, None, None, None, Decimal(7)]


def test_address_spellings():
    plain = "ab" * 20
    for spelled in (plain, "0x" + plain, "0X" + plain.upper(), "  0x" + plain + " "):
        assert clean_hex(spelled) == plain


def test_hex_text_is_prefixed_lowercase(spark):
    df = spark.range(1).select(address_literal("0xABCDEF" + "0" * 34).alias("a"))
    assert df.select(hex_text("a")).first()[0] == "0xabcdef" + "0" * 34


def test_time_buckets_ignore_the_session_zone(spark):
    df = spark.sql("select timestamp_ntz'2024-03-10 02:30:15' as t")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(hour_of("t"), day_of("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(got) == (datetime(2024, 3, 10, 2, 0), datetime(2024, 3, 10).date())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(10**38) + 1, 10**38 - 1), min_size=1, max_size=30))
def test_exact_tokens_place_the_point_without_rounding(spark, raws):
    edges = [0, 1, 10**17, 10**18 - 1, 10**18, 837628972407733994568, 10**20 - 1, 10**20, 10**38 - 1]
    edges += [12345678901234567890123456789012345678]
    values = raws + edges + [-v for v in edges]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "raw decimal(38,0)")
    got = df.select(exact_signed_tokens(F.col("raw")).alias("t"), negated(F.col("raw")).alias("n")).collect()
    for raw, row in zip(values, got):
        assert row["t"] == Decimal(raw).scaleb(-18, Context(prec=50)), raw
        assert row["n"] == -raw, raw
