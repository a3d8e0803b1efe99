"""The refresh job, and inputs that must stop a job instead of giving a wrong report."""

from __future__ import annotations

import os

import pytest
from ledger_rows import  text
from pyspark.sql import functions as F

from chainbook.plans import estimates, ingest
from chainbook.plans.common import load
from chainbook.sources.registry import RegistryError, clean_registry, config_from_registry, read_registry
from chainbook.sources.schemas import REGISTRY_SCHEMA


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_refresh_writes_every_report_as_computed_from_the_feeds(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    summary = {r.report: r for r in ingest.refresh_reports(spark, folder, str(tmp_path / "out")).collect()}
    assert set(summary) == set(ingest.REPORTS)
    found = load(spark, folder)
    for name, build in ingest.REPORTS.items():
        written = spark.read.parquet(summary[name].path)
        assert rows(written) == rows(build(found)) and summary[name].rows == written.count()


@pytest.fixture
def registry(spark, data_root):
    return read_registry(spark, os.path.join(data_root, "sf0.001", "known_addresses.parquet"))


def test_a_registry_without_a_required_role_is_rejected(registry):
    clean, _ = clean_registry(registry.where(F.lower(F.trim("role")) != "treasury"))
    with pytest.raises(RegistryError, match="treasury"):
        config_from_registry(clean)


def test_a_registry_with_two_addresses_for_one_role_is_rejected(spark, registry):
    # Made up: a second treasury.
    second = spark.createDataFrame([("0x" + "ab" * 20, "treasury", "other", None, None)], REGISTRY_SCHEMA)
    clean, _ = clean_registry(registry.union(second))
    with pytest.raises(RegistryError, match="treasury"):
        config_from_registry(clean)


def test_addresses_that_are_not_hex_are_set_aside_with_a_reason(spark, registry):
    # Made up: a mistyped address and one without a role.
    wrong = spark.createDataFrame([("0x12", "token", None, None, None), ("0x" + "cd" * 20, " ", None, None, None)], REGISTRY_SCHEMA)
    clean, rejected = clean_registry(registry.union(wrong))
    assert {r.reason for r in rejected.collect()} >= {"invalid address", "missing role"}
    config_from_registry(clean)


def test_price_quantiles_have_the_right_rank(spark, data_root):
    found = load(spark, os.path.join(data_root, "sf0.1"))
    pairs = estimates.matched_pairs(found.nft_events(columns=["block_time", "contract", "quantity"]), found.token_events())
    prices = pairs.where("amount <> 0 AND quantity <> 0").select(
        F.concat(F.lit("0x"), F.lower(F.hex("contract"))).alias("contract"),
        F.to_date("block_time").alias("day"),
        (F.col("amount").cast("double") / F.col("quantity").cast("double")).alias("price"),
    )
    report = estimates.build_approx_unit_price_quantiles(found)
    ranks = prices.join(report, ["contract", "day"]).groupBy("contract", "day").agg(
        F.first("pairs").alias("pairs"),
        F.count("*").alias("n"),
        *[F.count_if(F.col("price") < F.col(q)).alias(f"below_{q}") for q in ("p50", "p90")],
        *[F.count_if(F.col("price") <= F.col(q)).alias(f"up_to_{q}") for q in ("p50", "p90")],
    ).collect()
    assert len(ranks) == report.count() > 0
    for r in ranks:
        assert r.pairs == r.n
        for q, share in (("p50", 0.5), ("p90", 0.9)):
            assert r[f"below_{q}"] <= share * r.n + 1 and r[f"up_to_{q}"] >= share * r.n - 1
