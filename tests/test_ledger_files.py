"""The files that ledger writes leave behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainbook.plans.ingest import write_by_date


def test_a_date_spread_over_many_tasks_gets_few_files(spark, tmp_path):
    events = spark.range(0, 900, 1, 16).select(
        F.concat(F.lit("0x"), F.hex("id")).alias("tx_hash"),
        F.lit(0).alias("log_index"),
        F.date_add(F.lit("2024-09-26").cast("date"), (F.col("id") % 3).cast("int")).alias("block_date"),
    )
    write_by_date(events, str(tmp_path / "ledger"))
    files = [len(list(day.glob("*.parquet"))) for day in (tmp_path / "ledger").glob("block_date=*")]
    assert files == [1, 1, 1]
    assert spark.read.parquet(str(tmp_path / "ledger")).distinct().count() == 900
