"""Versioned tables: changes appear at once, a stopped writer leaves no trace, and folders stay few."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainbook.plans import ingest
from chainbook.sources import versions
from chainbook.sources.ledger import read_nft_transfers, read_token_transfers
from chainbook.sources.versions import VersionedTables
from chainbook.streaming.tables import keyed_table, put_deltas


def rows(df) -> list:
    return [] if df is None else sorted(map(str, df.collect()))


@pytest.mark.parametrize("stopped_at", ["quarantine", "version"])
@pytest.mark.parametrize("feed", ["nft_transfers", "token_transfers"])
def test_a_stopped_merge_leaves_the_tables_as_they_were(spark, data_root, monkeypatch, tmp_path, feed, stopped_at):
    read = read_nft_transfers if feed == "nft_transfers" else read_token_transfers
    raw = read(spark, os.path.join(data_root, "sf0.001", f"{feed}.parquet"))
    first, last = ingest.arrival_bounds(raw, 2)
    root = str(tmp_path / "tables")
    ingest.merge_arrivals(spark, raw, root, first)
    tables = ingest.versioned_ledger(spark, root)
    before = {name: rows(tables.read(name)) for name in ("ledger", "quarantine")}
    put = VersionedTables._put

    def stop_after(self, name, size, df):
        folder = put(self, name, size, df)
        if name == stopped_at:
            raise RuntimeError("stopped between two writes")
        return folder

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "_put", stop_after)
        if stopped_at == "version":
            patched.setattr(versions, "Version", lambda *_: 1 / 0)
        with pytest.raises((RuntimeError, ZeroDivisionError)):
            ingest.merge_arrivals(spark, raw, root, last)
    assert {name: rows(tables.read(name)) for name in before} == before
    for _ in range(2):
        ingest.merge_arrivals(spark, raw, root, last)
    clean = ingest.clean_nft_events if feed == "nft_transfers" else ingest.clean_token_events
    for name, expected in zip(before, clean(raw), strict=True):
        assert rows(tables.read(name).select(expected.columns)) == rows(expected)


def test_folders_stay_few_over_a_hundred_batches(spark, tmp_path, monkeypatch):
    table = keyed_table(spark, str(tmp_path), ["k"], {"n": F.sum("n"), "last": F.max("last")})
    put, stops = VersionedTables._put, iter([20, 63])
    stop = next(stops)
    for batch in range(100):
        deltas = spark.range(3).select((F.col("id") + batch % 2).alias("k"), F.lit(1).cast("long").alias("n"), F.lit(batch).alias("last"))
        if batch == stop:
            # Stopped while it merges folders, or just before: the batch is taken again.
            stop = next(stops, None)
            with monkeypatch.context() as patched:
                patched.setattr(VersionedTables, "_put", lambda self, name, size, df: put(self, name, size, df) if size == 0 and batch == 63 else 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    put_deltas(table, deltas, batch)
        put_deltas(table, deltas, batch)
    put_deltas(table, deltas, batch)
    assert len(table.latest().tables["rows"]) <= 3 * versions.MERGED_AT_ONCE
    assert sorted(map(tuple, table.read("rows").collect())) == [(0, 50, 98), (1, 100, 99), (2, 100, 99), (3, 50, 99)]
