"""Streaming jobs that stop between two writes and are started again."""

from __future__ import annotations

import os

import pytest

from chainbook.plans import supply
from chainbook.streaming import jobs


def test_time_bounds_do_not_move_with_the_session_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    in_utc = supply.supply_timeline(spark, folder).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert supply.supply_timeline(spark, folder).count() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
