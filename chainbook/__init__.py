"""Spark analytics for token transfer ledgers.

The package turns two decoded transfer logs (multi-token item transfers and
fungible-token payment legs) plus a hand-kept address registry into supply,
holder, trading, donation and game reports.  Every report is a lazy
DataFrame built from built-in Spark expressions, so Catalyst can push filters
into the Parquet scans and the work spreads over the cluster.

Layout:

* ``functions``  - column expressions: addresses, amounts, exact rounding, time buckets
* ``sources``    - declared schemas, readers, the address registry and the ``Ledger``
* ``operators``  - reusable DataFrame operators (flows, trades, rankings, series)
* ``plans``      - the reports and jobs, each runnable as ``f(spark, data_dir)``
* ``streaming``  - incremental and streaming versions of the ingest and report jobs
"""

from chainbook.config import LedgerConfig
from chainbook.sources.ledger import Ledger

__all__ = ["LedgerConfig", "Ledger"]
