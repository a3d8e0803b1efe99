"""DuckDB statements that restate some reports in plain join-and-window SQL.

They are independent cross-checks of the Spark plans: each runs over the raw
tables registered as views named ``nft_transfers``, ``token_transfers`` and
``known_addresses`` and returns the same columns as the Spark report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "ledger_views"


def names() -> list[str]:
    """Reports that have a cross-check statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The full DuckDB statement for report ``name``: shared views, then the report."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
