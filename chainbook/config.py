"""Report configuration: the addresses and constants the reports are built around."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column

from chainbook.functions.addresses import address_literal, clean_hex

# The all-zero address sends mints; the 0x...dead address receives burns.
MINT_ADDRESS = "0000000000000000000000000000000000000000"
BURN_ADDRESS = "000000000000000000000000000000000000dead"

# First hour of the hourly supply timeline.
DEFAULT_START = datetime(2024, 9, 26, 15, 0)

# Named holders in the holder distribution; the rest form one "Others" row.
DEFAULT_TOP_N = 15

# Roles that must resolve to exactly one address in the registry.
REQUIRED_ROLES = ("mint", "burn", "primary", "reward", "stablecoin", "treasury", "game_operator")


@dataclass(frozen=True)
class LedgerConfig:
    """Addresses (40 lowercase hex digits, no prefix) and report parameters.

    ``primary`` is the main collection, ``reward`` the collection the game pays
    out, ``stablecoin`` the dollar token, ``treasury`` the donation wallet and
    ``game_operator`` the contract whose burns count as bets.
    """

    primary: str
    reward: str
    stablecoin: str
    treasury: str
    game_operator: str
    mint: str = MINT_ADDRESS
    burn: str = BURN_ADDRESS
    start: datetime = DEFAULT_START
    top_n: int = DEFAULT_TOP_N
    token_decimals: int = 18
    marketplaces: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        for role in REQUIRED_ROLES:
            object.__setattr__(self, role, clean_hex(getattr(self, role)))
        object.__setattr__(self, "marketplaces", tuple(clean_hex(m) for m in self.marketplaces))

    def lit(self, role: str) -> Column:
        """The configured address of ``role`` as a binary literal."""
        return address_literal(getattr(self, role))

    def with_options(self, **changes) -> "LedgerConfig":
        return replace(self, **changes)
