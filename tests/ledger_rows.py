"""A tiny hand-built ledger with worked answers, and helpers to vary it.

Addresses are made up for the tests: ``addr(i)`` is ``i`` as a 20-byte
big-endian integer.  Wallets a..d are 1..4; the collections, tokens and
system addresses have their own numbers below.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from chainbook.config import LedgerConfig
from chainbook.sources.ledger import Ledger
from chainbook.sources.schemas import NFT_SCHEMA, TOKEN_SCHEMA


def addr(i: int) -> bytes:
    return i.to_bytes(20, "big")


def tx(i: int) -> bytes:
    return i.to_bytes(32, "big")


def text(b: bytes) -> str:
    return "0x" + b.hex()


A, B, C, D = addr(1), addr(2), addr(3), addr(4)
ZERO, DEAD = addr(0), addr(0xDEAD)
PRIMARY, REWARD, OTHER_NFT = addr(101), addr(102), addr(103)
USD, OTH = addr(104), addr(105)
GAME, TREASURY, MARKET = addr(106), addr(107), addr(108)

CONFIG = LedgerConfig(
    primary=PRIMARY.hex(),
    reward=REWARD.hex(),
    stablecoin=USD.hex(),
    treasury=TREASURY.hex(),
    game_operator=GAME.hex(),
    mint=ZERO.hex(),
    burn=DEAD.hex(),
    start=datetime(2024, 1, 1, 10, 0),
    top_n=2,
)


def at(hhmm: str) -> datetime:
    h, m = hhmm.split(":")
    return datetime(2024, 1, 1, int(h), int(m))


# (tx, log_index, time, contract, operator, sender, recipient, quantity)
NFT_ROWS = [
    (1, 0, "09:10", PRIMARY, A, ZERO, A, 10),
    (2, 0, "10:05", PRIMARY, A, ZERO, A, 5),
    (3, 0, "10:20", PRIMARY, B, ZERO, B, 20),
    (4, 0, "11:00", PRIMARY, GAME, A, DEAD, 4),
    (4, 1, "11:00", REWARD, GAME, ZERO, A, 6),
    (5, 0, "11:30", PRIMARY, GAME, B, DEAD, 5),
    (5, 1, "11:30", REWARD, GAME, ZERO, B, 2),
    (6, 0, "12:15", OTHER_NFT, C, C, D, 1),
    (7, 0, "14:00", PRIMARY, MARKET, B, C, 3),
    (8, 0, "14:10", PRIMARY, A, A, TREASURY, 2),
    (9, 0, "14:20", REWARD, MARKET, A, C, 2),
    (10, 0, "14:30", PRIMARY, A, A, DEAD, 1),
    (11, 0, "14:40", REWARD, A, ZERO, A, 1),
]

# (tx, log_index, contract, sender, recipient, amount in whole tokens)
TOKEN_ROWS = [
    (7, 1, USD, C, B, "9"),
    (7, 2, OTH, C, MARKET, "1"),
    (9, 1, USD, C, A, "5"),
    (12, 0, USD, A, TREASURY, "1.0000004"),
    (13, 0, USD, A, TREASURY, "2.0000004"),
    (14, 0, USD, B, TREASURY, "9"),
    (15, 0, OTH, D, TREASURY, "50"),
]


def base_units(amount: str) -> str:
    return str(int(Decimal(amount) * Decimal(10) ** 18))


def nft_frame(spark, rows=NFT_ROWS):
    data = [
        (at(t), 1000 + i, tx(h), li, c, op, s, r, Decimal(0), None if q is None else Decimal(q), at(t))
        for i, (h, li, t, c, op, s, r, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, NFT_SCHEMA)


def token_frame(spark, rows=TOKEN_ROWS, raw=None):
    data = []
    for i, (h, li, c, s, r, amount) in enumerate(rows):
        value = raw[i] if raw and i in raw else base_units(amount)
        data.append((at("14:00"), 2000 + i, tx(h), li, c, s, r, value, at("14:00")))
    return spark.createDataFrame(data, TOKEN_SCHEMA)


def ledger(spark, nft_rows=NFT_ROWS, token_rows=TOKEN_ROWS, config=CONFIG, **options) -> Ledger:
    cfg = config.with_options(**options) if options else config
    return Ledger(nft_frame(spark, nft_rows), token_frame(spark, token_rows), cfg)
