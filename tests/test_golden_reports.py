"""The five reports on a hand-built ledger whose answers are worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal, localcontext

from ledger_rows import (
    A,
    B,
    C,
    CONFIG,
    DEAD,
    MARKET,
    NFT_ROWS,
    PRIMARY,
    REWARD,
    TOKEN_ROWS,
    USD,
    ZERO,
    at,
    ledger,
    text,
)
from chainbook.plans.game import build_game_leaderboard
from chainbook.plans.holders import build_holder_distribution
from chainbook.plans.supply import build_supply_timeline
from chainbook.plans.trading import build_trader_leaderboard


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_supply_timeline(spark):
    got = rows(build_supply_timeline(ledger(spark)))
    assert got == [
        (at("14:00"), 0, 1, Decimal(0), Decimal(15), Decimal(9), "1.667:1"),
        (at("12:00"), 0, 1, Decimal(0), Decimal(16), Decimal(8), "2.000:1"),
        (at("11:00"), 0, 1, Decimal(0), Decimal(16), Decimal(8), "2.000:1"),
        (at("10:00"), 1, 1, Decimal(25), Decimal(25), Decimal(0), None),
    ]


def test_trader_leaderboard(spark):
    got = rows(build_trader_leaderboard(ledger(spark)))
    none3 = (None, None, None)
    assert got == [
        (text(C), 1, Decimal(6), Decimal("10.000000"), *none3, 1, Decimal(2), Decimal("5.000000"), *none3),
        (text(A), *none3, *none3, *none3, 1, Decimal(2), Decimal("5.000000")),
        (text(B), *none3, 1, Decimal(6), Decimal("10.000000"), *none3, *none3),
    ]


def test_holder_distribution(spark):
    got = rows(build_holder_distribution(ledger(spark)))
    assert got == [
        ("Others", Decimal(13), "37.143%"),
        (text(B), Decimal(12), "34.286%"),
        (text(DEAD), Decimal(10), "28.571%"),
    ]


def test_game_leaderboard(spark):
    got = rows(build_game_leaderboard(ledger(spark)))
    assert got == [(text(A), Decimal(4), Decimal(7), Decimal(3), 7.5, "175.00", 1, 2)]


# --- one change to the golden ledger each -------------------------------------


def test_burning_the_reward_collection_leaves_the_timeline(spark):
    extra = NFT_ROWS + [(20, 0, "14:50", REWARD, A, A, DEAD, 1)]
    assert rows(build_supply_timeline(ledger(spark, nft_rows=extra))) == rows(build_supply_timeline(ledger(spark)))


def test_return_to_mint_address_zeroes_the_total(spark):
    extra = NFT_ROWS + [(20, 0, "14:50", PRIMARY, A, A, ZERO, 1)]
    assert rows(build_supply_timeline(ledger(spark, nft_rows=extra))) == rows(build_supply_timeline(ledger(spark)))
    dist = rows(build_holder_distribution(ledger(spark, nft_rows=extra)))
    assert all(share is None for _, _, share in dist)
    assert sum(b for _, b, _ in dist) == 0


def test_others_row_stays_when_everyone_is_named(spark):
    got = rows(build_holder_distribution(ledger(spark, top_n=15)))
    assert len(got) == 6
    assert got[-1] == ("Others", None, None)


def test_allocated_pairing_counts_payments_once(spark):
    got = rows(build_trader_leaderboard(ledger(spark), mode="allocated"))
    assert got[0][:4] == (text(C), 1, Decimal(3), Decimal("10.000000"))


def test_stablecoin_pairing_ignores_other_tokens(spark):
    got = rows(build_trader_leaderboard(ledger(spark), stablecoin_only=True))
    assert got[0][:4] == (text(C), 1, Decimal(3), Decimal("9.000000"))


def test_ties_are_broken_by_wallet(spark):
    extra = NFT_ROWS + [(20, 0, "14:50", PRIMARY, B, B, A, 2)]
    got = rows(build_holder_distribution(ledger(spark, nft_rows=extra)))
    assert [w for w, _, _ in got[:3]] == ["Others", text(A), text(B)]
    assert got[1][1] == got[2][1] == Decimal(10)


def test_no_reward_trade_empties_the_game_report(spark):
    legs = [r for r in TOKEN_ROWS if r[0] != 9]
    assert rows(build_game_leaderboard(ledger(spark, token_rows=legs))) == []


def test_price_uses_the_lowest_leg(spark):
    legs = TOKEN_ROWS + [(9, 2, USD, C, A, "1")]
    assert rows(build_game_leaderboard(ledger(spark, token_rows=legs)))[0][4] == 7.5


def test_break_even_players_stay_out(spark):
    extra = NFT_ROWS + [(20, 0, "14:50", REWARD, MARKET, ZERO, B, 3)]
    got = rows(build_game_leaderboard(ledger(spark, nft_rows=extra)))
    assert [r[0] for r in got] == [text(A)]



def test_ratio_rounds_half_up_once(spark):
    items = [(1, 0, "11:00", PRIMARY, A, ZERO, A, 1), (2, 0, "11:10", REWARD, A, ZERO, A, 16)]
    got = rows(build_supply_timeline(ledger(spark, nft_rows=items, token_rows=[])))
    assert got == [(at("11:00"), 1, 1, Decimal(1), Decimal(1), Decimal(16), "0.063:1")]


def test_config_accepts_prefixed_and_upper_case_addresses(spark):
    spelled = CONFIG.with_options(primary="0X" + PRIMARY.hex().upper(), reward="  0x" + REWARD.hex() + " ")
    assert rows(build_holder_distribution(ledger(spark, config=spelled))) == rows(
        build_holder_distribution(ledger(spark))
    )


def test_repeated_deliveries_count_once(spark):
    doubled = NFT_ROWS + NFT_ROWS[:5]
    assert rows(build_supply_timeline(ledger(spark, nft_rows=doubled))) == rows(build_supply_timeline(ledger(spark)))
    assert rows(build_holder_distribution(ledger(spark, nft_rows=doubled))) == rows(
        build_holder_distribution(ledger(spark))
    )


def test_start_that_is_not_on_the_hour_rounds_up(spark):
    later = ledger(spark, start=datetime(2024, 1, 1, 10, 30))
    assert [r[0] for r in rows(build_supply_timeline(later))] == [at("14:00"), at("12:00"), at("11:00")]


def test_token_balances_keep_every_digit_of_long_amounts(spark):
    from ledger_rows import nft_frame, token_frame

    from chainbook.plans.activity import build_token_balances
    from chainbook.sources.ledger import Ledger

    # Made-up 38-digit amounts, longer than Spark's 34-digit negation keeps.
    long_amount = "12345678901234567890123456789012345678"
    tokens = token_frame(spark, raw={0: long_amount, 1: "9" * 38})
    got = {(r.contract, r.wallet): r for r in build_token_balances(Ledger(nft_frame(spark), tokens, CONFIG)).collect()}
    payer = got[(text(USD), text(C))]
    assert payer.sent == Decimal("12345678901234567895.123456789012345678")
    assert payer.balance == payer.sent.copy_negate()
    assert got[(text(USD), text(B))].received == Decimal("12345678901234567890.123456789012345678")
    per_token = {}
    with localcontext(prec=60):
        for (contract, _), r in got.items():
            per_token[contract] = per_token.get(contract, 0) + r.balance
    assert set(per_token.values()) == {0}
