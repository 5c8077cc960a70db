"""Profits, selling habits, shared owners and cohorts, on small rows worked out by
hand or by brute force. Symbols and accounts are made up for the test."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tradeledger.operators.activity import new_entrant_cohorts
from tradeledger.operators.positions import repaired_positions

POSITION = "date int, symbol string, accountId bigint, heldShares double, netCashOut decimal(38,7), netCashIn decimal(38,7)"
LEG = "date int, symbol string, accountId bigint, nTradeShares double, cashOut decimal(36,7), cashIn decimal(36,7)"
HOLDING = "date int, symbol string, accountId bigint, nHeldShares double"
PRICE = "date int, symbol string, close_price_adjusted double"


def test_repaired_positions_dip_below_zero_twice(spark):
    held = {13980105: None, 13980106: 10.0, 13980107: -5.0, 13980108: 3.0, 13980109: -7.5004, 13980110: 0.0}
    rows = [(d, "A", 1, h, Decimal(0), Decimal(0)) for d, h in held.items()]
    rows += [(13980106, "A", None, -2.0, None, None), (13980107, "A", None, 5.0, None, None)]
    found = {(r.accountId, r.date): (r.receivedShares, r.heldShares)
             for r in repaired_positions(spark.createDataFrame(rows, POSITION)).collect()}
    assert found == {
        (1, 13980105): (0, None), (1, 13980106): (0, 10), (1, 13980107): (5, 0), (1, 13980108): (5, 8),
        (1, 13980109): (7.5, 0), (1, 13980110): (7.5, 7.5), (None, 13980106): (2, 0), (None, 13980107): (2, 7)}


def plain_disposition(holdings, legs, prices):
    """Every selling day of every account against all symbols it had bought before."""
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for account, day in {(a, d) for d, _, a, n, _, _ in legs if a is not None and n < 0}:
        for symbol in {leg[1] for leg in legs}:
            moves = defaultdict(float)
            for d, s, a, n in [*holdings, *[leg[:4] for leg in legs]]:
                if (s, a) == (symbol, account) and d < day:
                    moves[d] += n
            bought = [(n, -paid) for d, s, a, n, _, paid in legs
                      if (s, a) == (symbol, account) and d < day and n > 0 and paid < 0]
            balance = lowest = 0.0
            for d in sorted(moves):
                balance += moves[d]
                lowest = min(lowest, balance)
            price = max((p for d, s, p in prices if (d, s) == (day, symbol)), default=None)
            if not bought or balance - lowest <= 0 or price is None:
                continue
            cost = float(sum(p for _, p in bought) * 10**7) / sum(n for n, _ in bought)
            sold = any(leg[:3] == (day, symbol, account) and leg[3] < 0 for leg in legs)
            if price != cost:
                counts[account][2 * (price < cost) + (not sold)] += 1
    return dict(counts)


def test_cohort_with_a_month_without_trades(spark):
    legs = [(13980203, 1, -10), (13980210, 1, 4), (13980220, 2, None), (13980405, 1, 6), (13980406, 3, 1),
            (13980301, 8, 5), (13980301, None, 5)]
    found = new_entrant_cohorts(
        spark.createDataFrame([(d, a, None if v is None else Decimal(v)) for d, a, v in legs],
                              "date int, accountId bigint, settlementValue decimal(36,7)"),
        spark.createDataFrame([(8,), (None,)], "accountId bigint"))
    assert sorted(tuple(map(int, r)) for r in found.collect()) == [
        (139802, 139802, 2, 2, 14), (139802, 139804, 2, 1, 6), (139804, 139804, 1, 1, 1)]
