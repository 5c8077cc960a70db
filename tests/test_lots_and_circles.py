"""Sales matched with purchases, trading circles and restated balances, by brute force
and by hand. Accounts and symbols are made up for the test."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tradeledger.operators.circles import circular_trading_groups
from tradeledger.operators.lots import matched_lots
from tradeledger.operators.restatements import restated_month_end_balances

LEG = "date int, symbol string, accountId bigint, nTradeShares double, cashOut decimal(36,7), cashIn decimal(36,7)"
HOLDING = "date int, symbol string, accountId bigint, nHeldShares double"
TRADE = "date int, symbol string, buyerAccountId bigint, sellerAccountId bigint, nTradeShares bigint"
DAYS = [13980105, 13980106, 13980110, 13980201, 13980202, 13980305, 13980306]


def queue_of_lots(holdings, legs):
    """Serve every sale from a plain queue of the lots bought so far."""
    lots, found = defaultdict(list), defaultdict(lambda: [0.0, 0.0, None])
    for _, symbol, account, n in holdings:
        if account is not None and n is not None and n > 0:
            lots[account, symbol].append([None, n, n, None])
    days = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for date, symbol, account, n, out, paid in legs:
        if account is not None and n:
            day = days[date, account, symbol]
            day[0 if n > 0 else 2] += abs(n)
            day[1 if n > 0 else 3] += float(-paid if n > 0 else out)
    for (date, account, symbol), (bought, paid, sold, earned) in sorted(days.items()):
        queue = lots[account, symbol]
        if bought:
            queue.append([date, bought, bought, paid])
        left = sold
        while left:
            lot = queue[0] if queue else [None, left, left, None]
            n = min(left, lot[1])
            row = found[account, symbol, date, lot[0]]
            row[0] += n
            row[1] += earned * n / sold
            if lot[0] is not None:
                row[2] = (row[2] or 0) + lot[3] * n / lot[2]
            left, lot[1] = left - n, lot[1] - n
            if queue and not lot[1]:
                queue.pop(0)
    return {k: tuple(v) for k, v in found.items()}


def test_matched_lots_equal_a_queue(spark):
    rng = random.Random(3)
    legs = []
    for _ in range(500):
        n, money = rng.choice([-40, -7, -3, 0, 5, 8, 20, None]), Decimal(rng.randrange(1, 900))
        legs.append((rng.choice(DAYS), rng.choice("AB"), rng.choice([*range(25), None]), None if n is None else float(n),
                     money if (n or 0) < 0 else Decimal(0), -money if (n or 0) > 0 else Decimal(0)))
    holdings = [(DAYS[0], s, a, q) for a, s, q in [(1, "A", 11.0), (1, "A", 4.0), (2, "B", -5.0), (3, "A", None), (None, "A", 9.0)]]
    dates = spark.createDataFrame([(d,) for d in DAYS + DAYS], "date int")
    rows = matched_lots(spark.createDataFrame(holdings, HOLDING), spark.createDataFrame(legs, LEG).repartition(5), dates).collect()
    expected = queue_of_lots(holdings, legs)
    found = {(r.accountId, r.symbol, r.saleDate, r.purchaseDate): (r.shares, r.proceeds, r.cost) for r in rows}
    assert len(found) == len(rows) > 100 and found.keys() == expected.keys()
    for key, row in found.items():
        assert row == pytest.approx(expected[key]), key
    for r in rows:
        held = None if r.purchaseDate is None else DAYS.index(r.saleDate) - DAYS.index(r.purchaseDate)
        assert r.tradingDays == held


def test_no_lots_without_trades(spark):
    none = matched_lots(spark.createDataFrame([(DAYS[0], "A", 1, 5.0)], HOLDING), spark.createDataFrame([], LEG),
                        spark.createDataFrame([], "date int"))
    assert none.count() == 0


def plain_circles(trades):
    """Accounts that reach each other, by following every sale from every account."""
    sales = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for date, symbol, buyer, seller, n in trades:
        if n and n > 0 and None not in (buyer, seller) and buyer != seller:
            sales[date, symbol][seller][buyer] += n
    found = {}
    for market, out in sales.items():
        reach = {}
        for a in list(out):
            seen, todo = set(), [a]
            while todo:
                new = set(out.get(todo.pop(), ())) - seen
                seen |= new
                todo += new
            reach[a] = seen
        for a in reach:
            group = {b for b in reach[a] if a in reach.get(b, ())}
            if group:
                found[*market, a] = (min(group), len(group), sum(out[a].get(b, 0) for b in group),
                                     sum(out[b].get(a, 0) for b in group))
    return found


def test_trading_circles_equal_brute_force(spark):
    rng = random.Random(8)
    # Sparse markets with chains and several circles each, a long circle, and rows that do not count.
    trades = [(1, s, rng.randrange(n), rng.randrange(n), rng.randrange(4)) for s, n in zip("ABCDEFGH", range(4, 36, 4))
              for _ in range(int(n * 1.3))]
    trades += [(2, "A", (i + 1) % 9, i, 5) for i in range(9)] + [(2, "A", 20, 3, 1), (2, "A", 3, 3, 1), (2, "A", None, 3, 1)]
    trades += [(3, "A", 5, 6, 1), (3, "A", 6, 5, None), (3, "A", 7, 8, 2), (3, "A", 8, 7, 2), (3, "A", 8, 7, 2)]
    for rows in (trades, [(d, s, seller, buyer, n) for d, s, buyer, seller, n in trades]):
        found = circular_trading_groups(spark.createDataFrame(rows, TRADE).repartition(3)).collect()
        assert {(r.date, r.symbol, r.accountId): tuple(r[3:]) for r in found} == plain_circles(rows)
        assert len(found) > 20
    assert circular_trading_groups(spark.createDataFrame(trades[:0], TRADE)).count() == 0


def test_balances_restated_by_late_rows(spark):
    # Account 1 opens with 10. A sale of 4 in the 1st month arrives in the 3rd, one of 1 in the 2nd at once.
    # Of account 2 nothing was known before the 3rd month. The series without an account has a row that never
    # came with a month. Account 3 has no late row.
    arrived = [("A", 1, 139801, 139803, -4.0), ("A", 1, 139802, 139802, -1.0), ("A", 2, 139802, 139803, 7.0),
               ("A", None, 139803, 999912, 2.5), ("A", 3, 139801, 139801, 3.0), ("A", 3, 139801, 139802, None)]
    found = restated_month_end_balances(
        spark.createDataFrame(arrived, "symbol string, accountId bigint, month int, arrived int, shares double"),
        spark.createDataFrame([(13980105, "A", 1, 10.0)], HOLDING)).collect()
    assert {(r.month, r.accountId): (r.firstShares, r.finalShares) for r in found} == {
        (139801, 1): (10, 6), (139802, 1): (9, 5), (139802, 2): (0, 7), (139803, None): (0, 2.5)}
