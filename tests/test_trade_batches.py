"""What the batches of the trade stream store, on made-up trades of two securities."""

from oracle import compare_bags
from tradeledger.operators import positions as pos
from tradeledger.operators.symbols import SymbolRules
from tradeledger.sources.tables import TRADE_SCHEMA
from tradeledger.streaming.trade_stream import TradeBatchWriter


def trades(spark, *rows):
    """Merged-layout rows of (date, ticket, symbol, buyer, seller, shares, file name), each at a price of 10."""
    full = [(d, t, s, b, a, 1, 2, 1, 1, n, 10, 10 * n, f) for d, t, s, b, a, n, f in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in TRADE_SCHEMA))


def test_month_balances_shuffle_movements_once(spark):
    moves = spark.range(9).selectExpr(
        "cast(id as int) date", "'A' || id symbol", "id accountId", "cast(id as double) nHeldShares",
        "cast(id as decimal(36,7)) cashOut", "cast(id as decimal(36,7)) cashIn")
    plan = pos.month_balances(moves)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_late_row_renews_the_whole_month(spark, tmp_path):
    rules = SymbolRules(spark.createDataFrame([], "symbol string, kind string"),
                        spark.createDataFrame([], "raw_symbol string, symbol string"))
    days = (13980110, 13980111, 13980205)
    writer = TradeBatchWriter(
        spark, str(tmp_path / "state"), rules, spark.createDataFrame([("A",), ("B",)], "symbol string"),
        spark.createDataFrame([(d, s, 1.0) for d in days for s in "AB"], "date int, symbol string, ratio double"),
        spark.createDataFrame([(13980105, "A", 1, 50.0), (13980105, "B", 9, 7.0)],
                              "date int, symbol string, accountId bigint, nHeldShares double"))
    first = (13980110, 1, "A", 2, 1, 60, "trades_13980110.parquet")
    writer.write(trades(spark, first), 0)
    # The second batch sends the first trade again, and one that is late.
    late = (13980111, 2, "A", 1, 2, 20, "trades_13980205.parquet")
    writer.write(trades(spark, first, late, (13980205, 3, "B", 3, 9, 5, "trades_13980205.parquet")), 1)

    renewed = writer._stored("balance_snapshots").filter("batch = 1 and month = 139801")
    assert compare_bags([tuple(r) for r in renewed.select("symbol", "accountId", "moved", "lowest").collect()],
                        [("A", 1, 10.0, -10.0), ("A", 2, 40.0, 40.0), ("B", 9, 7.0, 7.0)]) == []
    now = writer.current_positions().select("symbol", "accountId", "date", "heldShares", "lowestShares")
    assert compare_bags([tuple(r) for r in now.collect()],
                        [("A", 1, 13980111, 10.0, -10.0), ("A", 2, 13980111, 40.0, 40.0),
                         ("B", 3, 13980205, 5.0, 5.0), ("B", 9, 13980205, 2.0, 2.0)]) == []
    assert writer.legs().count() == 6
