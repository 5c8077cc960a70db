"""The whole batch as one set of lazily built DataFrames.

``Ledger`` wires the operators together for one market directory. Every
property is a lazy DataFrame built once per instance; asking for a table
builds its plan without running it, and plans that share a stage reuse it
(Spark reuses an identical shuffle within one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import holdings as hold
from tradeledger.operators import positions as pos
from tradeledger.operators import prices as px
from tradeledger.operators import trades as tr
from tradeledger.operators.symbols import SymbolRules
from tradeledger.operators.universe import build_universe, keep_in_universe
from tradeledger.session import even_partitions
from tradeledger.sources.tables import MarketTables, merge_trade_files

# The first trading day of the data and the date of the opening snapshot.
FIRST_TRADING_DATE = 13980105


class Ledger:
    """All tables of the portfolio batch for the inputs under ``root``.

    Options: ``start``/``end`` bound the price dates, ``snapshot_date`` is
    the opening snapshot's date, ``keep_unpriced`` keeps trades and holdings
    without a price that day at ratio 1, ``normalize_prices`` cleans price
    tickers like trade tickers.
    """

    def __init__(self, spark: SparkSession, root: str, *,
                 start: int = px.FIRST_ANALYSIS_DATE, end: int = px.LAST_ANALYSIS_DATE,
                 snapshot_date: int = FIRST_TRADING_DATE, keep_unpriced: bool = False,
                 normalize_prices: bool = False):
        self.spark = spark
        self.inputs = MarketTables(spark, root)
        self.start = start
        self.end = end
        self.snapshot_date = snapshot_date
        self.keep_unpriced = keep_unpriced
        self.normalize_prices = normalize_prices

    @cached_property
    def rules(self) -> SymbolRules:
        return SymbolRules(self.inputs.symbol_rules, self.inputs.symbol_aliases)

    @cached_property
    def merged_trades(self) -> DataFrame:
        return merge_trade_files(self.inputs.trade_layouts())

    @cached_property
    def universe(self) -> DataFrame:
        return build_universe(self.inputs.symbol_master, self.rules)

    @cached_property
    def clean_trades(self) -> DataFrame:
        return tr.clean_trades(self.merged_trades, self.rules)

    @cached_property
    def trades_in_universe(self) -> DataFrame:
        return tr.trades_in_universe(self.merged_trades, self.rules, self.universe)

    @cached_property
    def legs(self) -> DataFrame:
        return tr.trade_legs(self.trades_in_universe)

    @cached_property
    def holding_totals(self) -> DataFrame:
        return hold.holding_bucket_totals(self.inputs.holding_snapshot)

    @cached_property
    def clean_holdings(self) -> DataFrame:
        return hold.clean_holdings(self.inputs.holding_snapshot, self.rules)

    @cached_property
    def holdings_in_universe(self) -> DataFrame:
        return keep_in_universe(self.clean_holdings, self.universe)

    @cached_property
    def prices(self) -> DataFrame:
        """Clean prices; with ``normalize_prices`` their tickers are cleaned
        like trade tickers, so prices match more symbols."""
        prices = px.clean_prices(self.inputs.daily_prices, self.start, self.end)
        return px.normalize_price_symbols(prices, self.rules) if self.normalize_prices else prices

    @cached_property
    def ratios(self) -> DataFrame:
        return px.adjustment_ratios(self.prices)

    @cached_property
    def adjusted_holdings(self) -> DataFrame:
        return pos.adjust_holdings(self.holdings_in_universe, self.ratios, self.keep_unpriced)

    @cached_property
    def adjusted_legs(self) -> DataFrame:
        return pos.adjust_legs(self.legs, self.ratios, self.keep_unpriced)

    @cached_property
    def movements(self) -> DataFrame:
        return pos.opening_and_trade_movements(self.adjusted_holdings, self.adjusted_legs)

    @cached_property
    def net_movements(self) -> DataFrame:
        # The window over each pair's history then needs no second shuffle.
        parts = even_partitions(self.spark, self.inputs.root)
        return pos.net_daily_movements(self.movements.repartition(parts, "accountId", "symbol"))

    @cached_property
    def positions_with_month_end(self) -> DataFrame:
        return pos.running_positions(self.net_movements, with_month_end=True)

    @cached_property
    def daily_positions(self) -> DataFrame:
        return pos.running_positions(self.net_movements)

    @cached_property
    def invalid_holdings(self) -> DataFrame:
        return pos.invalid_holdings(self.daily_positions)

    @cached_property
    def monthly_positions(self) -> DataFrame:
        return pos.monthly_positions(self.positions_with_month_end)

    @cached_property
    def repaired_positions_with_month_end(self) -> DataFrame:
        return pos.repaired_positions(self.positions_with_month_end)
