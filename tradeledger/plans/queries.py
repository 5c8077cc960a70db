"""Named jobs over a market directory: each takes ``(spark, root)`` and
returns a lazy DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``
(``trade_ticks``, ``trade_ticks_v1``, ``holding_snapshot``, ``symbol_master``,
``symbol_rules``, ``symbol_aliases``, ``daily_prices``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import symbols as sx
from tradeledger.functions.numbers import month_of
from tradeledger.operators import activity as act
from tradeledger.operators import circles
from tradeledger.operators import diagnostics as diag
from tradeledger.operators import holdings as hold
from tradeledger.operators import lots
from tradeledger.operators import positions as pos
from tradeledger.operators import prices as px
from tradeledger.operators import quality as qa
from tradeledger.operators import restatements
from tradeledger.operators import trades as tr
from tradeledger.operators.symbols import (
    distinct_raw_symbols,
    with_aliases_applied,
    with_normalized_symbol,
    with_prefixes_stripped,
    with_suffix_stripped,
)
from tradeledger.operators.versions import merge_trade_versions
from tradeledger.plans.ledger import FIRST_TRADING_DATE, Ledger
from tradeledger.session import even_partitions, new_work_dir
from tradeledger.sources.sinks import stored

REPAIRED_COLUMNS = ["date", "symbol", "accountId", "receivedShares", "heldShares", "netCashOut", "netCashIn"]

# ---------------------------------------------------------------- core batch


def merge_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Both trade file layouts appended into one schema, every row kept."""
    return Ledger(spark, root).merged_trades


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    """Repaired, rescaled, de-duplicated and normalized trades."""
    return Ledger(spark, root).clean_trades


def build_universe(spark: SparkSession, root: str) -> DataFrame:
    """The securities to analyse."""
    return Ledger(spark, root).universe


def holding_bucket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Raw holdings with the five quantity buckets parsed and added."""
    return Ledger(spark, root).holding_totals


def clean_holdings(spark: SparkSession, root: str) -> DataFrame:
    """The opening holdings snapshot per account, date and symbol."""
    return Ledger(spark, root).clean_holdings


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices within the analysis period."""
    return Ledger(spark, root).prices


def trades_in_universe(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trades of universe securities."""
    return Ledger(spark, root).trades_in_universe


def holdings_in_universe(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned opening holdings of universe securities."""
    return Ledger(spark, root).holdings_in_universe


def trade_legs(spark: SparkSession, root: str) -> DataFrame:
    """Signed buyer and seller legs of every universe trade."""
    return Ledger(spark, root).legs


def adjustment_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted close over close per price row."""
    return Ledger(spark, root).ratios


def adjusted_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Opening holdings in today's share units."""
    return Ledger(spark, root).adjusted_holdings


def adjusted_legs(spark: SparkSession, root: str) -> DataFrame:
    """Trade legs in today's share units, cash unchanged."""
    return Ledger(spark, root).adjusted_legs


def opening_and_trade_movements(spark: SparkSession, root: str) -> DataFrame:
    """Opening holdings and trade legs as one movement table."""
    return Ledger(spark, root).movements


def net_daily_movements(spark: SparkSession, root: str) -> DataFrame:
    """Net shares and cash per account, symbol and day."""
    return Ledger(spark, root).net_movements


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running adjusted positions and cash after each active day."""
    return Ledger(spark, root).daily_positions


def daily_positions_keep_unpriced(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions that keep unpriced trades and holdings at ratio 1."""
    return Ledger(spark, root, keep_unpriced=True).daily_positions


def invalid_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Account and symbol pairs whose balance ever goes negative."""
    return Ledger(spark, root).invalid_holdings


def monthly_positions(spark: SparkSession, root: str) -> DataFrame:
    """Last daily position per account, symbol and active month."""
    return Ledger(spark, root).monthly_positions


def broker_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running adjusted positions and cash per broker and symbol."""
    ledger = Ledger(spark, root)
    legs = pos.adjust_legs(tr.broker_legs(ledger.trades_in_universe), ledger.ratios, key="broker")
    return pos.broker_positions(legs)


def negative_balance_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each pair whose balance goes negative, with the cause the data supports."""
    ledger = Ledger(spark, root)
    kept = Ledger(spark, root, keep_unpriced=True)
    return diag.negative_balance_causes(ledger.daily_positions, kept.daily_positions, ledger.adjusted_holdings,
                                        ledger.legs, ledger.ratios, ledger.holdings_in_universe)


def rights_conversion_matches(spark: SparkSession, root: str) -> DataFrame:
    """Negative share balances next to the same account's rights balances."""
    return diag.rights_conversion_matches(Ledger(spark, root).daily_positions)


def monthly_position_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Value of everything an account owns at each month end."""
    return pos.monthly_position_valuation(month_end_portfolios(spark, root))


def month_end_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """What every account owned at each month end, untouched holdings included, and its worth."""
    ledger = Ledger(spark, root)
    monthly = ledger.monthly_positions.select("month", "symbol", "accountId", "date", "heldShares")
    return pos.month_end_portfolios(stored(monthly, "monthly-positions"), ledger.prices)


def repaired_daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions with the shares added that must have come in outside of trading.

    Stored by month in a fresh folder under the session's checkpoint folder.
    """
    repaired = Ledger(spark, root).repaired_positions_with_month_end
    table = stored(repaired.select(*REPAIRED_COLUMNS, month_of(F.col("date")).alias("month")), "repaired-positions", ["month"])
    return table.select(*REPAIRED_COLUMNS)


def _month_end_positions(ledger: Ledger) -> DataFrame:
    monthly = ledger.repaired_positions_with_month_end.filter("monthEnd").select(
        month_of(F.col("date")).alias("month"), *REPAIRED_COLUMNS)
    return stored(monthly, "month-end-positions")


def matched_lots(spark: SparkSession, root: str) -> DataFrame:
    """What the shares in each sale had cost and how long they were held, earliest purchases first."""
    ledger = Ledger(spark, root)
    return lots.matched_lots(ledger.adjusted_holdings, ledger.adjusted_legs, ledger.prices)


def restated_month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances that trade rows changed after the month had closed."""
    ledger = Ledger(spark, root)
    arrived = restatements.arrived_shares(ledger.merged_trades, ledger.rules, ledger.universe, ledger.ratios)
    return restatements.restated_month_end_balances(stored(arrived, "arrived-shares"), ledger.adjusted_holdings)


def new_entrant_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many new investors enter each month, how many stay active and how much they trade."""
    ledger = Ledger(spark, root)
    return act.new_entrant_cohorts(ledger.legs, ledger.holdings_in_universe)


def carried_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account and symbol's balance on every trading day from its first movement on."""
    ledger = Ledger(spark, root)
    positions = stored(ledger.daily_positions.select("date", "symbol", "accountId", "heldShares"), "daily-positions")
    latest = positions.agg(F.max("date")).scalar()
    days = ledger.prices.select("date").filter(F.col("date") <= latest)
    return pos.carried_daily_balances(positions, days)


def account_monthly_cash_flows(spark: SparkSession, root: str) -> DataFrame:
    """Sales, purchases and net cash per account and month."""
    return act.account_monthly_cash_flows(Ledger(spark, root).legs)


def daily_trade_flows(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted net shares and gross cash per account, symbol and day."""
    return pos.daily_trade_flows(Ledger(spark, root).legs)


def position_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions valued at the day's adjusted close."""
    ledger = Ledger(spark, root)
    return pos.position_valuation(ledger.daily_positions, ledger.prices)


def negative_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Detail of every pair whose balance goes negative."""
    return pos.negative_position_report(Ledger(spark, root).daily_positions)


def ordered_ledger_export(spark: SparkSession, root: str) -> DataFrame:
    """Trade legs sorted by date, then account (NULL accounts first)."""
    return Ledger(spark, root).legs.orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("accountId"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First three daily positions by account, symbol and date."""
    return (Ledger(spark, root).daily_positions
            .orderBy(F.asc_nulls_first("accountId"), F.asc_nulls_first("symbol"), F.asc_nulls_first("date"))
            .limit(3))


# ----------------------------------------------------------------- ownership


# ------------------------------------------------------------------ activity


def symbol_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily trades, shares and money per universe symbol."""
    return act.symbol_daily_turnover(Ledger(spark, root).trades_in_universe)


def broker_group_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Money bought and sold through each broker group per day."""
    return act.broker_group_daily_flows(Ledger(spark, root).trades_in_universe)


def top_accounts_by_traded_value(spark: SparkSession, root: str) -> DataFrame:
    """Each month's ten accounts with the largest gross traded value."""
    return act.top_accounts_by_traded_value(Ledger(spark, root).legs)


def approx_traders_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trading accounts per symbol."""
    return act.approx_traders_per_symbol(Ledger(spark, root).legs)


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trading accounts per day."""
    return act.approx_daily_active_accounts(Ledger(spark, root).legs)


def self_trades(spark: SparkSession, root: str) -> DataFrame:
    """Universe trades with one account on both sides."""
    t = Ledger(spark, root).trades_in_universe
    return t.filter(F.col("buyerAccountId") == F.col("sellerAccountId"))


def circular_trading_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts among which shares of a symbol went round in a circle within one day."""
    return circles.circular_trading_groups(Ledger(spark, root).trades_in_universe)


# ------------------------------------------------------------------- quality


def price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price date span and priced symbol counts."""
    return qa.price_profile(Ledger(spark, root).prices)


def zero_value_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of universe trades with zero shares and with zero value."""
    return qa.zero_value_rates(Ledger(spark, root).trades_in_universe)


def integrity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five data-quality counts over holdings, trades and legs."""
    ledger = Ledger(spark, root)
    return qa.integrity_counts(ledger.holdings_in_universe, ledger.trades_in_universe, ledger.legs)


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which symbols are traded, held and priced."""
    ledger = Ledger(spark, root)
    return qa.symbol_coverage(ledger.trades_in_universe, ledger.holdings_in_universe, ledger.prices)


def unpriced_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Traded or held universe symbols that have no price row at all."""
    ledger = Ledger(spark, root)
    return qa.unpriced_symbols(ledger.trades_in_universe, ledger.holdings_in_universe, ledger.prices)


def trader_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts trading in the universe."""
    return qa.trader_accounts(Ledger(spark, root).trades_in_universe)


def count_traders(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct accounts trading in the universe."""
    return qa.count_traders(Ledger(spark, root).trades_in_universe)


def account_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Traders and opening holders, matched in full."""
    ledger = Ledger(spark, root)
    return qa.account_coverage(ledger.trades_in_universe, ledger.holdings_in_universe)


def account_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Percent of traders without holdings and of holders who never trade."""
    ledger = Ledger(spark, root)
    return qa.account_overlap(qa.account_coverage(ledger.trades_in_universe, ledger.holdings_in_universe))


def ledger_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Dates and symbols whose legs do not net to zero (empty when sound)."""
    return qa.ledger_balance_check(Ledger(spark, root).legs)


def settlement_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose sent value disagrees with shares times price."""
    return qa.settlement_mismatch_report(Ledger(spark, root).merged_trades)


def late_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows delivered in a file dated after the trade."""
    return qa.late_trade_rows(Ledger(spark, root).merged_trades)


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every trade input file."""
    return qa.rows_per_file(Ledger(spark, root).merged_trades)


def duplicate_ticket_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sent more than once."""
    return qa.duplicate_ticket_report(Ledger(spark, root).merged_trades)


def trade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw trades that cannot become usable legs, with the reason."""
    return qa.trade_quarantine(Ledger(spark, root).merged_trades, FIRST_TRADING_DATE)


def holding_bucket_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw holdings whose keys or quantities cannot be read."""
    return hold.holding_quarantine(Ledger(spark, root).inputs.holding_snapshot)


def impute_settlement_values(spark: SparkSession, root: str) -> DataFrame:
    """Every merged trade with its repaired value and an imputed flag."""
    return tr.impute_settlement_values(Ledger(spark, root).merged_trades)


def seconds_within_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trade times and their seconds since midnight."""
    return qa.seconds_report(Ledger(spark, root).inputs.trade_ticks)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of the batch."""
    ledger = Ledger(spark, root)
    raw_trades = ledger.inputs.trade_ticks.select("ticket").unionByName(
        ledger.inputs.trade_ticks_v1.select("ticket"))
    stages = [
        ("raw_trades", raw_trades),
        ("cleaned_trades", ledger.clean_trades),
        ("universe", ledger.universe),
        ("trades_in_universe", ledger.trades_in_universe),
        ("legs", ledger.legs),
        ("adjusted_legs", ledger.adjusted_legs),
        ("raw_holdings", ledger.inputs.holding_snapshot),
        ("cleaned_holdings", ledger.clean_holdings),
        ("holdings_in_universe", ledger.holdings_in_universe),
        ("adjusted_holdings", ledger.adjusted_holdings),
        ("prices", ledger.prices),
        ("daily_positions", ledger.daily_positions),
        ("invalid_pairs", ledger.invalid_holdings),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
              for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------- symbols


def _raw_symbols(ledger: Ledger) -> DataFrame:
    i = ledger.inputs
    return distinct_raw_symbols([i.trade_ticks.select("symbol"), i.trade_ticks_v1.select("symbol"),
                                 i.holding_snapshot.select("SPSYMB"), i.symbol_master.select("Ticker")])


def _dictionary(spark: SparkSession, root: str, clean) -> DataFrame:
    raw = _raw_symbols(Ledger(spark, root))
    return raw.select("raw", clean(F.col("raw")).alias("clean"))


def fold_letters(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker with Arabic letter forms folded to Persian."""
    return _dictionary(spark, root, sx.fold_letters)


def strip_kasra(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker without the kasra after the listed letters."""
    return _dictionary(spark, root, sx.strip_kasra)


def remove_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker without ordinary spaces."""
    return _dictionary(spark, root, sx.remove_spaces)


def remove_zero_width(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker without zero-width joiners and non-joiners."""
    return _dictionary(spark, root, sx.remove_zero_width)


def strip_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker without board prefixes, sparing the listed name."""
    ledger = Ledger(spark, root)
    return with_prefixes_stripped(_raw_symbols(ledger), "raw", "clean", ledger.rules, fold=False)


def apply_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker replaced by its canonical name when it is an alias."""
    ledger = Ledger(spark, root)
    return with_aliases_applied(_raw_symbols(ledger), "raw", "clean", ledger.rules)


def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ticker and its joinable form."""
    ledger = Ledger(spark, root)
    return with_normalized_symbol(_raw_symbols(ledger), "raw", "clean", ledger.rules).select("raw", "clean")


def strip_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Each normalized holding ticker with its spare trailing letter handled."""
    ledger = Ledger(spark, root)
    held = distinct_raw_symbols([ledger.inputs.holding_snapshot.select("SPSYMB")])
    normalized = with_normalized_symbol(held, "raw", "norm", ledger.rules).select(F.col("norm").alias("raw")).distinct()
    return with_suffix_stripped(normalized, "raw", "clean", ledger.rules).select("raw", "clean")


def normalize_price_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Clean prices with tickers normalized like trade tickers."""
    ledger = Ledger(spark, root)
    return px.normalize_price_symbols(ledger.prices, ledger.rules)


def unmatched_symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings whose cleaned form is in no universe, with row counts.

    Rows are counted per raw spelling first, so the cleaning runs on one row
    per spelling rather than per trade.
    """
    ledger = Ledger(spark, root)
    i = ledger.inputs
    trades = (i.trade_ticks.select("symbol").unionByName(i.trade_ticks_v1.select("symbol"))
              .filter(F.col("symbol").isNotNull())
              .groupBy(F.col("symbol").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows")))
    trades = (with_normalized_symbol(trades, "raw", "clean", ledger.rules)
              .select(F.lit("trades").alias("source"), "raw", "clean", "n_rows"))
    held = (i.holding_snapshot.filter(F.col("SPSYMB").isNotNull())
            .groupBy(F.col("SPSYMB").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows")))
    held = with_suffix_stripped(with_normalized_symbol(held, "raw", "norm", ledger.rules), "norm", "clean", ledger.rules)
    held = held.select(F.lit("holdings").alias("source"), "raw", "clean", "n_rows")
    universe = ledger.universe.select(F.col("symbol").alias("clean"))
    return (trades.unionByName(held)
            .join(universe, on="clean", how="left_anti")
            .select("source", "raw", "clean", "n_rows"))


def symbol_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned trade symbol, its raw spellings and their row counts."""
    ledger = Ledger(spark, root)
    i = ledger.inputs
    per_raw = (i.trade_ticks.select("symbol").unionByName(i.trade_ticks_v1.select("symbol"))
               .filter(F.col("symbol").isNotNull())
               .groupBy(F.col("symbol").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows")))
    cleaned = with_normalized_symbol(per_raw, "raw", "clean", ledger.rules)
    variants = cleaned.groupBy("clean").agg(F.count(F.lit(1)).alias("n_variants"))
    return cleaned.join(variants, on="clean").select("clean", "raw", "n_rows", "n_variants")


# ------------------------------------------------------- writes and versions


def latest_trade_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket's most recently sent row, with its number of versions."""
    return merge_trade_versions(Ledger(spark, root).merged_trades)
