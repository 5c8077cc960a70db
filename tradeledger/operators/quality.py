"""Data-quality audits: each is a small DataFrame instead of a printed figure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbers import ratio_half_up, seconds_within_day


def price_profile(prices: DataFrame) -> DataFrame:
    """One row: price date span, distinct priced symbols overall and on the
    first and last date. The two bounds enter as scalar subqueries, each a
    one-value aggregate, so nothing is collected by hand."""
    lo = prices.agg(F.min("date")).scalar()
    hi = prices.agg(F.max("date")).scalar()
    sym = F.col("symbol")
    return prices.agg(
        F.min("date").cast("int").alias("min_date"),
        F.max("date").cast("int").alias("max_date"),
        F.count_distinct(sym).alias("n_symbols"),
        F.count_distinct(F.when(F.col("date") == lo, sym)).alias("n_first"),
        F.count_distinct(F.when(F.col("date") == hi, sym)).alias("n_last"),
    )


def zero_value_rates(universe_trades: DataFrame) -> DataFrame:
    """Fractions of trades with zero shares and with zero value, rounded half
    up to 5 places; NULLs count only in the denominator; NULL when empty."""
    agg = universe_trades.agg(
        F.count_if(F.col("nTradeShares") == 0).alias("zs"),
        F.count_if(F.col("tradeSettlementValue") == 0).alias("zv"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(ratio_half_up(F.col("zs"), F.col("n"), 5).alias("zero_shares_rate"),
                      ratio_half_up(F.col("zv"), F.col("n"), 5).alias("zero_value_rate"))


def integrity_counts(holdings: DataFrame, universe_trades: DataFrame, legs: DataFrame) -> DataFrame:
    """Five named counts, always all five rows: negative holdings, zero-share
    legs, zero-value trades, legs with positive ``cashIn`` and legs with
    negative ``cashOut`` (the last two are 0 for a correct ledger)."""
    h = holdings.agg(F.count_if(F.col("nHeldShares") < 0).alias("negative_holdings"))
    t = universe_trades.agg(F.count_if(F.col("tradeSettlementValue") == 0).alias("zero_value_trades"))
    lg = legs.agg(F.count_if(F.col("nTradeShares") == 0).alias("zero_share_legs"),
                  F.count_if(F.col("cashIn") > 0).alias("positive_cash_in"),
                  F.count_if(F.col("cashOut") < 0).alias("negative_cash_out"))

    def rows(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "check", "n")

    return rows(h).unionByName(rows(lg)).unionByName(rows(t)).select("check", F.col("n").cast("bigint"))


def _flagged_symbols(df: DataFrame, flag: str) -> DataFrame:
    return df.select("symbol").filter(F.col("symbol").isNotNull()).distinct().withColumn(flag, F.lit(1))


def symbol_coverage(universe_trades: DataFrame, holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer match of traded, held and priced symbol sets with 1/NULL
    flags. Each side is distinct first, so the joins see one row per symbol."""
    return (_flagged_symbols(universe_trades, "trade")
            .join(_flagged_symbols(holdings, "portfolio"), on="symbol", how="full")
            .join(_flagged_symbols(prices, "price"), on="symbol", how="full")
            .select("symbol", "trade", "portfolio", "price"))


def unpriced_symbols(universe_trades: DataFrame, holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Traded or held symbols that never occur in the price table."""
    used = (universe_trades.select("symbol").unionByName(holdings.select("symbol"))
            .filter(F.col("symbol").isNotNull()).distinct())
    return used.join(prices.select("symbol"), on="symbol", how="left_anti")


def trader_accounts(universe_trades: DataFrame) -> DataFrame:
    """Distinct accounts on either side; a NULL account gives one NULL row."""
    both = F.explode(F.array(F.col("buyerAccountId"), F.col("sellerAccountId")))
    return universe_trades.select(both.alias("accountId")).distinct()


def count_traders(universe_trades: DataFrame) -> DataFrame:
    """Number of distinct accounts on either side; NULL counts as one."""
    return trader_accounts(universe_trades).agg(F.count(F.lit(1)).alias("n_traders"))


def account_coverage(universe_trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Full outer match of traders and holders with 1/0 flags.

    An equi-join never matches NULL keys, so a NULL trader and a NULL holder
    each give their own row.
    """
    traders = trader_accounts(universe_trades).withColumn("trade", F.lit(1))
    holders = holdings.select("accountId").distinct().withColumn("portfolio", F.lit(1))
    joined = traders.alias("t").join(holders.alias("h"),
                                     F.col("t.accountId") == F.col("h.accountId"), "full")
    return joined.select(
        F.coalesce(F.col("t.accountId"), F.col("h.accountId")).alias("accountId"),
        F.coalesce(F.col("t.trade"), F.lit(0)).alias("trade"),
        F.coalesce(F.col("h.portfolio"), F.lit(0)).alias("portfolio"))


def account_overlap(coverage: DataFrame) -> DataFrame:
    """Percent of traders without an opening holding and of holders who never
    trade, rounded half up to 2 places; NULL when a denominator is 0."""
    t = F.col("trade") == 1
    p = F.col("portfolio") == 1
    agg = coverage.agg(F.count_if(t & ~p).alias("t_only"), F.count_if(t).alias("t_all"),
                       F.count_if(p & ~t).alias("p_only"), F.count_if(p).alias("p_all"))
    return agg.select(
        ratio_half_up(F.col("t_only") * 100, F.col("t_all"), 2).alias("pct_traders_without_holding"),
        ratio_half_up(F.col("p_only") * 100, F.col("p_all"), 2).alias("pct_holders_never_trading"))


def ledger_balance_check(legs: DataFrame) -> DataFrame:
    """Dates and symbols whose legs do not net to zero shares and money.

    Empty for a correct ledger: every trade's two legs cancel.
    """
    return (legs.groupBy("date", "symbol")
            .agg(F.sum("nTradeShares").alias("net_shares"),
                 F.sum("settlementValue").cast("decimal(38,7)").alias("net_value"))
            .filter((F.col("net_shares") != 0) | (F.col("net_value") != 0)))


def settlement_mismatch_report(merged: DataFrame) -> DataFrame:
    """Sent values that disagree with ``shares * price`` (both known)."""
    expected = F.try_multiply(F.col("shares"), F.col("price"))
    sent = F.col("settlementValue")
    return (merged.filter(sent.isNotNull() & (sent != 0)
                          & F.col("shares").isNotNull() & F.col("price").isNotNull())
            .select("ticket", "file_name", "settlementValue", expected.alias("expected"))
            .filter(F.col("settlementValue") != F.col("expected"))
            .withColumn("diff", F.try_subtract(F.col("settlementValue"), F.col("expected"))))


def file_date(file_name) -> F.Column:
    """The ``yyyyMMdd`` key in a ``trades_<yyyyMMdd>...`` file name, or NULL."""
    digits = F.regexp_extract(file_name, r"trades_([0-9]{8})", 1)
    return F.when(digits != "", digits.try_cast("int"))


def late_trade_rows(merged: DataFrame) -> DataFrame:
    """Rows that arrived in a file dated after the trade itself."""
    return (merged.select("ticket", "date", file_date(F.col("file_name")).alias("file_date"), "file_name")
            .filter(F.col("file_date") > F.col("date")))


def rows_per_file(merged: DataFrame) -> DataFrame:
    """Row count per input file, every file included."""
    return merged.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_ticket_report(merged: DataFrame) -> DataFrame:
    """Tickets sent more than once: rows, files and differing versions.

    A version is a distinct row with the file name ignored, NULLs equal.
    Copies collapse map-side in the first aggregation, so a ticket with many
    copies never reaches one task as many rows.
    """
    version_cols = [c for c in merged.columns if c not in ("ticket", "file_name")]
    per_copy = (merged.filter(F.col("ticket").isNotNull())
                .groupBy("ticket", "file_name", F.struct(*version_cols).alias("version"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_copy.groupBy("ticket")
            .agg(F.sum("n").alias("n_rows"),
                 F.count_distinct("file_name").alias("n_files"),
                 F.count_distinct("version").alias("n_versions"))
            .filter(F.col("n_rows") > 1))


def trade_quarantine(merged: DataFrame, first_trading_date: int) -> DataFrame:
    """Trade rows that cannot become usable legs, with the first reason.

    Checks in order: ``null_symbol``, ``null_account`` (either side),
    ``null_shares``, ``null_price``, ``zero_shares`` and ``before_start``.
    """
    reason = (F.when(F.col("symbol").isNull(), "null_symbol")
              .when(F.col("buyerAccount").isNull() | F.col("sellerAccount").isNull(), "null_account")
              .when(F.col("shares").isNull(), "null_shares")
              .when(F.col("price").isNull(), "null_price")
              .when(F.col("shares") == 0, "zero_shares")
              .when(F.col("date") < first_trading_date, "before_start"))
    return (merged.select("ticket", "file_name", "date", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def seconds_report(trades_with_time: DataFrame) -> DataFrame:
    """Distinct non-NULL ``HHmmss`` values and their seconds since midnight."""
    return (trades_with_time.select(F.col("time").cast("int").alias("time"))
            .filter(F.col("time").isNotNull()).distinct()
            .withColumn("seconds", seconds_within_day(F.col("time"))))
