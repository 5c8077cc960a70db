"""Trade repair, cleaning and the signed per-party ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbers import MONEY_TYPE, imputed_value, money_zero, rial_to_units
from tradeledger.operators.symbols import SymbolRules, with_normalized_symbol
from tradeledger.operators.universe import keep_in_universe

CLEAN_TRADE_COLUMNS = [
    "date", "symbol", "buyerAccountId", "sellerAccountId", "nTradeShares", "tradePrice",
    "tradeSettlementValue", "buyerBroker", "sellerBroker", "buyerBrokerGroup", "sellerBrokerGroup",
]
LEG_COLUMNS = ["date", "symbol", "accountId", "nTradeShares", "settlementValue", "cashOut", "cashIn"]

_CLEAN = "_clean_symbol"


def impute_settlement_values(merged: DataFrame) -> DataFrame:
    """Each merged trade row with its repaired Rial value.

    A NULL or zero sent value becomes ``shares * price`` (NULL when a factor
    is NULL); any other value is kept, even when it disagrees.
    """
    sent = F.col("settlementValue")
    return merged.select(
        "ticket", "file_name",
        imputed_value(sent, F.col("shares"), F.col("price")).alias("settlementValue"),
        (sent.isNull() | (sent == 0)).alias("imputed"),
    )


def project_trades(merged: DataFrame, keep_ticket: bool = False) -> DataFrame:
    """Repair values and rename to the cleaned layout; symbols stay raw.

    ``ticket`` and ``file_name`` are dropped, so two fills with equal day,
    parties, size and price become equal rows. With ``keep_ticket`` the
    ticket is kept as a leading column, so only copies of one ticket merge.
    """
    value = imputed_value(F.col("settlementValue"), F.col("shares"), F.col("price"))
    lead = [F.col("ticket")] if keep_ticket else []
    return merged.select(
        *lead,
        F.col("date").cast("int").alias("date"),
        F.col("symbol"),
        F.col("buyerAccount").alias("buyerAccountId"),
        F.col("sellerAccount").alias("sellerAccountId"),
        F.col("shares").cast("bigint").alias("nTradeShares"),
        F.col("price").alias("tradePrice"),
        rial_to_units(value).alias("tradeSettlementValue"),
        "buyerBroker", "sellerBroker", "buyerBrokerGroup", "sellerBrokerGroup",
    )


def with_clean_symbol(projected: DataFrame, rules: SymbolRules) -> DataFrame:
    """Projected trades plus the normalized symbol as a separate column."""
    return with_normalized_symbol(projected, "symbol", _CLEAN, rules)


def clean_trades(merged: DataFrame, rules: SymbolRules, universe: DataFrame | None = None,
                 keep_ticket: bool = False) -> DataFrame:
    """The cleaned trade table: repaired, rescaled, deduplicated, normalized.

    Whole-row repeats are removed on the raw spelling, then the symbol is
    replaced by its normalized form: copies that differ only in spelling both
    survive. The de-duplication shuffle carries the narrow raw rows, and the
    symbol lookups run after it, spread over the shuffle's partitions. With
    ``universe`` given, only rows of universe securities are kept. With
    ``keep_ticket`` two fills merge only when they share a ticket.
    """
    staged = with_clean_symbol(project_trades(merged, keep_ticket).distinct(), rules)
    if universe is not None:
        staged = keep_in_universe(staged, universe, _CLEAN)
    return staged.select(*[F.col(_CLEAN).alias(c) if c == "symbol" else F.col(c) for c in CLEAN_TRADE_COLUMNS])


def trades_in_universe(merged: DataFrame, rules: SymbolRules, universe: DataFrame) -> DataFrame:
    """Cleaned trades whose symbol is a universe member; NULL symbols drop."""
    return clean_trades(merged, rules, universe)


def split_legs(trades: DataFrame, buyer: str, seller: str, key: str) -> DataFrame:
    """Two signed legs per trade, keyed by the party columns given.

    The buyer leg carries ``+shares`` and ``-value``; the seller leg
    ``-shares`` and ``+value``. Both legs come from one scan of the input
    (a generator over a two-element array, not a union of two scans).
    """
    n = F.col("nTradeShares")
    v = F.col("tradeSettlementValue")
    pair = F.array(
        F.struct(F.col(buyer).alias(key), n.alias("nTradeShares"), (-v).alias("settlementValue")),
        F.struct(F.col(seller).alias(key), (-n).alias("nTradeShares"), v.alias("settlementValue")),
    )
    return trades.select("date", "symbol", F.inline(pair))


def with_cash_split(legs: DataFrame) -> DataFrame:
    """``cashOut`` = value when positive (sales), ``cashIn`` = value when
    negative (purchases); 0 otherwise, also for a NULL value."""
    v = F.col("settlementValue")
    return legs.withColumns({
        "cashOut": F.when(v > 0, v).otherwise(money_zero()).cast(MONEY_TYPE),
        "cashIn": F.when(v < 0, v).otherwise(money_zero()).cast(MONEY_TYPE),
    })


def trade_legs(universe_trades: DataFrame) -> DataFrame:
    """The signed per-account ledger: exactly two legs per universe trade."""
    legs = split_legs(universe_trades, "buyerAccountId", "sellerAccountId", "accountId")
    return with_cash_split(legs).select(*LEG_COLUMNS)


def broker_legs(universe_trades: DataFrame) -> DataFrame:
    """Signed legs keyed by the buyer's and the seller's broker."""
    legs = split_legs(universe_trades, "buyerBroker", "sellerBroker", "broker")
    return with_cash_split(legs).select("date", "symbol", "broker", "nTradeShares",
                                        "settlementValue", "cashOut", "cashIn")
