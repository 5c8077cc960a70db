"""Why balances go negative.

Trades alone cannot explain every holding: shares also move by transfers,
by converting rights offers into shares, and by corporate actions the price
ratios capture imperfectly. ``negative_balance_causes`` gives each account and
symbol whose running balance goes below zero the first cause that the data
supports, checked in this order:

``negative_opening``
    The opening holding itself is below zero (a snapshot defect).
``adjustment_residue``
    The lowest balance is within ``residue`` of zero: rounding left over from
    inexact adjustment ratios, not a real short position.
``missing_price``
    Keeping the trades and holdings that had no price that day (at ratio 1)
    removes every negative balance of the pair: dropped rows caused it.
``rights_conversion``
    The account traded or held the symbol's rights offer (the symbol's name
    plus the rights letter) on or before the first negative date; converting
    rights into shares happens off the exchange.
``no_opening_holding``
    The account held none of the symbol at the opening and sold shares it
    never bought here: a transfer in, or a holding missing from the snapshot.
``oversold_holding``
    The account held the symbol at the opening and sold more than it held and
    bought: a transfer or an unrecorded corporate action.

All inputs are joined on ``(accountId, symbol)``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators import positions as pos

# Rights offers are named after their share with the letter HAH U+062D added.
RIGHTS_LETTER = "\u062D"

_PAIR = ["accountId", "symbol"]


def _join_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the pair; a NULL account matches a NULL account, since
    NULL accounts form their own position series."""
    r = right.withColumnRenamed("accountId", "_r_acc").withColumnRenamed("symbol", "_r_sym")
    cond = [F.col("accountId").eqNullSafe(F.col("_r_acc")), F.col("symbol") == F.col("_r_sym")]
    return left.join(r, on=cond, how="left").drop("_r_acc", "_r_sym")


def negative_balance_causes(positions: DataFrame, positions_keep_unpriced: DataFrame,
                            adjusted_holdings: DataFrame, legs: DataFrame, ratios: DataFrame,
                            holdings: DataFrame, residue: float = 1e-6) -> DataFrame:
    """One row per pair whose balance goes negative, with its likely cause.

    ``positions`` are the daily positions, ``positions_keep_unpriced`` the
    same with unpriced rows kept at ratio 1, ``legs`` the unadjusted trade
    legs, ``ratios`` the adjustment ratios and ``holdings`` the unadjusted
    opening holdings in the universe.
    """
    report = pos.negative_position_report(positions).select(
        *_PAIR, "first_negative_date", "min_held")

    opening = adjusted_holdings.groupBy(*_PAIR).agg(F.sum("nHeldShares").alias("opening_shares"))

    priced = legs.join(ratios.select("date", "symbol", "ratio"), on=["date", "symbol"], how="left")
    unpriced = (priced.groupBy(*_PAIR)
                .agg(F.count_if(F.col("ratio").isNull()).alias("unpriced_legs")))
    held_unpriced = (holdings.join(ratios.select("date", "symbol").distinct(), on=["date", "symbol"],
                                   how="left_anti")
                     .groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("unpriced_holdings")))

    still_negative = (pos.invalid_holdings(positions_keep_unpriced)
                      .select(*_PAIR, F.lit(True).alias("negative_when_kept")))

    rights_rows = (legs.select(*_PAIR, "date")
                   .unionByName(holdings.select(*_PAIR, "date"))
                   .filter(F.col("symbol").endswith(RIGHTS_LETTER)))
    rights = (rights_rows
              .groupBy("accountId", F.col("symbol").substr(F.lit(1), F.length("symbol") - 1).alias("symbol"))
              .agg(F.min("date").alias("first_rights_date")))

    joined = report
    for part in (opening, unpriced, held_unpriced, still_negative, rights):
        joined = _join_pairs(joined, part)

    unpriced_total = F.coalesce(F.col("unpriced_legs"), F.lit(0)) + F.coalesce(F.col("unpriced_holdings"), F.lit(0))
    rights_activity = F.coalesce(F.col("first_rights_date") <= F.col("first_negative_date"), F.lit(False))
    cause = (F.when(F.col("opening_shares") < 0, "negative_opening")
             .when(F.col("min_held") >= -residue, "adjustment_residue")
             .when((unpriced_total > 0) & F.col("negative_when_kept").isNull(), "missing_price")
             .when(rights_activity, "rights_conversion")
             .when(F.col("opening_shares").isNull(), "no_opening_holding")
             .otherwise("oversold_holding"))
    return joined.select(*_PAIR, "first_negative_date", "min_held", "opening_shares",
                         unpriced_total.cast("bigint").alias("unpriced_movements"),
                         rights_activity.alias("rights_activity"), cause.alias("cause"))


def rights_conversion_matches(positions: DataFrame) -> DataFrame:
    """Negative share balances that rights held by the same account can cover.

    Rights offers convert into shares off the exchange, so an account that
    sells converted shares shows a negative balance in the share while its
    rights balance stays up. For each account and share that goes negative
    and whose rights offer (the share's name plus the rights letter) the
    account ever held: ``shortfall`` (minus the lowest balance),
    ``rights_peak`` (the highest rights balance on or before the first
    negative date, NULL if none yet), ``rights_final`` (the rights balance on
    its latest date) and ``covered`` (the peak is at least the shortfall).
    Everything is joined per account and share; a pair's rights history is
    at most one row per trading day.
    """
    report = pos.negative_position_report(positions).select(*_PAIR, "first_negative_date", "min_held")
    rights = (positions.filter(F.col("symbol").endswith(RIGHTS_LETTER))
              .select(F.col("accountId").alias("_r_acc"),
                      F.col("symbol").substr(F.lit(1), F.length("symbol") - 1).alias("_r_sym"),
                      F.col("symbol").alias("rights_symbol"), F.col("date").alias("_r_date"),
                      F.col("heldShares").alias("_r_held")))
    cond = [F.col("accountId").eqNullSafe(F.col("_r_acc")), F.col("symbol") == F.col("_r_sym")]
    joined = report.join(rights, on=cond, how="inner")
    peak = F.max(F.when(F.col("_r_date") <= F.col("first_negative_date"), F.col("_r_held")))
    out = (joined.groupBy(*_PAIR, "rights_symbol", "first_negative_date", "min_held")
           .agg(peak.alias("rights_peak"), F.max_by("_r_held", "_r_date").alias("rights_final")))
    shortfall = -F.col("min_held")
    return out.select(*_PAIR, "rights_symbol", "first_negative_date", shortfall.alias("shortfall"),
                      "rights_peak", "rights_final",
                      F.coalesce(F.col("rights_peak") >= shortfall, F.lit(False)).alias("covered"))
