"""The opening holdings snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbers import add_or_null, is_bad_integer_text, parse_integer_text
from tradeledger.operators.symbols import SymbolRules, with_normalized_symbol, with_suffix_stripped
from tradeledger.sources.tables import HOLDING_BUCKETS, HOLDING_COLUMNS


def parse_holding_totals(raw: DataFrame, null_bucket: int | None = None) -> DataFrame:
    """Each raw holding row with its five buckets parsed and added.

    A bucket that is not an optional sign followed by digits (after trimming
    white space), or that exceeds 64 bits, is NULL; one NULL bucket makes the
    total NULL. Every input row is kept. With ``null_bucket`` set, an
    unreadable bucket counts as that value instead.
    """
    buckets = [parse_integer_text(F.col(b)) for b in HOLDING_BUCKETS]
    if null_bucket is not None:
        buckets = [F.coalesce(b, F.lit(null_bucket).cast("bigint")) for b in buckets]
    total = add_or_null(*buckets)
    return raw.select("SPSYMB", "SPDATE", "SPACC", total.alias("SPTROH"))


def holding_bucket_totals(raw: DataFrame) -> DataFrame:
    """Bucket totals with repeated ``(SPSYMB, SPDATE, SPACC, SPTROH)`` rows
    counted once, so equal repeated lots collapse. Symbols are not cleaned."""
    return parse_holding_totals(raw).distinct()


def clean_holdings(raw: DataFrame, rules: SymbolRules, dedupe_lots: bool = True,
                   null_bucket: int | None = None) -> DataFrame:
    """The opening snapshot: one row per account, date and cleaned symbol.

    Steps: bucket totals, drop repeated rows, rename, normalize symbols, strip
    the spare suffix, drop repeated rows again (equal lots of one account
    count once, unequal lots add), then sum per ``(accountId, date, symbol)``.
    NULL keys form their own groups.

    Cleaning is a function of the row, so removing repeats before it and
    again after it leaves the same set as removing them once after it; the
    plan keeps only the second de-duplication, one shuffle fewer.

    ``dedupe_lots=False`` keeps equal lots, so they add; ``null_bucket``
    counts unreadable buckets as that value instead of voiding the total.
    """
    renamed = parse_holding_totals(raw, null_bucket).select(
        F.col("SPDATE").alias("date"), F.col("SPSYMB").alias("raw_symbol"),
        F.col("SPACC").alias("accountId"), F.col("SPTROH").alias("nHeldShares"))
    normalized = with_normalized_symbol(renamed, "raw_symbol", "_normalized", rules)
    cleaned = with_suffix_stripped(normalized, "_normalized", "symbol", rules)
    rows = cleaned.select("date", "symbol", "accountId", "nHeldShares")
    if dedupe_lots:
        rows = rows.distinct()
    return (rows.groupBy("accountId", "date", "symbol")
            .agg(F.try_sum("nHeldShares").alias("nHeldShares")))


def holding_quarantine(raw: DataFrame) -> DataFrame:
    """Raw holding rows that fail a check, with the first failing reason.

    Checks in order: ``null_account``, ``null_symbol``, ``bad_bucket`` (text
    that is not an optional sign and digits, or beyond 64 bits) and
    ``null_bucket``. Raw columns are kept as sent; repeats stay.
    """
    bad = F.lit(False)
    missing = F.lit(False)
    for b in HOLDING_BUCKETS:
        bad = bad | is_bad_integer_text(F.col(b))
        missing = missing | F.col(b).isNull()
    reason = (F.when(F.col("SPACC").isNull(), "null_account")
              .when(F.col("SPSYMB").isNull(), "null_symbol")
              .when(bad, "bad_bucket")
              .when(missing, "null_bucket"))
    return (raw.select(*HOLDING_COLUMNS, reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
