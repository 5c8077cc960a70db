"""Ticker normalization as DataFrame jobs driven by the market's rule tables.

The letter folding, kasra and prefix steps are column expressions. The steps
that depend on hand-kept lists (the spared name, the spelling aliases and the
protected names) are equi-joins against those small tables. Spark plans them
as broadcast hash joins while the rule tables stay under
``spark.sql.autoBroadcastJoinThreshold`` (their size is known from the files)
and falls back to a sort-merge join beyond it, so the large trade and holding
tables are never shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import symbols as sx

# Rule kinds in the symbol rules table.
ADDITION_KINDS = ("etf", "rights", "manual")
DENY_KIND = "deny"
PROTECT_KIND = "protect"
SPARE_KIND = "spare"

_FOLDED = "_sym_folded"
_SPARED = "_sym_spared"
_STRIPPED = "_sym_stripped"
_ALIAS = "_sym_alias"
_STEM = "_sym_stem"
_PROTECTED = "_sym_protected"


class SymbolRules:
    """The hand-kept symbol lists and the spelling alias table of a market.

    ``rules`` has columns ``symbol`` and ``kind``; ``aliases`` has
    ``raw_symbol`` and ``symbol``. Both are small and read as they are; repeated
    rows are harmless.
    """

    def __init__(self, rules: DataFrame, aliases: DataFrame):
        self.rules = rules
        self.aliases = aliases

    def listed(self, *kinds: str) -> DataFrame:
        """Non-NULL symbols of the given kinds, as written, repeats kept: for
        semi and anti joins and existence checks, where repeats cannot fan out."""
        return self.rules.filter(F.col("kind").isin(*kinds) & F.col("symbol").isNotNull()).select("symbol")

    def names(self, *kinds: str) -> DataFrame:
        """Distinct non-NULL symbols of the given kinds, as written."""
        return self.listed(*kinds).distinct()

    def spared_names(self) -> DataFrame:
        """Names whose leading THAL is their own, once each (a left join
        against them must not duplicate the probing row)."""
        return self.names(SPARE_KIND).select(F.col("symbol").alias(_FOLDED), F.lit(True).alias(_SPARED))

    def alias_map(self) -> DataFrame:
        """One canonical name per raw spelling; the smallest wins a conflict."""
        return (self.aliases.filter(F.col("raw_symbol").isNotNull() & F.col("symbol").isNotNull())
                .groupBy(F.col("raw_symbol").alias(_STRIPPED))
                .agg(F.min("symbol").alias(_ALIAS)))

    def protected_stems(self) -> DataFrame:
        """Protected names keyed by the name minus its last character."""
        names = self.names(PROTECT_KIND)
        stem = F.col("symbol").substr(F.lit(1), F.length("symbol") - 1)
        return names.groupBy(stem.alias(_STEM)).agg(F.min("symbol").alias(_PROTECTED))


def with_prefixes_stripped(df: DataFrame, source: str, target: str, rules: SymbolRules,
                           fold: bool = True) -> DataFrame:
    """Add ``target`` = ``source`` after letter folding, kasra and prefixes.

    With ``fold=False`` only the prefix step runs, on the value as it is.
    """
    start = sx.strip_kasra(sx.fold_letters(F.col(source))) if fold else F.col(source)
    staged = df.withColumn(_FOLDED, start).join(rules.spared_names(), on=_FOLDED, how="left")
    return (staged
            .withColumn(target, sx.strip_prefixes(F.col(_FOLDED), F.col(_SPARED)))
            .drop(_FOLDED, _SPARED))


def with_aliases_applied(df: DataFrame, source: str, target: str, rules: SymbolRules) -> DataFrame:
    """Add ``target`` = the canonical name when ``source`` is an alias key.

    Matches whole values only, trailing spaces included; other values pass.
    """
    staged = df.withColumn(_STRIPPED, F.col(source)).join(rules.alias_map(), on=_STRIPPED, how="left")
    return (staged.withColumn(target, F.coalesce(F.col(_ALIAS), F.col(_STRIPPED)))
            .drop(_STRIPPED, _ALIAS))


def with_normalized_symbol(df: DataFrame, source: str, target: str, rules: SymbolRules) -> DataFrame:
    """Add ``target`` = the joinable form of the raw ticker in ``source``.

    Steps in order: fold Arabic letters, drop kasra, drop board prefixes once
    each (sparing the listed name), then replace whole alias spellings. No
    trimming or truncation. Normalizing twice may change a value again.
    """
    stripped = with_prefixes_stripped(df, source, _STEM + "_in", rules)
    return with_aliases_applied(stripped, _STEM + "_in", target, rules).drop(_STEM + "_in")


def with_suffix_stripped(df: DataFrame, source: str, target: str, rules: SymbolRules) -> DataFrame:
    """Add ``target`` = ``source`` without one trailing JEEM, unless protected.

    A value equal to a protected name minus its last letter becomes that
    protected name, so a bare stem of a protected name gains the letter.
    """
    staged = (df.withColumn(_STEM, sx.drop_spare_suffix(F.col(source)))
              .join(rules.protected_stems(), on=_STEM, how="left"))
    return (staged.withColumn(target, F.coalesce(F.col(_PROTECTED), F.col(_STEM)))
            .drop(_STEM, _PROTECTED))


def normalize_symbol_column(df: DataFrame, column: str, rules: SymbolRules) -> DataFrame:
    """Replace ``column`` in place by its normalized form, keeping column order."""
    tmp = "_sym_normalized"
    out = with_normalized_symbol(df, column, tmp, rules)
    return out.select(*[F.col(tmp).alias(c) if c == column else F.col(c) for c in df.columns])


def distinct_raw_symbols(columns: Iterable[DataFrame]) -> DataFrame:
    """Distinct non-NULL values over one-column frames, as column ``raw``.

    Each frame is reduced to its distinct values before the union, so the
    shuffle carries at most one row per spelling and partition.
    """
    frames = [df.select(F.col(df.columns[0]).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
              for df in columns]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
