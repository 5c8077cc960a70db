"""Column expressions that clean exchange ticker text.

Every function maps a string Column to a string Column with built-in Spark
expressions only, so the work stays inside whole-stage code generation and
runs once per row with no Python on the executors. NULL maps to NULL.

Characters are written as code-point escapes: several Persian and Arabic
letters look alike and right-to-left text reorders on screen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic letter forms and the Persian letters that replace them:
# KAF U+0643 -> KEHEH U+06A9, ALEF MAKSURA U+0649 -> FARSI YEH U+06CC,
# YEH U+064A -> FARSI YEH U+06CC.
ARABIC_FORMS = "\u0643\u0649\u064A"
PERSIAN_FORMS = "\u06A9\u06CC\u06CC"

# The kasra mark, and the letters after which it is dropped:
# DAL U+062F, BEH U+0628, ZAIN U+0632, THAL U+0630, SHEEN U+0634, SEEN U+0633.
KASRA = "\u0650"
KASRA_LETTERS = "\u062F\u0628\u0632\u0630\u0634\u0633"

# Board prefixes removed from the start of a ticker, in this order and once
# each: THAL U+0630, then GAF JEH U+06AF U+0698, then JEH U+0698.
THAL_PREFIX = "\u0630"
GAF_JEH_PREFIX = "\u06AF\u0698"
JEH_PREFIX = "\u0698"

# The spare letter some holding tickers carry at the end: JEEM U+062C.
SPARE_SUFFIX = "\u062C"

# Zero-width non-joiner U+200C and zero-width joiner U+200D.
ZERO_WIDTH = "\u200C\u200D"


def _drop_first(c: Column, n: int) -> Column:
    """The text after its first ``n`` characters, with no length cap."""
    return c.substr(F.lit(n + 1), F.length(c))


def fold_letters(c: Column) -> Column:
    """Replace Arabic letter forms by their Persian forms; length is kept."""
    return F.translate(c, ARABIC_FORMS, PERSIAN_FORMS)


def strip_kasra(c: Column) -> Column:
    """Remove a kasra that directly follows one of ``KASRA_LETTERS``."""
    return F.regexp_replace(c, f"([{KASRA_LETTERS}]){KASRA}", "$1")


def strip_prefixes(c: Column, spared: Column) -> Column:
    """Drop the board prefixes once each, in order.

    ``spared`` is a boolean Column that is true where the whole value is a
    name whose leading THAL belongs to the name itself; such a value keeps
    it. The result is not idempotent: a doubled THAL keeps one.
    """
    thal = F.when(c.startswith(THAL_PREFIX) & ~F.coalesce(spared, F.lit(False)),
                  _drop_first(c, 1)).otherwise(c)
    gaf_jeh = F.when(thal.startswith(GAF_JEH_PREFIX), _drop_first(thal, 2)).otherwise(thal)
    return F.when(gaf_jeh.startswith(JEH_PREFIX), _drop_first(gaf_jeh, 1)).otherwise(gaf_jeh)


def drop_spare_suffix(c: Column) -> Column:
    """Remove one trailing JEEM, if present."""
    return F.when(c.endswith(SPARE_SUFFIX),
                  c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def remove_spaces(c: Column) -> Column:
    """Delete every U+0020; other white space stays."""
    return F.translate(c, " ", "")


def remove_zero_width(c: Column) -> Column:
    """Delete zero-width joiners and non-joiners."""
    return F.translate(c, ZERO_WIDTH, "")
