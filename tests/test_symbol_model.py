"""Ticker cleaning against a plain-Python model of its rules, on random
strings over the letters the rules treat specially."""

import random

from pyspark.sql import functions as F

from tradeledger.operators.symbols import SymbolRules, with_normalized_symbol, with_suffix_stripped

THAL, GAF, JEH, KASRA, JEEM = "\u0630", "\u06AF", "\u0698", "\u0650", "\u062C"
KASRA_AFTER = set("\u062F\u0628\u0632\u0630\u0634\u0633")
FOLD = {"\u0643": "\u06A9", "\u0649": "\u06CC", "\u064A": "\u06CC"}
ALPHABET = [THAL, GAF, JEH, KASRA, JEEM, "\u0643", "\u0649", "\u064A", "\u06CC", "\u062F", "\u0628",
            "\u0645", "\u0627", "\u0648", " ", "\u200C", "1"]
SPARED = THAL + "\u0648\u0628"
PROTECTED = "\u0627\u0648" + JEEM
ALIASES = {"\u0645\u0627  ": "\u0645\u0627", "\u0627\u0648": "\u0627\u0648\u0627"}


def model_normalize(raw):
    if raw is None:
        return None
    s = "".join(FOLD.get(c, c) for c in raw)
    s = "".join(_strip_kasra_once(s))
    if s.startswith(THAL) and s != SPARED:
        s = s[1:]
    if s.startswith(GAF + JEH):
        s = s[2:]
    if s.startswith(JEH):
        s = s[1:]
    return ALIASES.get(s, s)


def _strip_kasra_once(s):
    # A kasra goes when the character before it in the input is a listed
    # letter; removing one does not expose another.
    return [c for i, c in enumerate(s) if not (c == KASRA and i > 0 and s[i - 1] in KASRA_AFTER)]


def model_suffix(s):
    if s is None:
        return None
    stem = s[:-1] if s.endswith(JEEM) else s
    return PROTECTED if stem == PROTECTED[:-1] else stem


def test_normalize_and_suffix_match_the_model(spark):
    rng = random.Random(7)
    values = {None, SPARED, SPARED + "\u062D", THAL + THAL, PROTECTED, PROTECTED[:-1], "\u0645\u0627  "}
    while len(values) < 3000:
        values.add("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 7))))
    rules = SymbolRules(
        spark.createDataFrame([(SPARED, "spare"), (PROTECTED, "protect")], "symbol string, kind string"),
        spark.createDataFrame(list(ALIASES.items()), "raw_symbol string, symbol string"))
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = with_suffix_stripped(with_normalized_symbol(df, "raw", "norm", rules), "norm", "held", rules)
    for r in out.select("raw", "norm", "held").collect():
        assert r.norm == model_normalize(r.raw), [hex(ord(c)) for c in r.raw]
        assert r.held == model_suffix(model_normalize(r.raw))
    assert out.count() == len(values)
    assert out.filter(F.col("raw").isNull()).first().norm is None
