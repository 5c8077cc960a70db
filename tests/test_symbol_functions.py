"""Ticker cleaning rules on hand-written spellings, NULL included. The
tickers are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tradeledger.functions import symbols as sx
from tradeledger.operators.symbols import SymbolRules, with_normalized_symbol, with_suffix_stripped


def s(*code_points: int) -> str:
    return "".join(chr(c) for c in code_points)


@pytest.fixture(scope="module")
def rules(spark):
    table = spark.createDataFrame(
        [(s(0x630, 0x648, 0x628), "spare"), (s(0x627, 0x648, 0x62C), "protect"),
         (s(0x627, 0x648, 0x62C), "protect")],
        "symbol string, kind string")
    aliases = spark.createDataFrame([(s(0x645, 0x627, 0x20, 0x20), s(0x645, 0x627))],
                                    "raw_symbol string, symbol string")
    return SymbolRules(table, aliases)


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_fold_letters(spark):
    assert run(spark, sx.fold_letters, [s(0x643, 0x64A, 0x649), None]) == [s(0x6A9, 0x6CC, 0x6CC), None]


def test_strip_kasra(spark):
    out = run(spark, sx.strip_kasra, [s(0x62F, 0x650, 0x631), s(0x645, 0x650), None])
    assert out == [s(0x62F, 0x631), s(0x645, 0x650), None]


def test_remove_spaces_and_zero_width(spark):
    assert run(spark, sx.remove_spaces, [s(0x645, 0x20, 0x627), None]) == [s(0x645, 0x627), None]
    assert run(spark, sx.remove_zero_width, [s(0x645, 0x200C, 0x627, 0x200D)]) == [s(0x645, 0x627)]


@pytest.mark.parametrize("raw,expected", [
    (s(0x630, 0x648, 0x628), s(0x630, 0x648, 0x628)),            # the spared name
    (s(0x630, 0x648, 0x628, 0x62D), s(0x648, 0x628, 0x62D)),     # a longer name is not spared
    (s(0x630, 0x6AF, 0x698, 0x698, 0x645), s(0x645)),            # all three prefixes in turn
    (s(0x630, 0x630, 0x645), s(0x630, 0x645)),                   # one THAL only
    (s(0x645, 0x627, 0x20, 0x20), s(0x645, 0x627)),              # alias key with trailing spaces
    (s(0x643, 0x64A), s(0x6A9, 0x6CC)),                          # folded letters
    (None, None),
])
def test_normalize(spark, rules, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert with_normalized_symbol(df, "raw", "clean", rules).first()["clean"] == expected


@pytest.mark.parametrize("raw,expected", [
    (s(0x645, 0x627, 0x62C), s(0x645, 0x627)),                   # suffix dropped
    (s(0x627, 0x648, 0x62C), s(0x627, 0x648, 0x62C)),            # protected name kept
    (s(0x627, 0x648), s(0x627, 0x648, 0x62C)),                   # bare stem promoted
    (None, None),
])
def test_strip_suffix(spark, rules, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert with_suffix_stripped(df, "raw", "clean", rules).first()["clean"] == expected


def test_normalize_keeps_row_count_with_repeated_rules(spark, rules):
    values = [(s(0x630, 0x648, 0x628),), (s(0x627, 0x648),), (None,)] * 3
    df = spark.createDataFrame(values, "raw string")
    assert with_suffix_stripped(with_normalized_symbol(df, "raw", "n", rules), "n", "c", rules).count() == 9
