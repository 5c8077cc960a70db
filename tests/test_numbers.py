"""Quantity parsing, exact rounding and time conversion."""

from decimal import Decimal

from pyspark.sql import functions as F

from tradeledger.functions.numbers import parse_integer_text, ratio_half_up, rial_to_units, seconds_within_day


def test_parse_integer_text(spark):
    values = [" 120 ", "007", "-249", "+5", "120.7", "", None, "99999999999999999999", "1 2", "\t8\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_integer_text(F.col("t"))).collect()]
    assert got == [120, 7, -249, 5, None, None, None, None, None, 8]


def test_ratio_half_up_is_exact(spark):
    pairs = [(a, b) for b in range(1, 60) for a in range(0, b + 1)] + [(201, 400), (1, 0), (None, 3), (-1, 2000)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select("a", "b", ratio_half_up(F.col("a"), F.col("b"), 3).alias("r")).collect()
    for a, b, r in got:
        if a is None or b == 0:
            assert r is None
            continue
        exact = (Decimal(abs(a)) / Decimal(b)).quantize(Decimal("0.001"), rounding="ROUND_HALF_UP")
        assert r == float(exact.copy_sign(Decimal(a) if a else Decimal(1)))


def test_rial_to_units_keeps_seven_places(spark):
    df = spark.createDataFrame([(1,), (123456789,), (None,)], "v bigint")
    got = [r[0] for r in df.select(rial_to_units(F.col("v"))).collect()]
    assert got == [Decimal("0.0000001"), Decimal("12.3456789"), None]


def test_seconds_within_day(spark):
    df = spark.createDataFrame([(0,), (93015,), (235959,), (None,)], "t int")
    got = [r[0] for r in df.select(seconds_within_day(F.col("t"))).collect()]
    assert got == [0, 34215, 86399, None]


def test_overflow_gives_null_not_an_error(spark):
    from tradeledger.functions.numbers import add_or_null, imputed_value
    big = 2**62
    df = spark.createDataFrame([(None, big, 8), (0, 3, 4), (5, big, 8)], "v bigint, shares bigint, price bigint")
    got = [r[0] for r in df.select(imputed_value(F.col("v"), F.col("shares"), F.col("price"))).collect()]
    assert got == [None, 12, 5]
    sums = df.select(add_or_null(F.col("shares"), F.col("shares"), F.col("price"))).collect()
    assert [r[0] for r in sums] == [None, 10, None]
