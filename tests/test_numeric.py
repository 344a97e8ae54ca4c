import math

from pyspark.sql import functions as F

from gridmix.functions.numeric import half_even, half_even_exact, half_up


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_half_even_and_half_up_on_ties(spark):
    r = one(
        spark,
        half_even(F.lit(0.125), 2), half_even(F.lit(1.015), 2), half_up(F.lit(0.125), 2),
        half_up(F.lit(1.015), 2), half_up(F.lit(134868.5), 0), half_even(F.lit(134868.5), 0),
    )
    assert list(r) == [0.12, 1.01, 0.13, 1.01, 134869.0, 134868.0]


def test_rounding_never_gives_negative_zero(spark):
    r = one(spark, half_even(F.lit(-0.001), 2), half_up(F.lit(-0.001), 2))
    assert all(math.copysign(1.0, v) == 1.0 for v in r)


def test_nan_and_infinity_pass_through(spark):
    r = one(spark, half_even(F.lit(float("nan")), 2), half_even(F.lit(float("inf")), 2))
    assert math.isnan(r[0]) and r[1] == float("inf")


def test_exact_decimal_tie_rounds_to_even(spark):
    r = one(spark, half_even_exact(F.lit(644.445).cast("decimal(38,16)"), 2), half_even_exact(F.lit(0.135).cast("decimal(38,16)"), 2))
    assert list(r) == [644.44, 0.14]
