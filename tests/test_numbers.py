"""Tests for rounding and monetary sums, using Python arithmetic as the reference."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from adtally.functions.numbers import money_sum, ratio, ratio_or_null, round_half_even
from adtally.schemas import DOUBLE, struct
from tests.support import evaluate_column_function, create_df


@pytest.mark.parametrize("places", [4, 6])
def test_rounding_matches_python_round(spark, places):
    rng = random.Random(places)
    quotients = [
        numerator / denominator
        for numerator in range(60)
        for denominator in range(1, 400)
    ]
    near_ties = [
        (rng.randrange(10**digits) + 0.5) / 10**places
        for digits in range(1, 18)
        for _ in range(500)
    ]
    values = [
        sign * value
        for value in [*quotients, *near_ties, 5e-324, 1e22, 1e300]
        for sign in (1, -1)
    ]
    rounded = evaluate_column_function(
        spark, lambda value: round_half_even(value, places), values, DOUBLE
    )
    assert rounded == [round(value, places) for value in values]


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    rounded = evaluate_column_function(
        spark,
        lambda value: round_half_even(value, 4),
        [1 / 32, 1 / 160, 3 / 160, None],
        DOUBLE,
    )
    assert rounded == [0.0312, 0.0063, 0.0187, None]


@pytest.mark.parametrize("tasks", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, tasks):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-6)
        for digits in range(1, 16)
    ] * 200
    amounts_df = create_df(
        spark, [{"usd": float(amount)} for amount in amounts] + [{}], struct(usd=DOUBLE)
    )
    assert amounts_df.repartition(tasks).agg(money_sum("usd")).first()[0] == sum(
        amounts
    )


def test_money_sum_does_not_overflow_when_micros_exceed_long_range(spark):
    amounts_df = spark.range(100).withColumn("usd", lit(999_999_999_999.5))
    assert amounts_df.agg(money_sum("usd")).first()[0] == Decimal("99999999999950")


def test_money_sum_returns_zero_for_empty_input(spark):
    assert (
        create_df(spark, [], struct(usd=DOUBLE)).agg(money_sum("usd")).first()[0] == 0
    )


def test_division_by_zero_returns_zero_or_null(spark):
    assert evaluate_column_function(
        spark, lambda divisor: ratio(lit(3), divisor), [0.0, 2.0], DOUBLE
    ) == [0.0, 1.5]
    assert evaluate_column_function(
        spark, lambda divisor: ratio_or_null(lit(3), divisor), [0.0, 2.0], DOUBLE
    ) == [None, 1.5]
