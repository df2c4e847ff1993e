import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tallymart.functions import money
from tests.support import settings


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value > 0 else -unscaled, 10**scale)


def test_division_rounding_matches_exact_fractions(spark):
    rng = random.Random(3)
    cents = [
        (rng.randint(-(10**k), 10**k), rng.randint(1, 10**j))
        for k in range(1, 25)
        for j in range(1, 19)
    ]
    cents += [
        (numerator, denominator)
        for numerator in range(-30, 30)
        for denominator in (-2000, -8, 200, 400, 2000)
    ]
    cents += [(49_999_999_999, 10**13), (4_999_999_999, 10**13)]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    df = spark.createDataFrame(pairs, "top decimal(38,2), bottom decimal(38,2)")

    results = df.select(
        "*", money.average("top", "bottom"), money.percent("top", "bottom")
    ).collect()

    for numerator, denominator, average, percent in results:
        exact = Fraction(numerator) / Fraction(denominator)
        assert Fraction(average) == round_half_up(exact, 2)
        assert percent == float(round_half_up(100 * exact, 1))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_zero_denominator_or_null_operand_returns_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.sql(
            "FROM VALUES (1.0, 0.0), (0.0, 0.0), (NULL, 1.0), (1.0, NULL) AS t(top, bottom) SELECT *"
        )
        results = df.select(
            money.percent("top", "bottom"), money.average("top", "bottom")
        ).collect()
    assert results == [(None, None)] * 4


def test_discounted_total_is_rounded_once(spark):
    lines = [
        (Decimal(price), quantity, discount and Decimal(discount))
        for price in ("0.01", "0.05", "1.01", "604.50", "9999999999999999.99")
        for quantity in (1, -1, 3, 2**31 - 1)
        for discount in (None, "0", "50", "50.01", "15", "-3", "100", "999.99")
    ]
    df = spark.createDataFrame(
        lines, "price decimal(18,2), quantity int, discount decimal(5,2)"
    )

    results = df.select(
        "*", money.discounted_total("price", "quantity", "discount")
    ).collect()

    for price, quantity, discount, total in results:
        assert Fraction(total) == round_half_up(
            Fraction(price) * quantity * (1 - Fraction(discount or 0) / 100), 2
        )
