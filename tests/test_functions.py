"""Tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions import dates, geo, measures, parsing, text
from tests import by_hand

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    " nan\t",
    "NaN",
    "~x ",
    "é",
    "80.",
    ".5",
    ".",
    "+7",
    "-0.9",
    "2.5E2",
    "1e",
    "e5",
    "1e400",
    "1e-400",
    "0e999",
    "inf",
    "12d",
    "1f",
    "0x1F",
    "1,000",
    "1 000",
    "$1,250.00",
    "-$5",
    "$-5",
    "$ 5",
    "12.345",
    "-12.345",
    "0.005",
    "0.0049",
    "1031.0",
    "9007199254740993",
    "9007199254740993.9",
    "9.007199254740993e15",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.5",
    "2147483647.9",
    "2147483648",
    "9999999999.994",
    "9999999999.995",
    "0." + "9" * 50,
    "0" * 40 + "7",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "\N{IDEOGRAPHIC SPACE}42\xa0",
    "42\n",
    "2024-01-05",
    "2024-1-5",
    "2024/1/5",
    "01/05/2024",
    " 2024-01-05 10:11:12 ",
    "2024-01-05T10:11:12",
    "2024-01-05 10:11",
    "2024/01/05 10:11:12",
    "31/13/2024",
    "2025-02-30",
    "2024-02-29",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31",
    "2262-01-01",
    "2024",
    "2024-01",
    "24-01-05",
    "2024-01-05x",
    "1582-10-10",
]


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    tokens = [*"0123456789" * 2, *"+-.eE$, /T:\t", "2024", "-0", "/1", "\xa0", "nan"]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)
    ]


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (text.trimmed, by_hand.trimmed),
        (parsing.number, by_hand.number),
        (parsing.integer, by_hand.integer),
        (
            lambda column: parsing.integer(column, "int"),
            lambda value: by_hand.integer(value, 32),
        ),
        (parsing.price_value, by_hand.price_value),
        (parsing.cents_price, by_hand.cents_price),
        (parsing.date_value, by_hand.date_value),
    ],
)
def test_parser_matches_python_reference(spark, texts, reader, expected):
    actual = evaluate(
        spark, "text string", [(value,) for value in texts], reader(F.col("text"))
    )
    assert dict(zip(texts, actual)) == {value: expected(value) for value in texts}


def test_price_validation_rejects_scientific_notation(spark):
    actual = evaluate(
        spark,
        "price string",
        [("1e2",), ("2.5E2",), ("$12.345",)],
        parsing.checked_price(F.col("price")),
    )
    assert actual == [None, None, Decimal("12.35")]


def test_derived_measures(spark):
    cases = {
        (150.0, 200): (82.19, 0.4521, "mid"),
        (150.0, 365): (150.0, 0.0, "mid"),
        (100.0, None): (0.0, 1.0, "budget"),
        (0.125, 365): (0.12, 0.0, "budget"),
        (500.0, 730): (1000.0, 0.0, "premium"),
        (500.01, -365): (-500.01, 1.0, "luxury"),
        (-5.0, 365): (-5.0, 0.0, "unknown"),
        (None, 73): (None, 0.8, "unknown"),
    }
    derived = F.struct(*measures.derived_measures(F.col("price")).values())
    assert evaluate(
        spark, "price double, availability_365 int", list(cases), derived
    ) == list(cases.values())


def test_tier_bounds_are_configurable(spark):
    tier = measures.price_tier(
        F.col("price"), PriceTiers(budget=10, mid=20, premium=30)
    )
    assert evaluate(spark, "price int", [(0,), (20,), (21,), (31,)], tier) == [
        "budget",
        "mid",
        "premium",
        "luxury",
    ]


def test_difference_from_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(5)
    cases_in_cents = [(price, 60_000, 3) for price in range(16_990, 23_010)]
    for _ in range(500):
        cases_in_cents.append(
            (rng.randint(1, 10**12 - 1), rng.randint(1, 10**19), rng.randint(3, 10**9))
        )

    def compute_expected_pct(price: int, total: int, count: int) -> float:
        basis_points = Fraction(price * count - total, total) * 10_000
        return (
            int(abs(basis_points) + Fraction(1, 2))
            * (1 if basis_points > 0 else -1)
            / 100
        )

    rows = [
        (Decimal(price) / 100, Decimal(total) / 100, count)
        for price, total, count in cases_in_cents
    ]
    difference = measures.difference_from_mean_pct(
        F.col("price"), F.col("total"), F.col("count")
    )
    actual = evaluate(
        spark,
        "price decimal(12,2), total decimal(22,2), count bigint",
        rows,
        difference,
    )
    assert actual == [compute_expected_pct(*case) for case in cases_in_cents]


def test_license_numbers_ignore_case_and_punctuation(spark):
    rows = [("str-24 01",), ("Exempt",), ("ß-1",), (None,)]
    actual = evaluate(
        spark, "license string", rows, text.normalize_license(F.col("license"))
    )
    assert actual == ["STR2401", None, "1", None]


def test_lower_case_handles_unicode_and_preserves_collation(spark):
    names = spark.createDataFrame([("ŁĄKA É",), ("Straße",), ("DOCKS",)], "name string")
    lowered = names.select(text.lower_case(F.col("name")).alias("name"))
    assert lowered.dtypes == names.dtypes
    assert [row.name for row in lowered.collect()] == ["łąka é", "straße", "docks"]


def test_distance_handles_antimeridian_and_is_null_for_invalid_coordinates(spark):
    rows = [
        (0.0, 179.9995, 0.0, -179.9995),
        (12.5, 7.0, 12.5, 7.0),
        (91.0, 0.0, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0),
    ]
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        rows,
        geo.distance_m(("a", "b"), ("c", "d")),
    )
    assert actual == [pytest.approx(111.1949, abs=1e-3), 0.0, None, None]


def test_first_noon_boundary_is_inclusive(spark):
    rows = [(datetime(2025, 3, 1, 12),), (datetime(2025, 3, 1, 12, 0, 0, 1),)]
    actual = evaluate(
        spark,
        "instant timestamp_ntz",
        rows,
        dates.first_noon_on_or_after(F.col("instant")),
    )
    assert actual == [date(2025, 3, 1), date(2025, 3, 2)]
