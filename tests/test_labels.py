"""Test boundary values and null handling for order line labels."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from tillworks import DEFAULTS
from tillworks.functions import labels
from tillworks.functions.identifiers import parse_numeric_id, strip_commas


@pytest.fixture
def check(spark):
    """Return a column assertion helper. Each case lists the inputs in `schema` order, then the expected value."""

    def assert_labels(label_expr, schema, cases):
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert [
            tuple(row) for row in df.withColumn("label", label_expr).collect()
        ] == cases

    return assert_labels


def test_price_tier(check):
    def make_cases(is_adult, *prices):
        return [
            (Decimal(price), is_adult, tier)
            for price, tier in zip(prices, ["lpp", "mpp", "mpp", "hpp"])
        ]

    cases = make_cases(True, "498.99", "499", "1599.99", "1600") + make_cases(
        False, "398.99", "399", "999.99", "1000"
    )
    cases += [
        (None, True, "exception"),
        (None, False, "exception"),
        (Decimal(-1), False, "lpp"),
    ]
    check(
        labels.price_tier(col("price"), col("adult"), DEFAULTS),
        "price decimal(18,2), adult boolean",
        cases,
    )


def test_city_labels(check):
    tiers = [
        ("Tier 1", "Tier 1"),
        ("Tier 3", "Tier 3"),
        *((other, "Tier 4+") for other in ("Tier 4", "tier 1", None)),
    ]
    check(labels.city_tier(col("listed")), "listed string", tiers)
    check(
        labels.city_type(col("listed")),
        "listed string",
        [("1_core", "1_core"), ("", ""), (None, "4_others")],
    )


def test_full_year_period(check):
    cases = [
        (2021, "exception"),
        (2022, "2022_fy"),
        (2023, "2023_fy"),
        (2024, "exception"),
        (None, "exception"),
    ]
    check(
        labels.full_year_period(col("year"), DEFAULTS.report_years), "year int", cases
    )


def test_year_to_date_period(check):
    cases = [
        (date(2023, 1, 1), 2022, "exception"),
        (date(2023, 1, 2), 2023, "2023_ytd"),
        (date(2023, 2, 21), 2023, "2023_ytd"),
        (date(2023, 2, 22), 2023, "exception"),
        (date(2023, 12, 31), 2023, "exception"),
        (date(2024, 1, 1), 2024, "2024_ytd"),
        (date(2024, 2, 20), 2024, "2024_ytd"),
        (date(2024, 2, 21), 2024, "exception"),
        (date(2024, 1, 20), None, None),
        (date(2023, 6, 1), None, "exception"),
        (None, None, "exception"),
    ]
    check(
        labels.year_to_date_period(col("day"), col("year"), DEFAULTS.ytd_windows),
        "day date, year int",
        cases,
    )


def test_life_stages(check):
    cases = [
        (2023, 6, 2023, 6, [2022], ["new", "new"]),
        (2023, 6, 2023, 5, [2022], ["new", "retained"]),
        (2023, 6, 2023, 5, [2023], ["new", "other"]),
        (2023, 2, 2023, 10, [2022], ["new", "exception"]),
        (2023, 1, 2022, 12, [2022], ["retained", "retained"]),
        (2023, 6, 2020, 9, [2021, 2023], ["other", "other"]),
        (2023, 6, 2020, 9, None, ["other", "other"]),
        (2023, 12, 2024, 1, [2022], ["exception", "exception"]),
        (2023, 6, None, None, [2022], ["exception", "exception"]),
        (None, None, 2022, 1, [2022], ["exception", "exception"]),
    ]
    schema = (
        "trans_year int, trans_month int, reg_year int, reg_month int, years array<int>"
    )
    check(array(*labels.life_stages(col("years")).values()), schema, cases)


def test_gender(check):
    cases = [(0, "u"), (1, "m"), (2, "f"), (9, "exception"), (None, "exception")]
    check(labels.gender(col("code")), "code int", cases)


def test_age_truncates_toward_zero(check):
    ages = {0: 0, 364: 0, 365: 1, 14599: 39, 14600: 40, -364: 0, -365: -1}
    cases = [
        (DEFAULTS.age_date - timedelta(days=days), years)
        for days, years in ages.items()
    ]
    check(
        labels.age(col("birthday"), DEFAULTS.age_date),
        "birthday date",
        [*cases, (None, None)],
    )


def test_numeric_id_parsing_requires_canonical_integers(check):
    invalid_cases = [
        (raw_id, None)
        for raw_id in ["07", "7.0", " 7", "+7", "7e0", "", "x", "9" * 20, None]
    ]
    check(
        parse_numeric_id(col("id")),
        "id string",
        [("7", 7), ("-7", -7), ("0", 0), *invalid_cases],
    )
    check(
        strip_commas(col("id")),
        "id string",
        [("1,234,5", "12345"), (" 1,2", " 12"), (None, None)],
    )
