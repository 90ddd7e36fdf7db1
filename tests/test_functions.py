import math
import random
import statistics
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from railgauge.functions import arithmetic, dates, geo, names, parsing
from railgauge.operators.calendar import build_date_dimension
from railgauge.operators.columns import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper, ``check(function, {input: expected})``, that asserts a column function's output for each input."""

    def assert_outputs(function, cases: dict, data_type: str = "string"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(df.select("value", function(col("value"))).collect()) == cases

    return assert_outputs


def as_column_function(build_sql, *args):
    """Wrap a SQL expression builder as a column function over the ``value`` column."""
    return lambda _: expr(build_sql("value", *args))


def test_line_name_rules_differ_by_source(check):
    check(
        as_column_function(names.canonical_line, names.FISCAL_LINE_KEYWORDS),
        {"Gold total": "BTS Gold Line", " x ": " x "},
    )
    check(
        lambda c: names.label_by_keyword(c, names.REPORT_HEADER_LINE_KEYWORDS),
        {
            "Gold total": "BTS Total",
            "สายสีลม": "BTS Silom Line",
            "green": None,
            None: None,
        },
    )


def test_operator_name_mapping(check):
    check(
        as_column_function(names.canonical_operator),
        {"bts": "BTSC", " BTS": " BTS", "Bem": "BEM", "the srtet co": "SRTET"},
    )
    check(
        as_column_function(names.operator_of_line),
        {"BTS x": "BTSC", "MRTx": "BEM", "mrt x": "Other"},
    )


def test_title_case_capitalizes_after_any_separator(check):
    cases = {
        "mo-chit (OLD) 9TH": "Mo-Chit (Old) 9th",
        "é_a'b": "É_A'B",
        "": "",
        None: None,
    }
    check(as_column_function(names.title_case), cases)


def test_parse_number(check):
    valid = {
        "1,234.5": 1234.5,
        "๑๒": 12.0,
        "1 000": 1000.0,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
    }
    invalid = [
        "",
        None,
        "12d",
        "nan",
        "Infinity",
        "1e999",
        "1_000",
        "(5)",
        "1\xa0000",
        "1\n",
        "0x10",
        ".",
        "1.2.3",
    ]
    check(
        lambda c: parsing.parse_number(parsing.normalize_digits(c)),
        valid | dict.fromkeys(invalid),
    )


def test_parse_amount_rounds_without_floating_point_error(check):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e16": None,
        "1e-999999999": None,
    }
    check(
        parsing.parse_amount, cases | {"9007199254740993": Decimal("9007199254740993")}
    )


def test_parse_year(check):
    check(
        parsing.parse_year,
        {
            "FY2023/24": 2023,
            "2566": 2023,
            "2566 (2020)": 2020,
            "2009": None,
            "๒๕๖๖": None,
        },
    )


def test_parse_period(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03": date(2024, 3, 1),
        "mAY 2024": date(2024, 5, 1),
    }
    invalid = [
        "2023-02-29",
        "2024-13",
        "2024-3",
        "2024",
        "Mar 2024",
        "May  2024",
        "May 0000",
        "2024-03\n",
        "",
        None,
    ]
    check(parsing.parse_period, valid | dict.fromkeys(invalid))


def test_strips_only_leading_and_trailing_whitespace(check):
    long_inner_whitespace = "a" + " " * 200_000 + "b"
    check(
        parsing.strip_white_space,
        {"\xa0 a b\n　": "a b", "  ": "", long_inner_whitespace: long_inner_whitespace},
    )


def test_time_slots_and_rush_hours(check):
    slot_by_hour = {
        0: "morning_rush",
        9: "morning_rush",
        10: "midday",
        14: "midday",
        15: "evening_rush",
        20: "late_night",
    }
    check(
        dates.time_slot,
        {datetime(2024, 1, 1, hour, 59): slot for hour, slot in slot_by_hour.items()},
        "timestamp_ntz",
    )
    check(
        dates.is_rush_hour,
        {6: False, 7: True, 9: True, 10: False, 17: True, 19: True, 20: False},
        "int",
    )
    with pytest.raises(ValueError, match="Unknown time slot"):
        dates.resolve_time_slots("noon")


def test_date_dimension(spark):
    days = {row.full_date: row for row in build_date_dimension(spark).collect()}
    assert len(days) == 3287
    sunday = days[date(2024, 12, 1)]
    assert sunday[:8] == (
        20241201,
        date(2024, 12, 1),
        0,
        "Sunday   ",
        "อาทิตย์",
        True,
        False,
        None,
    )
    assert sunday[8:] == (48, 12, "December ", 4, 2024, 2025)
    assert (days[date(2024, 12, 30)].week_of_year, days[date(2024, 12, 30)].year) == (
        1,
        2024,
    )
    assert [days[day].fiscal_year for day in (date(2024, 3, 31), date(2024, 4, 1))] == [
        2024,
        2025,
    ]


def test_ratios_are_rounded_exactly(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-2000, 2000), rng.choice([-8, 3, 7, 40, 200])) for _ in range(500)
    ]
    pairs += [
        (10**15 // 200 - 1, 10**15),
        (10**15 // 200, 10**15),
        (2**63 - 1, 1),
        (1, 0),
    ]
    df = create_small_dataframe(spark, pairs, "a long, b long")
    for a, b, ratio in df.select(
        "a", "b", arithmetic.rounded_ratio(col("a"), col("b"), 2)
    ).collect():
        hundredths = b and math.floor(abs(Fraction(a, b)) * 100 + Fraction(1, 2)) * (
            1 if a * b > 0 else -1
        )
        assert repr(ratio) == repr(hundredths / 100 if b else None)


def test_variance_is_exact_for_large_values(spark):
    int_limit = 2**31
    groups = {
        "small": [1, 2, 4],
        "huge": [int_limit - 4, int_limit - 3, int_limit - 1],
        "wide": [-int_limit, int_limit - 1] * 3,
        "one": [5],
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, xs in groups.items() for x in [*xs, None]],
        "key string, x int",
    )
    variance = arithmetic.sample_variance(
        count("x"), F.sum("x"), arithmetic.sum_of_squares(col("x"))
    )
    actual = dict(df.groupBy("key").agg(variance).collect())
    assert actual["small"] == actual["huge"] == pytest.approx(7 / 3, rel=1e-15)
    assert actual["wide"] == pytest.approx(
        statistics.variance(groups["wide"]), rel=1e-15
    )
    assert actual["one"] is None


def test_sum_of_amounts_matches_builtin_sum(spark):
    max_amount = "9999999999999999.99"
    groups = {
        "huge": [max_amount] * 2_000,
        "carried": ["9999999.99", "0.01", "10000000.00"],
        "signed": [f"-{max_amount}", "-0.01", "12345678.90", None],
        "empty": [None],
        None: ["0.00"],
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        "key string, x string",
    )
    amount = col("x").cast(arithmetic.AMOUNT_TYPE)
    actual_df, expected_df = (
        df.groupBy("key").agg(sum_fn(amount).alias("sum"))
        for sum_fn in (arithmetic.sum_of_amounts, F.sum)
    )
    assert actual_df.schema == expected_df.schema
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_t_distribution_matches_closed_forms(spark):
    df = create_small_dataframe(
        spark, [(t,) for t in (-30.0, 0.0, 0.5, 4.0)], "t double"
    )
    p_values = [
        arithmetic.student_t_two_tailed(col("t"), lit(dof)) for dof in (1.0, 2.0)
    ]
    for t, p_one_dof, p_two_dof in df.select("t", *p_values).collect():
        assert p_one_dof == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-9)
        assert p_two_dof == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-9)


def test_haversine_distance(spark):
    def make_point(latitude, longitude):
        return struct(
            lit(latitude).alias("latitude"),
            lit(longitude).cast("double").alias("longitude"),
        )

    origin = make_point(13.8024, 100.5533)
    destinations = [
        make_point(13.7454, 100.5342),
        origin,
        make_point(-13.8024, -79.4467),
        make_point(13.0, None),
    ]
    near, same, antipode, unknown = (
        spark.range(1)
        .select(
            *(geo.haversine_km(origin, destination) for destination in destinations)
        )
        .first()
    )
    assert (near, same, unknown) == (pytest.approx(6.6653, abs=1e-4), 0, None)
    assert antipode == pytest.approx(math.pi * 6371)
