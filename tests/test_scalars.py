import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unix_micros

from staytrail.functions import dates, text
from staytrail.functions.student_t import two_sided_p_value
from staytrail.operators.summaries import create_small_df


def assert_column_function(spark, func, cases, data_type="string"):
    df = create_small_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", func(col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_mixed_format_dates_are_parsed_day_first(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    april_3 = [
        "2025-04-03",
        "2025-4-3",
        "03/04/2025",
        "3-4-2025",
        "03.04.2025",
        "2025/4/3",
        "20250403",
    ]
    malformed_dates = [
        "31/02/2025",
        "2025-04-03 ",
        "2025-04-03\n",
        "3/4/25",
        "0000-01-01",
        "2025-004-03",
    ]
    invalid_dates = [*malformed_dates, "(not set)", "", None]
    cases = {
        **dict.fromkeys(april_3, date(2025, 4, 3)),
        "04/23/2025": date(2025, 4, 23),
        **dict.fromkeys(invalid_dates),
    }
    assert_column_function(
        spark, lambda value: dates.parse_date(value, *dates.MIXED_DATES), cases
    )


def test_timestamps_are_floored_before_and_after_epoch(spark):
    assert_column_function(
        spark,
        lambda micros: unix_micros(dates.to_millisecond_timestamp(micros)),
        {1_999: 1_000, -1: -1_000, None: None},
        "bigint",
    )
    assert_column_function(
        spark,
        lambda micros: dates.seconds_between(lit(500_900), micros),
        {2_000_100: 1.5, 0: -0.5, None: None},
        "bigint",
    )
    assert_column_function(
        spark,
        dates.utc_day,
        {-1: date(1969, 12, 31), dates.MICROS_PER_DAY - 1: date(1970, 1, 1)},
        "bigint",
    )


def test_parse_amount_accepts_only_finite_decimals(spark):
    invalid_amounts = dict.fromkeys(
        ["120,5", "NaN", "Infinity", "1e999", "12d", "0x1p3", "", None]
    )
    assert_column_function(
        spark,
        text.parse_amount,
        {"120.5": 120.5, "['120.5']": 120.5, "0": 0.0, "-.5": -0.5, **invalid_amounts},
    )


def test_url_host_preserves_port_and_case(spark):
    cases = {
        "https://H1.example:8443/x": "H1.example:8443",
        "a.example/?next=http://b.example/http://c.example": "b.example",
        "HTTPS://a.example/": None,
        None: None,
    }
    assert_column_function(spark, text.url_host, cases)


def test_is_blank_handles_unicode_whitespace(spark):
    assert_column_function(
        spark,
        text.is_blank,
        {"": True, " \t\u00a0\u2003": True, " a": False, None: None},
    )


@pytest.mark.parametrize("t", [0.0, 0.01, 0.7, -1.7, 1.8, 4.0, 30.0])
def test_p_value_matches_closed_forms(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-10
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10
    )
    assert two_sided_p_value(t, 1e10) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-4, abs=0
    )


@pytest.mark.parametrize("degrees", [30, 2_500, 250_000])
@pytest.mark.parametrize("t", [0.5, 1.74, 6.0])
def test_p_value_matches_numerical_integration(t, degrees):
    grid = np.linspace(t, t + 60, 600_001)
    scale = math.exp(
        math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    ) / math.sqrt(degrees * math.pi)
    tail_probability = np.trapezoid(
        scale * (1 + grid**2 / degrees) ** (-(degrees + 1) / 2), grid
    )
    assert two_sided_p_value(t, degrees) == pytest.approx(
        2 * tail_probability, rel=1e-6, abs=0
    )


def test_negligible_p_value_is_zero():
    assert two_sided_p_value(38.0, 1e6) == 0.0
