"""Tests for column expressions."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from playtally.functions import draws, numeric, student, text, times
from playtally.session import create_local_dataframe
from tests.support import NAN


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression on a list of values."""

    def evaluate(function, values, data_type):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [value for (value,) in df.select(function(col("x"))).collect()]

    return evaluate


def test_half_even_rounding_matches_numpy(apply):
    values = np.arange(-3000, 3000) / 1000
    rounded = apply(lambda x: numeric.round_half_even(x, 2), values.tolist(), "double")
    assert rounded == values.round(2).tolist()


def test_half_away_rounding(apply):
    rounded = apply(
        lambda x: numeric.round_half_away(x, 1), [0.25, -0.25, -0.01, None], "double"
    )
    assert list(map(repr, rounded)) == ["0.3", "-0.3", "0.0", "None"]


def test_nan_is_converted_to_null(apply):
    assert apply(numeric.nan_to_null, [NAN, None, 0.0], "double") == [None, None, 0.0]


def test_normalize_name_lowercases_and_trims_unicode_whitespace(apply):
    names = ["\t ÉCLAT  2\u00a0\n", "\u2003", None]
    assert apply(text.normalize_name, names, "string") == ["éclat  2", "", None]


def test_label_formatting(apply):
    assert apply(text.capitalize, ["hARD core", "", None], "string") == [
        "Hard core",
        "",
        None,
    ]
    assert apply(text.title_label, ["total_spent_usd"], "string") == ["Total Spent Usd"]
    assert apply(text.signed_label, [0.4, 0.0, -0.001], "double") == [
        "+0.40",
        "+0.00",
        "-0.00",
    ]
    assert apply(text.count_label, [1234567], "long") == ["1,234,567"]
    assert apply(times.date_label, [date(2025, 1, 5)], "date") == ["Jan 05"]
    assert apply(times.hour_label, [0, 1, 12, 23], "int") == [
        "12am",
        "1am",
        "12pm",
        "11pm",
    ]


def test_peak_hours_can_span_midnight(apply):
    hours = list(range(24))
    evening_flags = apply(times.peak_hour_flag, hours, "int")
    midday_flags = apply(lambda hour: times.peak_hour_flag(hour, 12, 13), hours, "int")
    assert np.flatnonzero(evening_flags).tolist() == [0, 1, 2, 19, 20, 21, 22, 23]
    assert np.flatnonzero(midday_flags).tolist() == [12, 13]


def test_calendar_parts_use_iso_week_and_calendar_year(apply):
    def to_calendar_struct(day):
        return struct(
            *[value.alias(name) for name, value in times.calendar_parts(day).items()]
        )

    (row,) = apply(to_calendar_struct, [date(2024, 12, 30)], "date")
    assert tuple(row) == (2024, 4, 12, "December", 1, "Monday", False)


def test_parse_date_accepts_only_valid_iso_dates(apply):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "",
    ]
    assert apply(times.parse_date, inputs, "string") == [date(2024, 2, 29)] + [None] * 6


def test_time_arithmetic_ignores_session_time_zone_dst(apply):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 5)
    day_before = times.timestamp_literal(dst_gap_ts - timedelta(hours=23, minutes=45))

    def evaluate_in_dst_gap(function):
        return apply(function, [dst_gap_ts], "timestamp_ntz")[0]

    assert evaluate_in_dst_gap(times.hour_start) == datetime(2025, 3, 9, 2)
    assert (
        evaluate_in_dst_gap(lambda ts: times.seconds_between(day_before, ts)) == 85_500
    )
    assert evaluate_in_dst_gap(lambda ts: times.whole_days_between(day_before, ts)) == 0


def test_time_buckets_keep_equal_width_before_epoch(apply):
    values = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1, 0, 29, 59),
    ]
    buckets = apply(
        lambda x: times.time_bucket(x, timedelta(minutes=30)), values, "timestamp_ntz"
    )
    assert buckets == [-1, 0]


def test_extreme_durations_do_not_overflow(apply):
    start = times.timestamp_literal(datetime(2025, 1, 1))
    end_times = apply(
        lambda x: times.add_minutes(start, x), [0.01, 1e300, math.inf], "double"
    )
    assert end_times == [
        datetime(2025, 1, 1, 0, 0, 0, 600000),
        *[datetime(9999, 12, 31)] * 2,
    ]


def test_p_values_match_closed_forms(apply):
    t_stats = [0.0, 0.3, -2.5, 40.0]
    closed_forms = {
        1: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        10**13: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    for df, closed_form in closed_forms.items():
        actual = apply(
            partial(student.two_sided_p_value, df=lit(df)), [*t_stats, None], "double"
        )
        assert actual == pytest.approx([*map(closed_form, t_stats), None], abs=1e-11)


def test_critical_values_match_published_tables(apply):
    actual = apply(
        lambda df: student.critical_value(0.95, df), [1, 10, 120, 10**12, 0, -2], "long"
    )
    assert actual == pytest.approx(
        [12.706205, 2.228139, 1.979930, 1.959964, None, None], abs=1e-6
    )


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    columns = [
        draws.uniform(1, "a", "id"),
        draws.uniform(2, "a", "id"),
        draws.uniform(1, "b", "id"),
        draws.standard_normal(1, "a", "id"),
    ]
    sample = np.array(spark.range(20_000).select(columns).collect())
    assert sample.mean(axis=0) == pytest.approx([0.5, 0.5, 0.5, 0], abs=0.02)
    assert sample.var(axis=0) == pytest.approx([1 / 12, 1 / 12, 1 / 12, 1], rel=0.04)
    assert np.corrcoef(sample.T) == pytest.approx(np.eye(4), abs=0.03)
