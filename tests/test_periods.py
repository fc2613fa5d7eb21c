"""Test parsing of lookback durations, absolute time ranges and window rules."""

from datetime import timedelta

import pytest

from fleetgauge.periods import (
    ALL_TIME,
    Period,
    floor_time,
    parse_lookback,
    rule_seconds,
)
from fleetgauge.schemas import READINGS
from tests.support import at, column, create_dataframe


@pytest.mark.parametrize(
    ("text", "minutes"),
    [("30m", 30), ("-1h", 60), ("2d", 2880), ("soon", 60), ("", 60), ("5w", 60)],
)
def test_parse_lookback(text, minutes):
    assert parse_lookback(text) == timedelta(minutes=minutes)


def test_relative_and_absolute_ranges_parse_to_same_period():
    absolute_period = Period.parse(
        "2025-03-09T12:00:00+07:00", "2025-03-09T06:00:00Z", at(0)
    )
    assert (
        Period.parse("1h", None, at(3600))
        == Period.parse("60m", None, at(3600))
        == absolute_period
    )
    assert Period.parse(None, None, at(0)) == ALL_TIME


def test_parsed_period_bounds_are_inclusive(spark):
    readings_df = create_dataframe(
        spark,
        READINGS,
        [{"event_time": at(second)} for second in (-1e-6, 0, 3600, 3600 + 1e-6)],
    )
    filtered_df = readings_df.filter(
        Period.parse("1h", None, at(3600)).covers("event_time")
    )
    assert column(filtered_df, "event_time") == [at(0), at(3600)]


def test_window_rule_parsing_and_time_flooring():
    assert [rule_seconds(rule) for rule in ("10s", "1min", "5min", "6h", "1d")] == [
        10,
        60,
        300,
        21600,
        86400,
    ]
    assert floor_time(at(59.9), 30) == at(30)


@pytest.mark.parametrize("rule", ["7min", "0s", "2d", "30", "1m"])
def test_rejects_window_rules_that_are_malformed_or_do_not_divide_a_day(rule):
    with pytest.raises(ValueError, match="window rule"):
        rule_seconds(rule)
