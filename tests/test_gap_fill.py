from __future__ import annotations

import datetime as dt
import re

import pytest

from celeiro.analytics import gap_fill
from celeiro.plans.weather import DAILY_MEASURES
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows

DAILY_WEATHER_SCHEMA = "codigo_ibge string, data date, " + ", ".join(
    f"{name} double" for name in DAILY_MEASURES
)
OLD = dt.date(2023, 12, 31)
NEW = dt.date(2024, 1, 1)


@pytest.fixture
def places(frame):
    rows = [
        ("a", 0.0, 1.0, True),
        ("b", 0.0, 2.0, False),
        ("c", 0.0, 4.0, True),
        ("d", 0.0, 40.0, True),
    ]
    return frame(
        rows,
        "codigo_ibge string, latitude double, longitude double, has_weather boolean",
    )


@pytest.mark.parametrize("region_size", [1, 256])
def test_fills_gaps_without_shuffling_by_municipality_and_date(
    frame, places, monkeypatch, region_size
):
    monkeypatch.setattr(gap_fill, "PLACES_PER_REGION", region_size)
    weather_rows = [
        ("a", OLD, 10.0, None, 1.0, None),
        ("c", OLD, 5.0, 30.0, None, None),
        ("d", NEW, 0.0, None, None, None),
    ]
    filled_df = gap_fill.fill_weather_gaps(
        frame(weather_rows, DAILY_WEATHER_SCHEMA), places, k=2
    )
    expected = [
        ("a", OLD, 10.0, 30.0, 1.0, None, True, 1),
        ("b", OLD, 9.0, 30.0, 1.0, None, False, 3),
        ("c", OLD, 5.0, 30.0, 1.0, None, True, 1),
        (
            "d",
            OLD,
            (10 / 39**2 + 5 / 36**2) / (1 / 39**2 + 1 / 36**2),
            30.0,
            1.0,
            None,
            False,
            3,
        ),
        ("a", NEW, 0.0, None, None, None, False, 1),
        ("b", NEW, None, None, None, None, False, 0),
        ("c", NEW, 0.0, None, None, None, False, 1),
        ("d", NEW, 0.0, None, None, None, True, 0),
    ]
    assert_same_rows(collect_sorted_rows(filled_df), expected)
    assert not re.search(
        r"hashpartitioning\(codigo_ibge#\d+, data#", executed_plan(filled_df)
    )


def test_empty_weather_input_returns_no_rows(frame, places):
    assert (
        gap_fill.fill_weather_gaps(
            frame([], DAILY_WEATHER_SCHEMA), places.filter("NOT has_weather")
        ).count()
        == 0
    )
