"""Physical plans: pushdown, broadcast of bounded lookups, no Python, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from tarmac.operators import clean, profile
from tarmac.plans import queries, stages
from tarmac.sources import tables


@pytest.fixture
def formatted(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return explain


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "name",
    [
        "airport_delay_pct",
        "month_delay_pct",
        "distance_delay_pct",
        "weather_join_coverage",
        "profile_flights",
        "profile_distinct_approx",
        "match_forecast",
        "forecast_features",
        "weather_gap_counts",
        "validate_requests",
    ],
)
def test_no_python_and_no_cartesian(spark, sf_mid, formatted, name):
    text = formatted(getattr(queries, name)(spark, sf_mid))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_normals_are_broadcast(spark, sf_mid, formatted):
    text = formatted(stages.clean_weather(spark, sf_mid))
    assert "BroadcastHashJoin" in text


def test_feature_scan_prunes_columns_and_pushes_filters(spark, sf_mid, formatted):
    text = formatted(stages.flight_weather_features(spark, sf_mid))
    assert "PushedFilters" in text
    flight_scan = [line for line in text.splitlines() if "ReadSchema" in line and "dep_delay" in line]
    assert flight_scan
    assert "origin_city" not in flight_scan[0] and "tail_number" not in flight_scan[0]


def test_profile_reads_the_table_once(spark, sf_mid, formatted):
    records = tables.read_flight_records(spark, sf_mid)
    text = formatted(profile.profile_flights(records))
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


def test_cleaning_is_one_stage_without_shuffle(spark, sf_mid, formatted):
    text = formatted(clean.clean_flights(tables.read_flight_records(spark, sf_mid)))
    assert "Exchange" not in text


def test_flight_side_of_the_feature_join_is_not_shuffled(spark, sf_mid, formatted):
    text = formatted(stages.flight_weather_features(spark, sf_mid))
    shuffles = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert shuffles == []
    assert "BroadcastHashJoin" in text


def test_merge_shuffles_once(spark, sf_mid, formatted):
    from tarmac.operators import upsert

    records = tables.read_flight_records(spark, sf_mid)
    text = formatted(upsert.latest_per_flight(upsert.keyed_flights(records)))
    shuffles = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(shuffles) == 1
    assert "rangepartitioning" in text
