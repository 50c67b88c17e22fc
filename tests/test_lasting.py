"""What later runs and later applications find: progress, models, results and published tables."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import airport_code
from tarmac.plans import queries, training
from tests.compare import spark_rows

FLIGHT_TABLES = ("weather_daily", "climate_normals", "forecast_periods", "delay_requests", "verdict_log")


@pytest.fixture
def growing(spark, sf_small, scratch, tmp_path):
    """Tables whose flight records are a folder that another file can join."""
    for name in FLIGHT_TABLES:
        shutil.copyfile(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = tmp_path / "flight_records.parquet"
    folder.mkdir()
    source = os.path.join(sf_small, "flight_records.parquet")
    shutil.copyfile(source, folder / "a.parquet")  # the copy is writable even if the source isn't
    return str(tmp_path), lambda: shutil.copyfile(source, folder / "b.parquet")


def test_streams_take_files_that_arrive_later(spark, growing):
    tables_dir, add_file = growing
    first = queries.stream_clean_flights(spark, tables_dir).count()
    totals = queries.stream_airport_delay_pct(spark, tables_dir)
    before = {r["airport"]: r["flights"] for r in totals.collect()}
    add_file()
    rows = Counter(spark_rows(queries.stream_clean_flights(spark, tables_dir)))
    assert sum(rows.values()) == 2 * first
    assert rows == Counter(spark_rows(queries.clean_flights(spark, tables_dir)))
    after = queries.stream_airport_delay_pct(spark, tables_dir).collect()
    assert {r["airport"]: r["flights"] for r in after} == {k: 2 * v for k, v in before.items()}
    assert {r["airport"]: r["flights"] for r in totals.collect()} == before


def test_streams_start_anew_after_a_taken_file_was_rewritten(spark, growing, tmp_path):
    tables_dir, _ = growing

    def rewrite(name, change):
        written = tmp_path / f"written-{name}"
        change(spark.read.parquet(f"{tables_dir}/{name}.parquet")).coalesce(1).write.parquet(str(written))
        [part] = written.glob("*.parquet")
        target = tmp_path / f"{name}.parquet"
        shutil.copyfile(part, target / "a.parquet" if target.is_dir() else target)

    def same_as_batch():
        cleaned = queries.stream_clean_flights(spark, tables_dir)
        assert Counter(spark_rows(cleaned)) == Counter(spark_rows(queries.clean_flights(spark, tables_dir)))
        totals = {r["airport"]: r["flights"] for r in queries.stream_airport_delay_pct(spark, tables_dir).collect()}
        assert totals == dict(spark_rows(queries.airport_flights(spark, tables_dir)))
        verdicts = queries.stream_request_verdicts(spark, tables_dir)
        assert Counter(spark_rows(verdicts)) == Counter(spark_rows(queries.delay_verdict(spark, tables_dir)))
        waits = queries.stream_request_verdicts_latency(spark, tables_dir)
        requests = spark.read.parquet(f"{tables_dir}/delay_requests.parquet")
        assert waits.count() == requests.select("request_id").distinct().count()

    same_as_batch()
    rewrite("flight_records", lambda df: df.where("month > 2").union(df.where("month = 3")))
    rewrite("delay_requests", lambda df: df.where("request_id % 3 != 0"))
    same_as_batch()


def test_results_stay_readable_while_queries_run_again(spark, sf_small):
    flights, report = queries.clean_flights(spark, sf_small), queries.airport_delay_pct(spark, sf_small)
    want = flights.count(), report.count()
    queries.clean_flights(spark, sf_small)
    queries.publish_delay_reports(spark, sf_small)
    assert (flights.count(), report.count()) == want


def test_saved_models_are_found_again(spark, sf_small, monkeypatch):
    training.saved_models(spark, sf_small)
    monkeypatch.setattr(training, "analyze_and_train", lambda *a: pytest.fail("trained again"))
    assert set(training.saved_models(spark, sf_small)) == set(training.m.SAVED_MODELS)


def test_month_delays_are_published_for_every_study_airport(spark, sf_small):
    queries.month_delayed_for_airport(spark, sf_small)
    want = {(r["airport"], r["month"], r["delayed"]) for r in queries.month_delayed(spark, sf_small).collect()}
    got = set()
    for code in STUDY_AIRPORTS:
        got |= {(r["airport"], r["month"], r["delayed"]) for r in spark.table(f"month_delays_{code.lower()}").collect()}
    assert got == want


def test_sql_over_features_agrees_with_the_distance_report(spark, sf_small):
    rows = queries.sql_over_features(spark, sf_small).collect()
    flights = Counter()
    for r in rows:
        flights[r["dist_bucket"]] += r["flights"]
        assert r["delay_pct"] == pytest.approx(100 * r["delayed"] / r["flights"])
    want = {r["dist_bucket"]: r["flights"] for r in queries.distance_flights(spark, sf_small).collect()}
    assert flights == want


def test_codes_lose_any_white_space_around_them(spark):
    df = spark.createDataFrame([("\tjfk\n",), (" Ord ",), (None,)], "code string")
    assert [r[0] for r in df.select(airport_code("code")).collect()] == ["JFK", "ORD", None]
