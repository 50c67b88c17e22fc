"""The whole study, delay chances and aircraft turnarounds."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tarmac.operators import aircraft, models
from tarmac.plans import queries, stages
from tarmac.sources import schemas


def test_study_stages_add_up(spark, sf_small):
    got = {r["stage"]: (r["rows_in"], r["rows_out"]) for r in queries.run_full_study(spark, sf_small).collect()}
    joined = stages.flight_weather_features(spark, sf_small)
    splits = dict(models.assemble_features(joined).groupBy("split").count().collect())
    requests = spark.read.parquet(f"{sf_small}/delay_requests.parquet")
    assert got["clean_flights"][1] == got["join"][0] == stages.clean_flights(spark, sf_small).count()
    assert got["join"][1] == got["train"][0] == got["test"][0] == joined.count()
    assert (got["train"][1], got["test"][1]) == (splits["train"], splits["test"])
    assert got["clean_weather"][1] == stages.clean_weather(spark, sf_small).count()
    assert got["verdicts"] == (requests.count(), requests.select("request_id").distinct().count())


def test_chances_equal_a_newton_fit(spark, sf_small):
    names = list(models.CHANCE_FEATURES)
    joined = stages.flight_weather_features(spark, sf_small)
    rows = models.train_rows(models.assemble_features(joined, feature_cols=names))
    data = np.array(rows.select("label", *names).collect(), float)
    mean, spread = data[:, 1:].mean(0), data[:, 1:].std(0)

    def design(x):
        return np.column_stack([np.ones(len(x)), (x - mean) / spread])

    x, y, w = design(data[:, 1:]), data[:, 0], np.zeros(len(names) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    asked = queries.forecast_features(spark, sf_small).select("request_id", *names).collect()
    got = dict(queries.request_delay_chance(spark, sf_small).collect())
    assert len(got) == len(asked)
    for request, *values in asked:
        if None in values:
            assert got[request] is None
        else:
            want = 1 / (1 + np.exp(-design(np.array([values], float)) @ w))[0]
            assert abs(got[request] - want) <= 0.001 * want


def test_the_last_earlier_arrival_of_the_aircraft_counts(spark):
    def flight(origin, dest, time, tail, dep_delay=0.0, arr_delay=0.0):
        row = dict.fromkeys(schemas.FLIGHT_RECORDS.names)
        row.update(
            year=2017, month=3, day_of_month=1, day_of_week=3, origin=origin, dest=dest, crs_dep_time=time,
            dep_time=time, arr_time=time, dep_delay=dep_delay, arr_delay=arr_delay, cancelled=0.0,
            distance=500.0, tail_number=tail, loaded_at=dt.datetime(2017, 4, 1),
        )
        return tuple(row[n] for n in schemas.FLIGHT_RECORDS.names)

    rows = [
        flight("BOS", "JFK", "0600", "n1 ", arr_delay=60.0),
        flight("BOS", "JFK", "0800", "N1", arr_delay=15.0),
        flight("JFK", "BOS", "0800", "N1", dep_delay=30.0),  # only the first one came before
        flight("JFK", "BOS", "0900", "\tN1"),
        flight("BOS", "JFK", "0500", None, arr_delay=90.0),
        flight("JFK", "BOS", "0900", None, dep_delay=16.0),
        flight("JFK", "BOS", "0900", " "),
    ]
    found = aircraft.inbound_aircraft_delays(spark.createDataFrame(rows, schemas.FLIGHT_RECORDS))
    got = {(r["airport"], r["inbound"]): (r["flights"], r["delayed"]) for r in found.collect()}
    assert got == {("JFK", "late"): (1, 1), ("JFK", "on_time"): (1, 0), ("JFK", "none"): (2, 1)}
