"""Queries without exact SQL, checked against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import jobs, queries
from tarmac.plans.regression import PREDICTORS, regression_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approximate_distinct_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {r["column_name"]: r["n_distinct"] for r in queries.profile_distinct(spark, tables_dir).collect()}
    approx = {
        r["column_name"]: r["n_distinct_approx"]
        for r in queries.profile_distinct_approx(spark, tables_dir).collect()
    }
    assert set(approx) == set(exact)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name
        assert float(approx[name]).is_integer()


def test_delay_regression_matches_least_squares(spark, sf_mid, scratch):
    terms = {r["term"]: r["value"] for r in queries.delay_regression(spark, sf_mid).collect()}
    features_dir = f"{scratch}/regression_features"
    jobs.store_features(spark, sf_mid, features_dir)
    rows = regression_rows(jobs.read_features(spark, features_dir))
    train = rows.where(F.col("year") == 2017).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in PREDICTORS])
    y = train["dep_delay"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert terms["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    for c, b in zip(PREDICTORS, beta[1:]):
        assert terms[f"coef_{c}"] == pytest.approx(b, rel=1e-6, abs=1e-9), c
    test = rows.where(F.col("year") == 2018).toPandas()
    xt = np.column_stack([np.ones(len(test))] + [test[c].to_numpy(float) for c in PREDICTORS])
    rmse = float(np.sqrt(np.mean((xt @ beta - test["dep_delay"].to_numpy(float)) ** 2)))
    assert terms["test_rmse"] == pytest.approx(rmse, rel=1e-6)
    assert terms["train_rows"] == len(train) and terms["test_rows"] == len(test)


def test_results_stay_readable_after_other_queries_run(spark, sf_small):
    assembled = queries.assemble_features(spark, sf_small)
    weather = queries.clean_weather(spark, sf_small)
    queries.standardize(spark, sf_small).count()
    queries.rule_confusion_metrics(spark, sf_small).count()
    queries.weather_rejects(spark, sf_small).count()
    assert assembled.count() > 0
    assert weather.count() > 0


def test_cleaning_jobs_account_for_every_row(spark, sf_small, scratch):
    from tarmac.sources import tables

    out = f"{scratch}/cleaning_jobs"
    jobs.clean_flights_job(spark, sf_small, f"{out}/flights_job")
    jobs.clean_weather_job(spark, sf_small, f"{out}/weather_job")
    flights_in = tables.read_flight_records(spark, sf_small).count()
    kept = spark.read.parquet(f"{out}/flights_job/flights").count()
    rejected = spark.read.parquet(f"{out}/flights_job/rejects")
    assert kept + rejected.count() == flights_in
    assert {r[0] for r in rejected.select("reason").distinct().collect()} <= {
        "incomplete",
        "cancelled",
        "other_airport",
    }
    weather_in = tables.read_weather_daily(spark, sf_small).count()
    weather_kept = spark.read.parquet(f"{out}/weather_job/weather").count()
    weather_rejected = spark.read.parquet(f"{out}/weather_job/rejects").count()
    assert weather_kept + weather_rejected == weather_in
