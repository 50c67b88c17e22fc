"""Monthly retraining and factor ranking against maximum likelihood in plain NumPy."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
import pytest

from tarmac.operators import chances as operators
from tarmac.plans import chances, queries, stages, training

PREDICTORS = list(operators.PREDICTORS)


@pytest.fixture(scope="module")
def flights(spark, sf_mid):
    """One row per joined flight, not counted together."""
    rows = stages.flight_weather_features(spark, sf_mid).toPandas().dropna(subset=PREDICTORS)
    rows["date"] = pd.to_datetime(rows["flight_date"])
    rows["late"] = (rows["dep_delay"] >= 15).astype(float)
    return rows


def fitted_chances(train_x, late, test_x):
    """Newton's method on standardized columns, with an intercept."""
    train_x, test_x = np.asarray(train_x, float), np.asarray(test_x, float)
    mean, sd = train_x.mean(0), train_x.std(0)
    varies = sd > 0
    x, t = ((np.c_[np.ones(len(a)), (a - mean)[:, varies] / sd[varies]]) for a in (train_x, test_x))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (late - p), rcond=None)[0]
    return 1 / (1 + np.exp(-t @ w))


def test_monthly_models_equal_newton(spark, sf_mid, flights):
    got = {r["month"]: r for r in queries.retrain_monthly(spark, sf_mid).collect()}
    assert len(got) == 12
    for month in list(got)[::4]:
        begin = pd.Timestamp(month)
        train = flights[flights.date < begin]
        test = flights[(flights.date >= begin) & (flights.date < begin + pd.offsets.MonthBegin(1))]
        chance = fitted_chances(train[PREDICTORS], train.late.values, test[PREDICTORS])
        row = got[month]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["late_pct"] == pytest.approx(100 * test.late.mean())
        assert row["chance_pct"] == pytest.approx(100 * chance.mean(), rel=1e-5)
        assert row["brier"] == pytest.approx(((chance - test.late) ** 2).mean(), rel=1e-5)
        assert row["base_brier"] == pytest.approx(((train.late.mean() - test.late) ** 2).mean())


def test_months_are_trained_once(spark, sf_mid, monkeypatch):
    first = queries.retrain_monthly(spark, sf_mid).collect()
    monkeypatch.setattr(chances.chances, "fit_chance", lambda *a: pytest.fail("trained again"))
    again = queries.retrain_monthly(spark, sf_mid).collect()
    assert [tuple(r)[:4] for r in again] == [tuple(r)[:4] for r in first]


def test_a_stopped_save_leaves_the_models_before_it(spark, scratch, sf_small, monkeypatch):
    path = os.path.join(scratch, f"models-{uuid.uuid4().hex}")
    assert chances.newest_chance_model(spark, path) is None
    features = stages.flight_weather_features(spark, sf_small)
    model = operators.fit_chance(operators.counted_flights(features, (2017, 2018)))
    training.save_models(spark, {chances.CHANCE: model}, path)
    before = chances.newest_chance_model(spark, path).stages[-1].coefficients

    def stops_half_way(model, path):
        spark.createDataFrame([("metadata only",)], "value string").write.text(f"{path}/metadata")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(training, "save_model", stops_half_way)
        with pytest.raises(RuntimeError):
            training.save_models(spark, {chances.CHANCE: model}, path)
    assert chances.newest_chance_model(spark, path).stages[-1].coefficients == before


def test_factor_losses_equal_newton(spark, sf_mid, flights):
    got = {r["left_out"]: r for r in queries.rank_delay_factors(spark, sf_mid).collect()}
    assert set(got) == {"none", "airport", "month", *PREDICTORS}
    train, test = (flights[flights.date.dt.year == y] for y in (2017, 2018))
    for left_out in ("none", "month", "avg_wind"):
        numbers = [c for c in PREDICTORS if c != left_out]
        categories = [c for c in ("airport", "month") if c != left_out]
        both = pd.get_dummies(pd.concat([train, test])[numbers + categories], columns=categories, drop_first=True)
        chance = fitted_chances(both[: len(train)], train.late.values, both[len(train) :])
        loss = -np.log(np.where(test.late == 1, chance, 1 - chance)).mean()
        assert got[left_out]["log_loss"] == pytest.approx(loss, rel=1e-6)
    none = got["none"]["log_loss"]
    assert all(r["loss_increase"] == pytest.approx(r["log_loss"] - none) for r in got.values())
