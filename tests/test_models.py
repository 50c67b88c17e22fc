"""Properties of the classifiers, their evaluation and the scoring paths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import models as m
from tarmac.operators import scoring
from tarmac.plans import queries, training


@pytest.fixture(scope="module")
def rows(spark, sf_mid):
    return queries.assemble_features(spark, sf_mid).cache()


@pytest.fixture(scope="module")
def test_count(rows):
    return m.test_rows(rows).count()


@pytest.fixture(scope="module")
def majority_share(rows):
    test = m.test_rows(rows)
    n = test.count()
    pos = test.where(F.col("label") == 1.0).count()
    return max(pos, n - pos) / n


def _accuracy(pred_df) -> float:
    r = pred_df.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")
    ).first()
    return r["a"]


@pytest.mark.parametrize(
    "name,beats_majority",
    [
        ("logistic_regression", True),
        ("linear_svm", False),
        ("decision_tree", True),
        ("random_forest", True),
        ("logistic_regression_20min", True),
    ],
)
def test_one_prediction_per_test_row(spark, sf_mid, test_count, majority_share, name, beats_majority):
    pred = getattr(queries, name)(spark, sf_mid).cache()
    assert pred.columns == ["flight_date", "airport", "label", "prediction"]
    assert pred.count() == test_count
    values = {r[0] for r in pred.select("prediction").distinct().collect()}
    assert values <= {0.0, 1.0}
    assert pred.where(F.year("flight_date") != 2018).count() == 0
    if beats_majority:
        assert _accuracy(pred) > majority_share


def test_logistic_coefficients_maximize_likelihood(spark, sf_mid, rows):
    got = {r["feature"]: r["coefficient"] for r in queries.logistic_coefficients(spark, sf_mid).collect()}
    train = m.train_rows(rows).select("label", *m.FEATURES).toPandas()
    x = train[list(m.FEATURES)].to_numpy(dtype=float)
    y = train["label"].to_numpy(dtype=float)
    # Newton-Raphson on the unpenalized, intercept-free log-likelihood.
    w = np.zeros(x.shape[1])
    for _ in range(100):
        s = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (y - s)
        hess = (x * (s * (1 - s))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    for name, want in zip(m.FEATURES, w):
        assert got[name] == pytest.approx(want, rel=0.01, abs=1e-9), name


def test_standardize_uses_training_mean_and_sample_sd(spark, sf_mid, rows):
    got = queries.standardize(spark, sf_mid).toPandas()
    pdf = rows.toPandas()
    train = pdf[pdf["split"] == "train"]
    want = pdf[["flight_date", "airport", "split", "label"]].copy()
    for c in m.FEATURES:
        mean, sd = train[c].mean(), train[c].std(ddof=1)
        want[f"z_{c}"] = 0.0 if sd == 0 else (pdf[c] - mean) / sd
    assert list(got.columns) == list(want.columns)

    def key(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.itertuples(index=False))

    assert key(got) == key(want)


def test_compare_models_counts_add_up(spark, sf_mid, test_count, rows):
    res = queries.compare_models(spark, sf_mid).collect()
    assert {r["model"] for r in res} == set(m.ALL_MODELS)
    positives = m.test_rows(rows).where(F.col("label") == 1.0).count()
    for r in res:
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == test_count
        assert r["tp"] + r["fn"] == positives
        assert r["accuracy_pct"] == pytest.approx(100.0 * (r["tp"] + r["tn"]) / test_count)


def test_model_roundtrip_has_no_mismatch(spark, sf_mid, test_count):
    res = queries.model_roundtrip(spark, sf_mid).collect()
    assert sorted(r["model"] for r in res) == sorted(m.SAVED_MODELS)
    for r in res:
        assert r["rows"] == test_count
        assert r["mismatches"] == 0


def test_forest_predicts_by_majority_vote(spark, rows):
    train = m.train_rows(rows)
    model = m.fit(m.FOREST, train)
    sample = m.test_rows(rows).limit(300)
    scored = m.score(model, sample).toPandas()
    forest = model.stages[-1]
    from pyspark.ml.linalg import Vectors

    for _, r in scored.iterrows():
        v = Vectors.dense([r[c] for c in m.FEATURES])
        votes = sum(t.predict(v) for t in forest.trees)
        if votes * 2 != len(forest.trees):
            assert r["prediction"] == (1.0 if votes * 2 > len(forest.trees) else 0.0)


def test_scoring_keeps_rows_with_missing_features(spark, rows):
    model = m.fit(m.LOGISTIC, m.train_rows(rows))
    # Made-up scoring rows: two complete, one without wind.
    data = spark.createDataFrame(
        [
            (1, 20.0, 10.0, 12.0, 0.0, 0.0, 40.0, 30.0, 500.0),
            (2, 5.0, 10.0, None, 0.0, 0.0, 40.0, 30.0, 500.0),
            (3, 5.0, -3.0, 1.0, 0.0, 0.0, 70.0, 60.0, 900.0),
        ],
        "row_id long, dep_delay double, arr_delay double, avg_wind double, precip double, "
        "snow double, max_temp double, min_temp double, distance double",
    )
    out = scoring.score_rows({"logistic_regression": model, "other": model}, data).collect()
    assert len(out) == 6
    by = {(r["row_id"], r["model"]): r for r in out}
    assert by[(2, "other")]["prediction"] is None
    assert by[(1, "other")]["label"] == 1.0 and by[(2, "other")]["label"] == 0.0
    assert by[(1, "other")]["prediction"] in (0.0, 1.0)


def test_saved_model_scoring_gives_three_rows_per_input(spark, sf_mid):
    out = queries.score_saved_models(spark, sf_mid).cache()
    distinct_rows = queries.read_scoring_input(spark, sf_mid)
    assert out.count() == 3 * distinct_rows.count()
    assert out.select("row_id", "model").distinct().count() == out.count()
    incomplete = distinct_rows.where(~F.col("complete")).select("row_id")
    assert out.join(incomplete, "row_id").where(F.col("prediction").isNotNull()).count() == 0


def test_verdicts_follow_predictions(spark, sf_mid):
    v = queries.delay_verdict(spark, sf_mid).collect()
    assert len({r["request_id"] for r in v}) == len(v)
    for r in v:
        want = {1.0: "delay likely", 0.0: "on time", None: None}[r["prediction"]]
        assert r["verdict"] == want
    p = queries.predict_requests(spark, sf_mid)
    assert p.count() == 3 * len(v)


def test_what_if_probes(spark, sf_mid):
    res = {(r["probe_no"], r["model"]): r for r in queries.score_what_if(spark, sf_mid).collect()}
    assert set(res) == {(1, "logistic_regression"), (1, "linear_svm"), (2, "logistic_regression"), (2, "linear_svm")}
    assert res[(1, "linear_svm")]["label"] == 0.0 and res[(2, "linear_svm")]["label"] == 1.0


def test_analyze_and_train_saves_three_models(spark, sf_mid):
    res = queries.analyze_and_train(spark, sf_mid).collect()
    assert sorted(r["model"] for r in res) == sorted(m.ALL_MODELS)
    saved = training.saved_models(spark, sf_mid)
    assert sorted(saved) == sorted(m.SAVED_MODELS)


def test_variant_metrics_add_up(spark, sf_mid):
    r = queries.analyze_logistic_20min(spark, sf_mid).first()
    pred = queries.logistic_regression_20min(spark, sf_mid)
    assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == pred.count()
    assert r["accuracy_pct"] > 90.0


def test_training_rows_are_dealt_out_in_bounded_parts(spark, monkeypatch):
    rows = spark.range(0, 6000, 1, 1).withColumn("label", F.col("id") % 2)
    assert m.in_even_parts(rows) is rows
    monkeypatch.setattr(m, "PART_ROWS", 1000)
    parts = m.in_even_parts(rows).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in parts.groupBy("part").count().collect()]
    assert max(sizes) < 2000
    assert sorted(r["id"] for r in parts.collect()) == list(range(6000))
    assert parts.columns == ["id", "label", "part"]
