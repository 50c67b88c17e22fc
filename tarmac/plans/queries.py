"""Named queries: each takes a session and a folder of tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls.  A query that
also has to store something (a published table, a quarantine folder, a
saved model) does so under the session's shared folder, then returns its
result read back from storage, so what the caller sees is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.storagelevel import StorageLevel

from tarmac import STUDY_AIRPORTS, WIDE_AIRPORTS
from tarmac.operators import (
    aircraft, clean, features, forecast, models, profile, reports, scoring, weather,
)
from tarmac.plans import chances, jobs, regression, stages, study, training, views
from tarmac.session import lasting_dir, output_dir
from tarmac.sources import sinks, tables, versions
from tarmac.sources.schemas import SCORING_VALUES
from tarmac.streaming import jobs as streams
from tarmac.streaming.progress import run_over_files

# ------------------------------------------------------------------ sources


def read_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.flight_fields(tables.read_flight_records(spark, tables_dir))


def read_weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.weather_fields(tables.read_weather_daily(spark, tables_dir))


def read_scoring_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scoring_input(tables.read_scoring_rows(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.validate_requests(
        tables.read_delay_requests(spark, tables_dir),
        tables.read_climate_normals(spark, tables_dir),
    )


def ingest_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ingest_raw_files(spark, tables_dir, output_dir(spark, tables_dir, "landing"))


# ----------------------------------------------------------------- cleaning


def filter_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_airports(tables.read_flight_records(spark, tables_dir), STUDY_AIRPORTS)


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, tables_dir, "clean_flights", "flights")
    jobs.write_clean_flights(spark, tables_dir, out)
    return spark.read.parquet(out)


def flight_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, tables_dir, "clean_flights", "rejects")
    jobs.quarantine_flights(spark, tables_dir, out)
    return (
        spark.read.parquet(out)
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def clean_flights_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, tables_dir, "clean_flights_wide")
    sinks.write_parquet(
        clean.clean_flights_wide(tables.read_flight_records(spark, tables_dir), WIDE_AIRPORTS),
        out,
    )
    return spark.read.parquet(out)


def upsert_clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.upsert_flights(spark, tables_dir, lasting_dir(spark, tables_dir, "flights_upserted"))


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, tables_dir, "clean_weather", "weather")
    jobs.write_clean_weather(spark, tables_dir, out)
    return spark.read.parquet(out)


def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, tables_dir, "clean_weather", "rejects")
    jobs.quarantine_weather(spark, tables_dir, out)
    return spark.read.parquet(out)


def build_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    normals = weather.climate_normals(tables.read_weather_daily(spark, tables_dir))
    return _published(spark, tables_dir, "built_climate_normals", normals)


def weather_gap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.weather_gap_counts(
        tables.read_weather_daily(spark, tables_dir),
        tables.read_climate_normals(spark, tables_dir),
    )


# ----------------------------------------------------------------- features


def flight_weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.shared_features(spark, tables_dir)


def weather_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.weather_join_coverage(
        stages.clean_flights(spark, tables_dir), stages.clean_weather(spark, tables_dir)
    )


def delay_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.delay_labels(stages.clean_flights(spark, tables_dir))


def distance_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.distance_buckets(stages.clean_flights(spark, tables_dir))


def split_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.split_by_year(stages.flight_weather_features(spark, tables_dir), spark)


# ------------------------------------------------------------------ reports


def _published(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    sinks.publish_table(df, name, output_dir(spark, tables_dir, "tables", name))
    return spark.table(name)


def airport_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_delayed(stages.flight_weather_features(spark, tables_dir))


def airport_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reports.airport_flights(stages.flight_weather_features(spark, tables_dir))
    return _published(spark, tables_dir, "airport_total_records", df)


def airport_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reports.airport_delay_pct(stages.flight_weather_features(spark, tables_dir))
    return _published(spark, tables_dir, "airport_delay_pct", df).orderBy(
        F.desc("delay_pct"), "airport"
    )


def month_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reports.month_delayed(stages.flight_weather_features(spark, tables_dir))
    return _published(spark, tables_dir, "month_delays", df).orderBy(
        F.desc("delayed"), "airport", "month"
    )


def month_delayed_for_airport(
    spark: SparkSession, tables_dir: str, airport: str = "ORD"
) -> DataFrame:
    """Delayed departures per month of ``airport``; a table is published for every study airport."""
    chosen = airport.strip().upper()
    out = output_dir(spark, tables_dir, "month_delays")
    sinks.write_parquet(reports.month_delayed(stages.flight_weather_features(spark, tables_dir)), out)
    counts = spark.read.parquet(out)
    for code in sorted({*STUDY_AIRPORTS, chosen}):
        one = counts.where(F.col("airport") == code)
        _published(spark, tables_dir, f"month_delays_{code.lower()}", one)
    return spark.table(f"month_delays_{chosen.lower()}").orderBy(F.desc("delayed"), "month")


def month_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reports.month_delay_pct(stages.flight_weather_features(spark, tables_dir))
    return _published(spark, tables_dir, "month_delay_pct", df).orderBy(
        F.desc("delay_pct"), "airport", "month"
    )


def distance_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_delayed(stages.flight_weather_features(spark, tables_dir))


def distance_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_flights(stages.flight_weather_features(spark, tables_dir))


def distance_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reports.distance_delay_pct(stages.flight_weather_features(spark, tables_dir))
    return _published(spark, tables_dir, "distance_delay_pct", df).orderBy(
        F.desc("delay_pct"), "dist_bucket"
    )


def weather_condition_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_condition_delay_pct(stages.flight_weather_features(spark, tables_dir))


def weather_factor_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_factor_delay_pct(stages.flight_weather_features(spark, tables_dir))


def disruption_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.disruption_days(
        tables.read_flight_records(spark, tables_dir), stages.clean_weather(spark, tables_dir)
    )


def inbound_aircraft_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft.inbound_aircraft_delays(tables.read_flight_records(spark, tables_dir))


def publish_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.publish_delay_reports(
        spark, stages.flight_weather_features(spark, tables_dir),
        output_dir(spark, tables_dir, "tables"),
    )


def update_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered flight file added per airport; all report tables are brought up to date."""
    return jobs.update_delay_reports(
        spark,
        tables_dir,
        lasting_dir(spark, tables_dir, "report_counts"),
        output_dir(spark, tables_dir, "tables"),
    )


def sql_over_features(
    spark: SparkSession, tables_dir: str, sql: str = views.DISTANCE_DELAYS_BY_AIRPORT
) -> DataFrame:
    """An analyst's own SQL over the feature rows; by default, delays by airport and distance."""
    return views.sql_report(spark, stages.flight_weather_features(spark, tables_dir), sql)


# ---------------------------------------------------------------- profiling


def profile_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_flights(tables.read_flight_records(spark, tables_dir))


def profile_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_weather(stages.clean_weather(spark, tables_dir))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_schema(
        spark, {name: tables.read_table(spark, tables_dir, name) for name in tables.TABLE_NAMES}
    )


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(tables.read_flight_records(spark, tables_dir))


def profile_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_strings(tables.read_flight_records(spark, tables_dir))


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct(tables.read_flight_records(spark, tables_dir))


def profile_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_max_length(tables.read_flight_records(spark, tables_dir))


def profile_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.profile_new_files(spark, tables_dir, lasting_dir(spark, tables_dir, "known_values"))


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.profile_distinct_approx(spark, tables_dir, lasting_dir(spark, tables_dir, "value_sketches"))


# ------------------------------------------------------------------- models


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.assemble_features(jobs.shared_features(spark, tables_dir))


def _fit_and_predict(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    model = models.fit(name, models.in_even_parts(models.train_rows(rows)))
    if name in models.SAVED_MODELS:
        path = training.model_path(output_dir(spark, tables_dir, "single_models"), name)
        training.save_model(model, path)
    return models.score(model, models.test_rows(rows)).select(
        "flight_date", "airport", "label", "prediction"
    )


def analyze_and_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.analyze_and_train(
        spark, tables_dir, training.analysis_dir(spark, tables_dir)
    ).orderBy("model")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.assemble_features(stages.flight_weather_features(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.standardize(_model_rows(spark, tables_dir))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, models.LOGISTIC)


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, models.SVM)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, models.TREE)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, models.FOREST)


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    model = models.fit(models.LOGISTIC, models.in_even_parts(models.train_rows(rows)))
    return spark.createDataFrame(
        models.coefficients(model), "position int, feature string, coefficient double"
    )


def rule_confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = models.test_rows(assemble_features(spark, tables_dir))
    return models.confusion_metrics(models.rule_predictions(test))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    train = models.in_even_parts(models.train_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    test = models.in_even_parts(models.test_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = training.fit_models(train)
    out = output_dir(spark, tables_dir, "compare_models", "metrics")
    sinks.write_parquet(models.compare(training.test_predictions(fitted, test)), out)
    train.unpersist()
    test.unpersist()
    return spark.read.parquet(out).orderBy("model")


def _variant_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = models.variant_rows(jobs.shared_features(spark, tables_dir))
    train = models.in_even_parts(models.train_rows(rows))
    model = models.fit(models.LOGISTIC, train, models.VARIANT_FEATURES)
    return models.score(model, models.test_rows(rows)).select(
        "flight_date", "airport", "label", "prediction"
    )


def logistic_regression_20min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _variant_predictions(spark, tables_dir)


def analyze_logistic_20min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.confusion_metrics(_variant_predictions(spark, tables_dir)).drop("total")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(spark, tables_dir)
    train = models.in_even_parts(models.train_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    test = models.test_rows(rows)
    out = output_dir(spark, tables_dir, "roundtrip")
    fitted = training.fit_models(train, models.SAVED_MODELS)
    frames = []
    for name, model in fitted.items():
        path = training.model_path(out, name)
        training.save_model(model, path)
        loaded = training.load_model(path)
        both = models.score(loaded, models.score(model, test, out="before"), out="after")
        frames.append(
            both.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(~F.col("before").eqNullSafe(F.col("after")), F.lit(1))).alias(
                    "mismatches"
                ),
            ).select(F.lit(name).alias("model"), "rows", "mismatches")
        )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    sinks.write_parquet(result, f"{out}/check")
    train.unpersist()
    return spark.read.parquet(f"{out}/check").orderBy("model")


# ---------------------------------------------------------- scoring, forecasts


def score_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved = training.saved_models(spark, tables_dir)
    rows = tables.scoring_input(tables.read_scoring_rows(spark, tables_dir))
    out = output_dir(spark, tables_dir, "scored_rows")
    jobs.store_scores(spark, scoring.score_rows_wide(saved, rows), out)
    return spark.read.parquet(f"{out}/pairs").select("row_id", "model", "label", "prediction")


PROBES = (
    (10.0, 10.0, 10.4, 0.0, 0.0, 74.0, 62.0, 1023.0),
    (20.0, 20.0, 12.2, 10.0, 0.0, 40.0, 30.0, 500.0),
)


def score_what_if(spark: SparkSession, tables_dir: str, probes=PROBES) -> DataFrame:
    saved = training.saved_models(spark, tables_dir, (models.LOGISTIC, models.SVM))
    rows = spark.createDataFrame(
        [(i + 1, *p) for i, p in enumerate(probes)],
        "probe_no int, " + ", ".join(f"{c} double" for c in SCORING_VALUES),
    ).withColumnRenamed("probe_no", "row_id")
    return scoring.score_rows(saved, rows).withColumnRenamed("row_id", "probe_no")


def parse_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.parse_forecast(tables.read_forecast_periods(spark, tables_dir))


def match_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.match_forecast(
        tables.read_delay_requests(spark, tables_dir),
        forecast.parse_forecast(tables.read_forecast_periods(spark, tables_dir)),
    )


def forecast_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_precipitation(
        match_forecast(spark, tables_dir), tables.read_climate_normals(spark, tables_dir)
    ).select("request_id", "airport", "flight_date", "short_forecast", "precip", "snow")


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _request_rows(spark, tables_dir)


def _request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.scoring_rows_for_requests(
        tables.read_delay_requests(spark, tables_dir),
        tables.read_forecast_periods(spark, tables_dir),
        tables.read_climate_normals(spark, tables_dir),
    )


def delay_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved = training.saved_models(spark, tables_dir, (models.LOGISTIC,))
    return scoring.request_verdicts(saved, _request_rows(spark, tables_dir)).select(
        "request_id", "prediction", "verdict"
    )


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved = training.saved_models(spark, tables_dir)
    verdicts = scoring.request_verdicts(saved, _request_rows(spark, tables_dir))
    location = output_dir(spark, tables_dir, "tables", "request_predictions")
    sinks.publish_table(verdicts, "request_predictions", location, partition_by=["model"])
    return spark.table("request_predictions").select(
        "request_id", "model", "prediction", "verdict"
    )


def request_delay_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a late departure per request, from what is known before the flight."""
    rows = models.assemble_features(
        jobs.shared_features(spark, tables_dir), feature_cols=models.CHANCE_FEATURES
    )
    train = models.in_even_parts(models.train_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    model = models.logistic_pipeline(models.CHANCE_FEATURES, intercept=True).fit(train)
    train.unpersist()
    training.save_models(
        spark, {"delay_chance": model}, lasting_dir(spark, tables_dir, "delay_chance_model")
    )
    answers = models.late_chance(model, _request_rows(spark, tables_dir)).select("request_id", "chance")
    return _published(spark, tables_dir, "request_delay_chance", answers)


def retrain_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chances.retrain_monthly(
        spark,
        tables_dir,
        lasting_dir(spark, tables_dir, "monthly_models"),
        output_dir(spark, tables_dir, "retrain_monthly"),
    )


def rank_delay_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chances.rank_delay_factors(
        spark, tables_dir, output_dir(spark, tables_dir, "rank_delay_factors")
    )


def run_full_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return study.run_full_study(
        spark, tables_dir, output_dir(spark, tables_dir, "study"), training.analysis_dir(spark, tables_dir)
    )


def delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression.delay_regression(
        spark, tables_dir, output_dir(spark, tables_dir, "delay_regression")
    )


# ---------------------------------------------------------------- streaming


def _files(tables_dir: str, name: str) -> str:
    """A pattern for a table's files, which a file stream takes for one file as for a folder."""
    return f"{tables_dir}/{name}.parque[t]"


def stream_clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _files(tables_dir, "flight_records")
    out = run_over_files(
        spark,
        lasting_dir(spark, tables_dir, "streams", "clean_flights"),
        [flights],
        lambda out, ckpt: streams.stream_clean_flights(spark, flights, out, ckpt, max_files=24),
    )
    return spark.read.parquet(out)


def stream_airport_delay_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = _files(tables_dir, "flight_records")
    daily = tables.read_weather_daily(spark, tables_dir)
    normals = tables.read_climate_normals(spark, tables_dir)
    out = run_over_files(
        spark,
        lasting_dir(spark, tables_dir, "streams", "airport_delay_pct"),
        [flights],
        lambda out, ckpt: streams.stream_airport_delay_pct(
            spark, flights, daily, normals, out, ckpt, max_files=24
        ),
        # Days that gain or lose their weather change totals of flights long taken.
        inputs=versions.fingerprint(spark, tables.table_path(tables_dir, "weather_daily")),
    )
    return streams.current_totals(spark, out).select("airport", "flights", "delayed", "delay_pct")


def stream_request_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts stay as they were given, also when forecasts or models change later."""
    model = training.saved_models(spark, tables_dir, (models.LOGISTIC,))[models.LOGISTIC]
    requests = _files(tables_dir, "delay_requests")
    periods = tables.read_forecast_periods(spark, tables_dir)
    normals = tables.read_climate_normals(spark, tables_dir)
    out = run_over_files(
        spark,
        lasting_dir(spark, tables_dir, "streams", "request_verdicts"),
        [requests],
        lambda out, ckpt: streams.stream_request_verdicts(
            spark, requests, periods, normals, model, out, ckpt, max_files=5
        ),
    )
    return spark.read.parquet(out)


def stream_request_verdicts_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, log = _files(tables_dir, "delay_requests"), _files(tables_dir, "verdict_log")
    out = run_over_files(
        spark,
        lasting_dir(spark, tables_dir, "streams", "verdict_waits"),
        [requests, log],
        lambda out, ckpt: streams.stream_verdict_waits(spark, requests, log, out, ckpt),
    )
    return _published(spark, tables_dir, "request_waits", streams.verdict_waits(spark, out))
