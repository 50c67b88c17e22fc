"""Streams and merges: the final result does not depend on batching or restarts."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import clean, reports, upsert
from tarmac.plans import queries, stages, training
from tarmac.operators import models
from tarmac.sources import sinks, tables
from tarmac.streaming import jobs as streams
from tests.compare import spark_rows


def fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def land_files(spark, records, landing, files):
    sinks.write_parquet(
        records.where(F.col("source_file").isin(files)), landing, partition_by=["source_file"], mode="append"
    )


@pytest.fixture(scope="module")
def records(spark, sf_small):
    return tables.read_flight_records(spark, sf_small)


@pytest.fixture(scope="module")
def source_files(records):
    return sorted(r[0] for r in records.select("source_file").distinct().collect())


def test_stream_cleaning_survives_restarts(spark, scratch, sf_small, records, source_files):
    landing, sink, ckpt = (fresh(scratch, n) for n in ("landing", "sink", "ckpt"))
    half = len(source_files) // 2
    land_files(spark, records, landing, source_files[:half])
    streams.stream_clean_flights(spark, landing, sink, ckpt, max_files=5)
    # A restart with nothing new changes nothing.
    streams.stream_clean_flights(spark, landing, sink, ckpt, max_files=5)
    land_files(spark, records, landing, source_files[half:])
    streams.stream_clean_flights(spark, landing, sink, ckpt, max_files=50)
    got = Counter(spark_rows(spark.read.parquet(sink)))
    want = Counter(spark_rows(clean.clean_flights(records)))
    assert got == want


def test_stream_totals_equal_batch_reports(spark, scratch, sf_small, records, source_files):
    landing, out, ckpt = (fresh(scratch, n) for n in ("landing", "out", "ckpt"))
    weather = tables.read_weather_daily(spark, sf_small)
    normals = tables.read_climate_normals(spark, sf_small)
    third = len(source_files) // 3
    land_files(spark, records, landing, source_files[:third])
    streams.stream_airport_delay_pct(spark, landing, weather, normals, out, ckpt, max_files=4)
    land_files(spark, records, landing, source_files[third:])
    streams.stream_airport_delay_pct(spark, landing, weather, normals, out, ckpt, max_files=7)
    got = {r["airport"]: (r["flights"], r["delayed"], round(r["delay_pct"], 9)) for r in streams.current_totals(spark, out).collect()}
    batch = reports.airport_counts(stages.flight_weather_features(spark, sf_small)).collect()
    want = {r["airport"]: (r["flights"], r["delayed"], round(r["delay_pct"], 9)) for r in batch}
    assert got == want


def test_stream_verdicts_answer_each_request_once(spark, scratch, sf_small):
    landing, sink, ckpt = (fresh(scratch, n) for n in ("landing", "sink", "ckpt"))
    requests = tables.read_delay_requests(spark, sf_small)
    sinks.write_parquet(
        requests.withColumn("received_day", F.to_date("received_at")), landing, partition_by=["received_day"]
    )
    model = training.saved_models(spark, sf_small, (models.LOGISTIC,))[models.LOGISTIC]
    periods = tables.read_forecast_periods(spark, sf_small)
    normals = tables.read_climate_normals(spark, sf_small)
    streams.stream_request_verdicts(spark, landing, periods, normals, model, sink, ckpt, max_files=2)
    # The same requests delivered again in a later file are not answered twice.
    sinks.write_parquet(
        requests.withColumn("received_day", F.lit("2019-02-01").cast("date")),
        landing,
        partition_by=["received_day"],
        mode="append",
    )
    streams.stream_request_verdicts(spark, landing, periods, normals, model, sink, ckpt, max_files=2)
    got = spark.read.parquet(sink)
    assert got.count() == requests.select("request_id").distinct().count()
    want = Counter(spark_rows(queries.delay_verdict(spark, sf_small)))
    assert Counter(spark_rows(got)) == want


def test_a_batch_of_verdicts_leaves_few_files(spark, scratch):
    landing, sink, ckpt = (fresh(scratch, n) for n in ("landing", "sink", "ckpt"))
    requests = spark.range(200).selectExpr(
        "id AS request_id", "'ORD' AS airport", "'60601' AS zip", "DATE'2019-01-02' AS flight_date",
        "500.0D AS distance", "TIMESTAMP'2019-01-01' AS submitted_at", "TIMESTAMP'2019-01-01' AS received_at",
    )
    requests.coalesce(1).write.parquet(landing)
    periods = spark.sql(
        "SELECT '60601' AS zip, 1 AS period_no, '2019-01-02T06:00:00-06:00' AS start_time, "
        "'5 mph' AS wind_speed, 30 AS temperature, 'Snow' AS short_forecast"
    )
    normals = spark.sql("SELECT 'ORD' AS airport, 1 AS month, 0.1D AS precip, 0.2D AS snow")
    train = spark.range(40).selectExpr(
        "CAST(id % 2 AS double) AS label", *[f"CAST((id * {i + 3}) % 7 AS double) AS {c}" for i, c in enumerate(models.FEATURES)]
    )
    model = models.fit(models.LOGISTIC, train)
    streams.stream_request_verdicts(spark, landing, periods, normals, model, sink, ckpt)
    got = spark.read.parquet(sink)
    assert got.where("prediction IS NOT NULL").select("request_id").distinct().count() == got.count() == 200
    assert len(got.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_rows_of_one_folder_are_written_in_bounded_pieces(spark, scratch):
    path = fresh(scratch, "parts")
    rows = spark.range(0, 200000, 1, 1).selectExpr("id", "sha2(CAST(id AS string), 256) AS text", "'a' AS file")
    few = spark.createDataFrame([(-1, "x", "b")], rows.schema)
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.shuffle.partitions": "200"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sinks.write_parts(rows.union(few), path, "file")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = spark.read.parquet(path)
    pieces = stored.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in pieces) < 50000
    assert stored.columns == rows.columns
    assert Counter(spark_rows(stored)) == Counter(spark_rows(rows.union(few)))


def test_merge_order_and_repeats_do_not_matter(spark, scratch, records, source_files):
    def table_rows(path):
        return Counter(spark_rows(upsert.read_flight_table(spark, path).drop("loaded_at")))

    at_once = fresh(scratch, "at_once")
    upsert.merge_flights(spark, at_once, records)

    by_file = fresh(scratch, "by_file")
    groups = [source_files[i : i + 12] for i in range(0, len(source_files), 12)]
    for group in reversed(groups):
        upsert.merge_flights(spark, by_file, records.where(F.col("source_file").isin(group)))
    upsert.merge_flights(spark, by_file, records.where(F.col("source_file").isin(groups[0])))

    want = table_rows(at_once)
    assert table_rows(by_file) == want
    keys = upsert.read_flight_table(spark, at_once).select(*upsert.KEY)
    assert keys.distinct().count() == keys.count()


def test_a_stopped_merge_loses_nothing(spark, scratch, records, source_files, monkeypatch):
    path, first, later = fresh(scratch, "stopped"), source_files[::2], source_files[1::2]
    upsert.merge_flights(spark, path, records.where(F.col("source_file").isin(first)))
    opened = upsert.read_flight_table(spark, path)
    before = Counter(spark_rows(opened))

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(upsert, "_add_to_log", stop)
        with pytest.raises(RuntimeError):
            upsert.merge_flights(spark, path, records.where(F.col("source_file").isin(later)))
    assert Counter(spark_rows(upsert.read_flight_table(spark, path))) == before

    upsert.merge_flights(spark, path, records)
    whole = fresh(scratch, "whole")
    upsert.merge_flights(spark, whole, records)
    columns = [*upsert.KEY, "loaded_at"]
    got, want = (upsert.read_flight_table(spark, p).select(columns) for p in (path, whole))
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))
    assert Counter(spark_rows(opened)) == before
    monkeypatch.setattr(upsert, "_write_version", lambda *_: pytest.fail("merged a known file again"))
    upsert.merge_flights(spark, path, records)


def test_merge_without_a_kept_row_leaves_an_empty_table(spark, scratch, records):
    path = fresh(scratch, "none_kept")
    upsert.merge_flights(spark, path, records.where(F.col("cancelled") == 1))
    assert upsert.read_flight_table(spark, path).count() == 0
