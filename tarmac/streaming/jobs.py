"""Incremental jobs on Structured Streaming.

Raw records arrive as Parquet files at a path (a folder or a pattern).  Each
job reads them as a stream, applies the same operators as the batch jobs, and records its
progress in a checkpoint folder under the shared checkpoint directory:

* ``stream_clean_flights`` -- stateless cleaning appended to a Parquet file
  sink.  The sink's commit log and the checkpoint together give
  exactly-once output: a restart resumes after the last committed batch.
* ``stream_airport_delay_pct`` -- running per-airport totals.  The state is
  one row per airport, so it stays small without a watermark and no late
  row is ever dropped; each micro-batch replaces the small result table.
* ``stream_request_verdicts`` -- one verdict per request.  Repeated
  deliveries are removed by streaming de-duplication on ``request_id``
  (state kept in the checkpointed state store), so a request that arrives
  days late is still answered, and a copy delivered later is not answered
  twice.

* ``stream_verdict_waits`` -- how long requests waited for their verdict.
  Each batch leaves the earliest times it saw per request; since the earliest
  of several is the same in any order, no state is held however far apart a
  request and its log rows arrive.

All use ``trigger(availableNow=True)`` by default: process whatever
has landed, in batches of at most ``max_files`` files, then stop -- the
shape of a scheduled incremental job.  Pass a processing-time trigger to
run continuously instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import percent, report_label
from tarmac.operators import clean, forecast, scoring
from tarmac.session import shared_folder
from tarmac.sources import schemas, sinks, tables


def _file_stream(spark: SparkSession, path: str, declared, max_files: int) -> DataFrame:
    """Rows of the Parquet files at ``path``, now and later, with the declared columns."""
    stored = spark.read.parquet(path).schema
    files = spark.readStream.schema(stored).option("maxFilesPerTrigger", max_files).parquet(path)
    return tables.conform(files, declared)


def flight_stream(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """Raw flight records, as their files arrive."""
    return _file_stream(spark, path, schemas.FLIGHT_RECORDS, max_files)


def request_stream(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """Delay-check requests, as their files arrive."""
    return _file_stream(spark, path, schemas.DELAY_REQUESTS, max_files)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ----------------------------------------------------------------- flights


def stream_clean_flights(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
    max_files: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean arriving flight records and append them to ``sink_dir``."""
    cleaned = clean.clean_flights(flight_stream(spark, landing_dir, max_files), airports)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, trigger)


def stream_airport_delay_pct(
    spark: SparkSession,
    landing_dir: str,
    weather: DataFrame,
    normals: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
    max_files: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep flights, delayed and delay_pct per airport current in ``out_dir``.

    Each arriving record is cleaned and joined to the (static) cleaned
    weather of its origin and date, exactly as the batch feature join does.
    """
    codes = list(airports)
    flights = (
        clean.clean_flights(flight_stream(spark, landing_dir, max_files), airports)
        .where(F.col("origin").isin(codes))
        .select(F.col("origin").alias("airport"), "flight_date", "dep_delay")
    )
    days = (
        clean.clean_weather(weather, normals)
        .where(F.col("airport").isin(codes))
        .select("airport", F.col("obs_date").alias("flight_date"))
    )
    totals = (
        flights.join(days, ["airport", "flight_date"])
        .groupBy("airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(report_label("dep_delay").cast("long")).alias("delayed"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A folder for each batch: totals that someone still reads are not replaced.
        sinks.write_parquet(
            batch.withColumn("delay_pct", percent(F.col("delayed"), F.col("flights"))),
            f"{out_dir}/batch={batch_id}",
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, trigger)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals after the last batch of :func:`stream_airport_delay_pct`."""
    totals = spark.read.parquet(out_dir)
    last = totals.agg(F.max("batch")).first()[0]
    return totals.where(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- requests


def stream_request_verdicts(
    spark: SparkSession,
    landing_dir: str,
    periods: DataFrame,
    normals: DataFrame,
    model: PipelineModel,
    sink_dir: str,
    checkpoint_dir: str,
    max_files: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one (request_id, prediction, verdict) row per distinct request.

    Forecast periods are chosen once, before the first batch: a batch only looks
    them up, so its cost doesn't grow with the forecasts.
    """
    requests = request_stream(spark, landing_dir, max_files)
    folder = f"{shared_folder(spark)}/tarmac/chosen_periods/{uuid.uuid4().hex}"
    chosen = []
    for name, found in zip(("days", "last"), forecast.chosen_periods(forecast.parse_forecast(periods))):
        sinks.write_parquet(found, f"{folder}/{name}")
        chosen.append(spark.read.schema(found.schema).parquet(f"{folder}/{name}"))
    # In one partition, the few normals are listed by airport without a shuffle in every batch.
    rows = forecast.scoring_rows(requests, *chosen, normals.coalesce(1))
    verdicts = scoring.request_verdicts({"logistic_regression": model}, rows).select(
        "request_id", "prediction", "verdict"
    )
    # The state has many partitions, which would each add a small file in every batch.
    verdicts = verdicts.repartition(spark.sparkContext.defaultParallelism)
    writer = (
        verdicts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, trigger)


def _earliest_times(rows: DataFrame) -> DataFrame:
    times = ("submitted_at", "received_at", "shown_at")
    return rows.groupBy("request_id").agg(*[F.min(t).alias(t) for t in times])


def stream_verdict_waits(
    spark: SparkSession,
    requests_path: str,
    log_path: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Collect when requests were submitted and when their verdicts were first shown."""
    requests = request_stream(spark, requests_path, max_files)
    log = _file_stream(spark, log_path, schemas.VERDICT_LOG, max_files)
    times = requests.select("request_id", "submitted_at", "received_at").unionByName(
        log.select("request_id", "shown_at"), allowMissingColumns=True
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop replaces its own folder.
        sinks.write_parquet(_earliest_times(batch), f"{out_dir}/batch={batch_id}")

    writer = times.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger)


def verdict_waits(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per request so far, with its seconds from submission to first verdict."""
    micros = F.unix_micros("shown_at") - F.unix_micros("submitted_at")
    return (
        _earliest_times(spark.read.parquet(out_dir))
        .where(F.col("submitted_at").isNotNull())
        .withColumn("wait_seconds", micros / 1e6)
    )
