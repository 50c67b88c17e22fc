"""Jobs around the chance of a late departure: monthly retraining and ranking of factors."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tarmac import TEST_YEAR, TRAIN_YEAR
from tarmac.operators import chances, models
from tarmac.plans import jobs, training
from tarmac.sources import sinks, versions

CHANCE = "delay_chance"
AT_ONCE = 4


def retrain_monthly(
    spark: SparkSession, tables_dir: str, models_dir: str, out_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Train on all flights before each month of ``test_year`` and test on that month.

    Each month's model is saved as a version of its own in ``models_dir``, the latest
    month last, so :func:`newest_chance_model` always finds a whole one.  A month whose
    earlier flights are the same as when it was trained keeps its model.
    """
    path = f"{out_dir}/flights"
    features = jobs.shared_features(spark, tables_dir)
    sinks.write_parquet(chances.counted_flights(features, (test_year - 1, test_year)), path)
    counted = spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK)
    state = F.sum(F.xxhash64(*counted.columns).cast("decimal(38,0)"))
    # At most 24 rows: the months of two years.
    months = (
        counted.groupBy("month")
        .agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("late"), state.alias("state"))
        .orderBy("month")
        .collect()
    )

    def train(place: int):
        """The month's test, its fitted model if it is new, and the state of its earlier flights."""
        month, earlier = months[place]["month"], months[:place]
        n = sum(m["n"] for m in earlier)
        inputs = f"{month}:{n}:{sum(m['state'] for m in earlier)}"
        folder = versions.latest(spark, models_dir, inputs)
        if folder:
            model = training.load_model(training.model_path(folder, CHANCE))
        else:
            model = chances.fit_chance(counted.where(F.col("month") < month))
        errors = chances.chance_errors(
            model, counted.where(F.col("month") == month), sum(m["late"] for m in earlier) / n
        )
        tested = errors.select(F.lit(month).alias("month"), F.lit(n).cast("long").alias("train_rows"), "*")
        return tested, None if folder else model, inputs

    tested_months = [i for i, m in enumerate(months) if i and m["month"].year == test_year]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        done = list(pool.map(train, tested_months))
    for _, model, inputs in done:
        if model is not None:
            training.save_models(spark, {CHANCE: model}, models_dir, inputs)
    nothing = spark.createDataFrame(
        [],
        "month date, train_rows long, test_rows long, late_pct double, chance_pct double, "
        "brier double, base_brier double",
    )
    tests = reduce(DataFrame.unionByName, [tested for tested, *_ in done], nothing)
    sinks.write_parquet(tests, f"{out_dir}/tests")
    counted.unpersist()
    return spark.read.parquet(f"{out_dir}/tests").orderBy("month")


def newest_chance_model(spark: SparkSession, models_dir: str):
    """The model of the last month that :func:`retrain_monthly` saved whole, or None."""
    return training.load_models(spark, models_dir, (CHANCE,)).get(CHANCE)


def rank_delay_factors(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """How much worse late departures are predicted without each factor, worst first.

    Models learn from one year and are tested on the next, on rows whose airport and
    month both years have.  Without training rows every loss is NULL.
    """
    path = f"{out_dir}/flights"
    features = jobs.shared_features(spark, tables_dir)
    sinks.write_parquet(chances.counted_flights(features, (train_year, test_year)), path)
    counted = spark.read.parquet(path)
    year = F.year("month")
    # The study's airports and twelve months.
    values = {
        c: sorted(r[0] for r in counted.where(year == train_year).select(c).distinct().collect())
        for c in chances.CATEGORIES
    }
    for category, listed in values.items():
        counted = counted.where(F.col(category).isin(listed))
    rows, columns = chances.with_indicators(counted, values)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where(year == train_year), rows.where(year == test_year)

    def loss_without(factor: str) -> DataFrame:
        used = [name for f, names in columns.items() if f != factor for name in names]
        name = F.lit("month" if factor == "month_name" else factor).alias("left_out")
        if not values["airport"]:
            return spark.range(1).select(name, F.lit(None).cast("double").alias("log_loss"))
        return chances.log_loss(chances.fit_chance(train, used), test).select(name, "log_loss")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        losses = reduce(DataFrame.unionByName, pool.map(loss_without, ["none", *columns]))
    sinks.write_parquet(losses, f"{out_dir}/losses")
    rows.unpersist()
    losses = spark.read.parquet(f"{out_dir}/losses")
    none = losses.where(F.col("left_out") == "none").first()["log_loss"]
    return losses.withColumn("loss_increase", F.col("log_loss") - F.lit(none).cast("double")).orderBy(
        F.desc("loss_increase"), "left_out"
    )
