"""Reports and profiles kept up to date per file equal those made from the whole table."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tarmac.operators import summaries
from tarmac.plans import queries
from tarmac.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duck_rows, duck, spark_rows

REPORTS = ("airport_total_records", "airport_delay_pct", "month_delays", "distance_delay_pct", "month_delays_ord")


@pytest.fixture
def growing(spark, sf_small, tmp_path):
    """A table folder without flights, and a way to write the flight file of some months."""
    for name in ("weather_daily", "climate_normals", "forecast_periods", "delay_requests", "scoring_rows", "verdict_log"):
        shutil.copyfile(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    records = spark.read.parquet(os.path.join(sf_small, "flight_records.parquet"))
    folder = tmp_path / "flight_records.parquet"
    folder.mkdir()

    def write(name, where):
        written = tmp_path / f"written-{len(os.listdir(tmp_path))}"
        records.where(where).coalesce(1).write.parquet(str(written))
        [part] = written.glob("*.parquet")
        shutil.copyfile(part, folder / name)

    return str(tmp_path), write


def reference(tables_dir, name):
    con = duck(tables_dir)
    con.execute(f"CREATE OR REPLACE VIEW flight_records AS SELECT * FROM '{tables_dir}/flight_records.parquet/*.parquet'")
    return duck_rows(con, oracle_queries()[name])


def check(spark, tables_dir):
    for name in ("update_delay_reports", "profile_new_files"):
        assert_same_rows(spark_rows(getattr(queries, name)(spark, tables_dir)), reference(tables_dir, name))
    published = {name: spark_rows(spark.table(name)) for name in REPORTS}
    queries.publish_delay_reports(spark, tables_dir)
    for name, rows in published.items():
        assert_same_rows(rows, spark_rows(spark.table(name)))


def test_only_new_files_are_summarised(spark, growing, scratch):
    tables_dir, write = growing
    table, path = f"{tables_dir}/flight_records.parquet", f"{tables_dir}/summary"
    seen = []

    def count(rows):
        found = rows.groupBy("file").count().persist()
        seen.append({os.path.basename(r["file"]) for r in found.collect()})
        return found

    def update():
        declared = spark.read.parquet(table).schema
        return summaries.update_summary(spark, table, declared, count, path).agg(F.sum("count")).first()[0]

    write("a.parquet", "month = 1")
    first = update()
    write("b.parquet", "month = 2")
    both = update()
    assert both > first and seen == [{"a.parquet"}, {"b.parquet"}]
    assert update() == both and len(seen) == 2


def test_open_tables_stay_readable_while_published_again(spark, sf_small, growing):
    tables_dir, write = growing
    write("a.parquet", "month = 1")
    queries.publish_delay_reports(spark, sf_small)
    opened = spark.table("airport_total_records")
    before = spark_rows(opened)
    queries.update_delay_reports(spark, tables_dir)
    assert spark_rows(opened) == before
    assert spark_rows(spark.table("airport_total_records")) != before
