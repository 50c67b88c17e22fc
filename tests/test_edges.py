"""Edge cases on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import clean, features, forecast, models, reports
from tarmac.sources import schemas, tables

FLIGHT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FLIGHT_RECORDS.fields)


def flight(**kw):
    # A made-up flight row; keyword arguments change single fields.
    base = dict(
        year=2017, month=1, day_of_month=5, day_of_week=4, carrier="AA", tail_number="N1",
        flight_number=100, origin="JFK", origin_city="New York, NY", origin_state="NY", dest="LAX",
        crs_dep_time="0900", dep_time="0921", dep_delay=21.0, arr_time="1240", arr_delay=12.0,
        cancelled=0.0, cancellation_code=None, diverted=0.0, distance=2475.0,
        source_file="ontime_2017_01.csv", loaded_at=dt.datetime(2017, 2, 1),
    )
    base.update(kw)
    return tuple(base[f.name] for f in schemas.FLIGHT_RECORDS.fields)


def weather(airport, obs_date, wind=10.0, precip=0.1, snow=0.0, tmax=40, tmin=30, station="ST1"):
    # A made-up daily weather row.
    return (station, airport, obs_date, wind, precip, snow, tmax, tmin, dt.datetime(2019, 1, 2))


@pytest.fixture(scope="module")
def normals(spark):
    # Made-up normals for two airports; ORD has no December precipitation.
    rows = [("JFK", m, 39 + m, 26 + m, 13.42, 3.15, 6.0 if m == 1 else 0.0) for m in range(1, 13)]
    rows += [("ORD", m, 32, 22, 14.4, None if m == 12 else 1.73, 11.0) for m in range(1, 13)]
    return spark.createDataFrame(rows, schemas.CLIMATE_NORMALS)


def test_cleaning_rules(spark):
    rows = [
        flight(),  # kept
        flight(tail_number=None),  # unused column empty: kept
        flight(dep_time=None),  # incomplete
        flight(distance=None),  # incomplete
        flight(month=2, day_of_month=29),  # no such date
        flight(cancelled=1.0),  # cancelled
        flight(origin="ATL", dest="BOS"),  # other airport
        flight(origin="atl", dest=" jfk "),  # padded, lower-case destination: kept
        flight(),  # repeat: kept twice
    ]
    df = spark.createDataFrame(rows, FLIGHT_DDL)
    kept = clean.clean_flights(df).collect()
    assert len(kept) == 4
    assert sorted(r["origin"] for r in kept) == ["ATL", "JFK", "JFK", "JFK"]
    rejects = {(r["reason"]): r["rows"] for r in clean.flight_rejects(df).collect()}
    assert rejects == {"incomplete": 3, "cancelled": 1, "other_airport": 1}
    assert sum(rejects.values()) + len(kept) == len(rows)


def test_raw_csv_rows_that_cannot_be_read_are_dropped(spark, scratch):
    folder = os.path.join(scratch, "raw_flights")
    os.makedirs(folder, exist_ok=True)
    # Made-up raw file: a header line, one good row, one row cut short and one
    # without distance.
    good = "2017,1,5,4,AA,N1,100,JFK,NYC,NY,LAX,0900,0921,21.0,1240,12.0,0.0,,0.0,2475.0"
    with open(os.path.join(folder, "ontime_2017_01.csv"), "w") as f:
        f.write("YEAR,MONTH,DAY,DOW,CARRIER,TAIL,NUM,ORIGIN,CITY,ST,DEST,CRS,DEP,DD,ARR,AD,CANC,CODE,DIV,DIST\n")
        f.write(good + "\n")
        f.write("2017,1,5,4,AA,N1,100,JFK,NYC,NY,LAX,0900\n")  # cut short
        f.write(good.replace(",2475.0", ",") + "\n")  # no distance
    raw = tables.read_flights_csv(spark, folder)
    assert raw.count() == 4
    kept = clean.clean_flights(raw).collect()
    assert len(kept) == 1 and kept[0]["distance"] == 2475.0
    assert {r["source_file"] for r in raw.collect()} == {"ontime_2017_01.csv"}


def test_weather_dates_and_gap_filling(spark, normals):
    rows = [
        weather("JFK", "1/5/17"),
        weather("jfk ", "01/05/17"),  # padded date and code: same day
        weather("JFK", "1/6/17", wind=None, precip=None, snow=None, tmax=None, tmin=None),
        weather("JFK", "2/29/17"),  # no such day
        weather("JFK", "M"),
        weather("JFK", None),
        weather("EWR", "1/7/17", wind=None),  # no normals for EWR
    ]
    df = spark.createDataFrame(rows, schemas.WEATHER_DAILY)
    cw = clean.clean_weather(df, normals).orderBy("obs_date", "airport").collect()
    assert len(cw) == 4
    assert cw[0]["obs_date"] == dt.date(2017, 1, 5) and cw[1]["obs_date"] == dt.date(2017, 1, 5)
    filled = cw[2]
    assert (filled["avg_wind"], filled["precip"], filled["snow"], filled["max_temp"], filled["min_temp"]) == (
        13.42, 0.0, 0.0, 40, 27,
    )
    assert cw[3]["airport"] == "EWR" and cw[3]["avg_wind"] is None
    assert clean.weather_rejects(df).count() == 3
    gaps = {r["airport"]: r for r in clean.weather_gap_counts(df, normals).collect()}
    assert gaps["JFK"]["wind_filled"] == 1 and gaps["JFK"]["precip_zeroed"] == 1
    assert gaps["EWR"]["left_null"] == 1 and gaps["EWR"]["wind_filled"] == 0


def test_join_keeps_duplicates_and_drops_other_origins(spark, normals):
    flights = spark.createDataFrame(
        [flight(), flight(origin="ATL", dest="JFK"), flight(day_of_month=6)], FLIGHT_DDL
    )
    w = spark.createDataFrame(
        [weather("JFK", "1/5/17"), weather("JFK", "01/05/17", wind=3.0)], schemas.WEATHER_DAILY
    )
    feats = features.flight_weather_features(
        clean.clean_flights(flights), clean.clean_weather(w, normals)
    ).collect()
    assert len(feats) == 2
    assert {r["avg_wind"] for r in feats} == {10.0, 3.0}
    assert feats[0]["month"] == "January" and feats[0]["label"] == 1


def test_labels_thresholds(spark):
    df = spark.createDataFrame(
        [(dt.date(2017, 1, 1), "JFK", d, 0.0, 100.0) for d in (14.0, 15.0, 16.0, 20.0)],
        "flight_date date, origin string, dep_delay double, arr_delay double, distance double",
    )
    out = features.delay_labels(df).orderBy("dep_delay").collect()
    assert [r["report_label"] for r in out] == [0, 0, 1, 1]
    assert [r["model_label"] for r in out] == [0.0, 1.0, 1.0, 1.0]
    assert [r["variant_label"] for r in out] == [0.0, 0.0, 0.0, 1.0]


def test_distance_buckets_edges(spark):
    df = spark.createDataFrame(
        [(float(d),) for d in (0, 249, 250, 5000, 5250, 5251, -1)], "distance double"
    )
    got = {r["distance"]: r["dist_bucket"] for r in features.distance_buckets(df).collect()}
    assert got == {0.0: 0, 249.0: 0, 250.0: 1, 5000.0: 20, 5250.0: 20, 5251.0: None, -1.0: None}


def test_split_follows_real_year(spark):
    df = spark.createDataFrame(
        [(dt.date(2017, 3, 18), 20.0), (dt.date(2018, 3, 17), 1.0)],
        "flight_date date, dep_delay double",
    )
    got = {r["split"]: (r["rows"], r["positives"]) for r in features.split_by_year(df, spark).collect()}
    assert got == {"train": (1, 1), "test": (1, 0)}
    empty = features.split_by_year(df.limit(0), spark).collect()
    assert {r["split"]: r["rows"] for r in empty} == {"train": 0, "test": 0}


def test_confusion_counts_example(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "prediction double, label double")
    r = models.confusion_metrics(df).first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"], r["total"]) == (1, 0, 2, 1, 4)
    assert r["accuracy_pct"] == 25.0
    assert models.confusion_metrics(df.limit(0)).first()["accuracy_pct"] is None


def test_forecast_rules(spark, normals):
    # Made-up forecast periods and requests.
    periods = spark.createDataFrame(
        [
            ("11430", 1, "2019-01-10T06:00:00-05:00", "5 to 10 mph", 30, "Rain And Snow"),
            ("11430", 2, "2019-01-10T18:00:00-05:00", "Calm", 25, "Clear"),
            ("11430", 3, "2019-01-11T06:00:00-05:00", "7 mph", 28, "Sunny"),
            ("11430", 3, "2019-01-11T06:00:00-05:00", "7 mph", 28, "Sunny"),  # repeated
            ("60601", 1, "2018-12-03T06:00:00-06:00", "10 mph", 20, "Light RAIN"),
        ],
        "zip string, period_no int, start_time string, wind_speed string, temperature int, short_forecast string",
    )
    periods = periods.select(
        *[F.col(f.name) if f.name in periods.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.FORECAST_PERIODS.fields]
    )
    requests = spark.createDataFrame(
        [
            (1, "JFK", "11430", dt.date(2019, 1, 10), 500),
            (2, " jfk", "11430", dt.date(2019, 3, 1), 500),  # beyond the forecast
            (3, "ORD", "60601", dt.date(2018, 12, 3), 700),  # no December normal
            (4, "XYZ", "60601", dt.date(2018, 12, 3), 700),  # airport without normals
            (5, "JFK", "00000", dt.date(2019, 1, 10), 500),  # ZIP without forecast
            (1, "JFK", "11430", dt.date(2019, 1, 10), 500),  # delivered twice
        ],
        "request_id long, airport string, zip string, flight_date date, distance int",
    ).select(
        "request_id",
        F.lit(dt.datetime(2019, 1, 5)).alias("submitted_at"),
        F.lit(dt.datetime(2019, 1, 5, 1)).alias("received_at"),
        "airport",
        "zip",
        "flight_date",
        "distance",
    )
    parsed = forecast.parse_forecast(periods)
    assert parsed.count() == 4
    assert {r["period_no"]: r["wind"] for r in parsed.where("zip = '11430'").collect()} == {1: 5.0, 2: None, 3: 7.0}
    matched = {r["request_id"]: r for r in forecast.match_forecast(requests, parsed).collect()}
    assert len(matched) == 5
    assert (matched[1]["period_no"], matched[1]["forecast_matched"]) == (1, True)
    assert (matched[2]["period_no"], matched[2]["forecast_matched"], matched[2]["airport"]) == (3, False, "JFK")
    assert matched[5]["period_no"] is None and matched[5]["forecast_matched"] is False
    est = {r["request_id"]: r for r in forecast.forecast_precipitation(forecast.match_forecast(requests, parsed), normals).collect()}
    assert (est[1]["precip"], est[1]["snow"]) == (3.15, 6.0)
    assert est[3]["precip"] is None and est[3]["snow"] == 0.0
    assert (est[4]["precip"], est[4]["snow"]) == (0.0, 0.0)
    assert est[5]["precip"] is None
    rows = {r["request_id"]: r for r in forecast.scoring_rows_for_requests(requests, periods, normals).collect()}
    r1 = rows[1]
    assert (r1["dep_delay"], r1["arr_delay"], r1["avg_wind"], r1["max_temp"], r1["min_temp"], r1["distance"]) == (
        20.0, 10.0, 5.0, 30.0, 30.0, 500.0,
    )
    status = {r["request_id"]: r["status"] for r in forecast.validate_requests(requests, normals).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "unknown_airport", 5: "ok"}


def test_reports_order_and_ties(spark):
    df = spark.createDataFrame(
        [("JFK", "March", 1), ("JFK", "March", 0), ("SFO", "May", 1), ("SFO", "May", 0), ("DFW", "May", 1)],
        "airport string, month string, label int",
    ).withColumn("distance", F.lit(100.0))
    got = [(r["airport"], r["delay_pct"]) for r in reports.airport_delay_pct(df).collect()]
    assert got == [("DFW", 100.0), ("JFK", 50.0), ("SFO", 50.0)]
    assert [r["delayed"] for r in reports.month_delayed(df).collect()] == [1, 1, 1]
    assert reports.distance_delayed(df.where("label = 0")).count() == 0


def test_sql_over_feature_views(spark, sf_small):
    from tarmac.operators import reports as r
    from tarmac.plans import stages
    from tarmac.plans.views import sql_report

    feats = stages.flight_weather_features(spark, sf_small)
    got = sql_report(
        spark,
        feats,
        "SELECT airport, 100.0 * sum(label) / count(*) AS delay_pct FROM data "
        "GROUP BY airport ORDER BY delay_pct DESC, airport",
    ).collect()
    want = r.airport_delay_pct(feats).collect()
    assert [(a, round(float(p), 9)) for a, p in got] == [(a, round(p, 9)) for a, p in want]


def test_positional_csv_without_inference(spark, scratch):
    from tarmac.sources.tables import apply_schema, read_csv_text

    path = os.path.join(scratch, "positional.csv")
    # Made-up weather lines, one with an unreadable wind value.
    with open(path, "w") as f:
        f.write("ST1,1/5/17,12.5,,39.0,x\n")
        f.write("ST2,1/6/17,oops,0.2,41,y\n")
    df = apply_schema(
        read_csv_text(spark, path),
        [(0, "station_id", "string"), (2, "avg_wind", "double"), (3, "precip", "double"), (4, "max_temp", "int")],
    )
    assert df.columns == ["station_id", "avg_wind", "precip", "max_temp"]
    rows = sorted(df.collect())
    assert rows[0] == ("ST1", 12.5, None, 39)
    assert rows[1] == ("ST2", None, 0.2, 41)


def test_tables_with_drifted_types_read_as_declared(spark, scratch):
    from tarmac.sources.tables import read_table

    folder = os.path.join(scratch, "drifted")
    # Made-up scoring rows whose numbers were stored as text, one unreadable.
    spark.createDataFrame(
        [(1, "20", "10", "5", "0", "0", "40", "30", "500"), (2, "x", "10", "5", "0", "0", "40", "30", "500")],
        "row_id long, dep_delay string, arr_delay string, avg_wind string, precip string, snow string, "
        "max_temp string, min_temp string, distance string",
    ).write.mode("overwrite").parquet(os.path.join(folder, "scoring_rows.parquet"))
    df = read_table(spark, folder, "scoring_rows")
    assert df.schema == schemas.SCORING_ROWS
    rows = {r["row_id"]: r for r in df.collect()}
    assert rows[1]["dep_delay"] == 20.0 and rows[2]["dep_delay"] is None


def test_command_line_runs_a_query(spark, sf_small, scratch, capsys):
    from tarmac.__main__ import main, query_names

    assert "airport_delay_pct" in query_names() and "stream_clean_flights" in query_names()
    out = os.path.join(scratch, "cli_out")
    assert main(["airport_delay_pct", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["airport", "delay_pct"]
    assert main(["weather_gap_counts", sf_small, "--show", "3"]) == 0
    assert "wind_filled" in capsys.readouterr().out


def test_partitioned_replace_leaves_no_stale_partition(spark, scratch):
    from tarmac.sources.sinks import write_parquet

    path = os.path.join(scratch, "replaced")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), path, ["part"])
        write_parquet(spark.createDataFrame([(3, "a")], "n int, part string"), path, ["part"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(3, "a")]


def test_weather_and_scoring_csv_round_trip(spark, scratch, normals):
    from tarmac.sources.tables import read_scoring_csv, read_weather_csv, write_csv

    folder = os.path.join(scratch, "raw_weather")
    os.makedirs(folder, exist_ok=True)
    # Made-up station files: JFK has a repeated line and a day without wind.
    with open(os.path.join(folder, "jfk.csv"), "w") as f:
        f.write("ST1,1/5/17,12.0,0.1,0,40,30\nST1,1/5/17,12.0,0.1,0,40,30\nST1,1/6/17,,,,41,\n")
    with open(os.path.join(folder, "ord.csv"), "w") as f:
        f.write("ST2,01/05/17,9.5,0,1.5,30,20\n")
    raw = read_weather_csv(spark, {"JFK": f"{folder}/jfk.csv", "ORD": f"{folder}/ord.csv"})
    assert raw.count() == 4
    assert sorted(r["airport"] for r in raw.collect()) == ["JFK", "JFK", "JFK", "ORD"]
    cleaned = clean.clean_weather(raw.withColumn("loaded_at", F.current_timestamp()), normals)
    jan6 = cleaned.where("obs_date = DATE'2017-01-06'").first()
    assert (jan6["avg_wind"], jan6["precip"], jan6["min_temp"]) == (13.42, 0.0, 27)

    # Scoring rows written as text and read back in scoring order.
    rows = spark.createDataFrame(
        [(20.0, 10.0, 12.2, 0.0, 0.0, 40.0, 30.0, 500.0)], schemas.RAW_SCORING_CSV
    )
    path = os.path.join(scratch, "scoring_csv")
    write_csv(rows, path)
    assert read_scoring_csv(spark, path).collect() == rows.collect()
    bad = os.path.join(scratch, "scoring_bad.csv")
    with open(bad, "w") as f:
        f.write("20,10,windy,0,0,40,30,500\n")  # made-up malformed caller row
    with pytest.raises(Exception):
        read_scoring_csv(spark, bad).collect()
