"""Knock-on delays: departures by how the same aircraft came in before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import REPORT_THRESHOLD, airport_code, calendar_date, percent
from tarmac.operators.clean import kept_flights


def inbound_aircraft_delays(
    records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS
) -> DataFrame:
    """Flights, late ones and their share per airport and state of the inbound aircraft.

    The inbound flight is the aircraft's last scheduled one of that day that
    was to leave earlier and ends at the airport; ``inbound`` is ``late`` when
    it arrived more than 15 minutes late, ``on_time`` otherwise and ``none``
    without one or without a tail number.

    Every flight counts once as a departure and once as an arrival.  Both are
    summed up per aircraft, airport, day and scheduled minute before they are
    put in order, so even a tail number that half of all rows share leaves no
    long run of rows to sort in one task.
    """

    def event(airport: str, leaves: bool):
        return F.struct(airport_code(airport).alias("airport"), F.lit(leaves).alias("leaves"))

    events = (
        kept_flights(records, airports)
        .select(
            calendar_date("year", "month", "day_of_month").alias("day"),
            airport_code("tail_number").alias("tail"),
            "crs_dep_time", "dep_delay", "arr_delay", "loaded_at",
            F.inline(F.array(event("origin", True), event("dest", False))),
        )
        .where(F.col("airport").isin(list(airports)))
    )
    arrival = F.when(
        ~F.col("leaves") & (F.col("tail") != ""), F.struct("loaded_at", "arr_delay")
    )
    minutes = events.groupBy("day", "tail", "airport", "crs_dep_time").agg(
        F.count_if("leaves").alias("flights"),
        F.count_if(F.col("leaves") & (F.col("dep_delay") > REPORT_THRESHOLD)).alias("delayed"),
        F.max(arrival).alias("arrival"),
    )
    earlier = (
        Window.partitionBy("day", "tail", "airport")
        .orderBy("crs_dep_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late = F.last("arrival", ignorenulls=True).over(earlier)["arr_delay"] > REPORT_THRESHOLD
    inbound = F.when(late, "late").when(~late, "on_time").otherwise("none")
    return (
        minutes.withColumn("inbound", inbound)
        .where("flights > 0")
        .groupBy("airport", "inbound")
        .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
        .withColumn("delay_pct", percent(F.col("delayed"), F.col("flights")))
    )
