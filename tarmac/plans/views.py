"""SQL access to the feature rows.

Analysts often want their own delay reports in SQL.  Three temporary views show
the rows that the built-in reports use: ``data`` (without the month),
``monthdata`` (with it) and ``rangedata`` (``data`` with the distance bucket, null
outside the buckets).  They are lazy: Catalyst plans each SQL query together with
the feature join, so its filters still reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.reports import with_bucket

DISTANCE_DELAYS_BY_AIRPORT = """
SELECT airport, dist_bucket, count(*) AS flights, sum(CAST(label AS BIGINT)) AS delayed,
       100.0D * sum(CAST(label AS BIGINT)) / count(*) AS delay_pct
FROM rangedata
WHERE dist_bucket IS NOT NULL
GROUP BY airport, dist_bucket
"""


def register_feature_views(features: DataFrame) -> list[str]:
    """Register ``data``, ``monthdata`` and ``rangedata``, replacing views of these names."""
    data = features.drop("month")
    shown = {"data": data, "monthdata": features, "rangedata": with_bucket(data)}
    for name, rows in shown.items():
        rows.createOrReplaceTempView(name)
    return list(shown)


def sql_report(spark: SparkSession, features: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` against freshly registered feature views."""
    register_feature_views(features)
    return spark.sql(sql)
