"""Summaries of a growing table, kept for each of its files.

Counts, sets of values and sketches of a whole table can be put together from
those of its files.  An update therefore reads only files that are new or were
written again, stores their summary rows, and then stores the list of all
files with the place of each one's rows.  That list is a single file, so it
appears as a whole: an update that stops before it changes nothing, and the
next one takes the same files again.  A file that was replaced or deleted is no
longer on the list, and what it once added no longer counts.

One update of a summary may run at a time.  Readers are never disturbed, since
no written file is replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import tables

LISTED = "file string, size long, modified timestamp, part string, step int"


def _listed(spark: SparkSession, summary_path: str) -> tuple[int, DataFrame]:
    """Number of the last finished update and the files it listed."""
    try:
        lists = spark.read.schema(LISTED).parquet(f"{summary_path}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, spark.createDataFrame([], LISTED).drop("step")
    step = lists.agg(F.max("step")).first()[0] or 0
    return step, lists.where(F.col("step") == step).drop("step")


def _list_files(files: DataFrame, summary_path: str, step: int) -> None:
    """Finish an update: one file, which is there as a whole or not at all."""
    files.coalesce(1).write.parquet(f"{summary_path}/files/step={step}")


def update_summary(
    spark: SparkSession,
    table_path: str,
    declared,
    summarise: Callable[[DataFrame], DataFrame],
    summary_path: str,
) -> DataFrame:
    """Summary rows of all files of the table, of which only new ones are read.

    ``summarise`` gets rows with the ``declared`` columns and their ``file``, and
    returns rows that carry ``file`` too, none that is made from two files.  A
    ``summary_path`` belongs to one table and one way of summarising.
    """
    step, known = _listed(spark, summary_path)
    now = tables.stored_files(spark, table_path).join(known, ["file", "size", "modified"], "left").persist()
    # One name per new file, as Spark itself lists them to plan the scan.
    new = [r["file"] for r in now.where(F.col("part").isNull()).select("file").collect()]
    n_files = now.count()
    if new or n_files != known.count():
        part = f"u{uuid.uuid4().hex}"
        rows = tables.read_table_with_file(spark, table_path, declared)
        if len(new) < n_files:
            rows = rows.where(F.col("file").isin(new))
        summarise(rows).write.parquet(f"{summary_path}/rows/part={part}")
        _list_files(now.fillna({"part": part}), summary_path, step + 1)
    now.unpersist()
    current = _listed(spark, summary_path)[1].select("part", "file")
    return spark.read.parquet(f"{summary_path}/rows").join(current, ["part", "file"]).drop("part", "file")
