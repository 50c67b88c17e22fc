"""Versions of a stored result, each in a folder of its own.

A version is written to a new folder and then entered in a log, one row in one
file, which is there as a whole or not at all.  So a write that stops at any
point leaves the versions before it as they were, and nobody ever reads half a
version.  Older versions stay readable until someone deletes their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import tables

LOG = "step long, folder string, inputs string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def latest(spark: SparkSession, path: str, inputs: str | None = None) -> str | None:
    """Folder of the last finished version, or of the last one made from ``inputs``."""
    log = _log(spark, path)
    if inputs is not None:
        log = log.where(F.col("inputs") == inputs)
    last = log.orderBy(F.desc("step"), "folder").first()
    return last and f"{path}/{last['folder']}"


def create(
    spark: SparkSession, path: str, write: Callable[[str], object], inputs: str = ""
) -> str:
    """Let ``write`` fill a new folder, then make it the last version; returns the folder."""
    folder = f"version-{uuid.uuid4().hex}"
    write(f"{path}/{folder}")
    step = _log(spark, path).agg(F.max("step")).first()[0] or 0
    row = spark.createDataFrame([(step + 1, folder, inputs)], LOG).coalesce(1)
    row.write.mode("append").parquet(f"{path}/log")
    return f"{path}/{folder}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Text that changes when a file at ``paths`` is added, deleted or written again.

    Names, sizes and times are compared, not content.  They are hashed where Spark
    lists them; one row reaches the driver, however many files there are.
    """
    files = [tables.stored_files(spark, path) for path in paths]
    for more in files[1:]:
        files[0] = files[0].union(more)
    state = F.xxhash64("file", "size", "modified").cast("decimal(38,0)")
    return "{}-{}".format(*files[0].agg(F.count(F.lit(1)), F.sum(state)).first())
