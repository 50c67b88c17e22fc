"""Where a stream goes on, and when it has to start anew.

A file stream remembers the names of the files that it took.  When one of them
is written again or deleted, its rows are already in the stream's output, so
the output no longer matches the files.  A run therefore notes the size and time
of every file it took, and the next one compares: new files are taken as usual,
but after any other change the stream starts anew in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources import tables, versions

STATE = ["file", "size", "modified"]


def _files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.union, [tables.stored_files(spark, p) for p in paths])


def run_over_files(
    spark: SparkSession,
    base: str,
    paths: Sequence[str],
    run: Callable[[str, str], object],
    inputs: str = "",
) -> str:
    """Run a stream over the files at ``paths``; returns the folder of its output.

    ``run`` gets an output and a checkpoint folder and returns when it has taken
    all files.  Other ``inputs`` than last time start the stream anew as well.  A
    file that first appears during a run counts as taken in the state it has at
    the run's end.
    """
    before = _files(spark, paths)
    folder = versions.latest(spark, base, inputs)
    if folder is None:
        folder = _started(spark, base, inputs)
    taken = spark.read.parquet(f"{folder}/taken")
    if not taken.join(before, STATE, "left_anti").isEmpty():
        folder = _started(spark, base, inputs)
        taken = spark.read.parquet(f"{folder}/taken")
    run(f"{folder}/out", f"{folder}/checkpoint")
    during = _files(spark, paths).join(before, "file", "left_anti")
    before.union(during).join(taken, STATE, "left_anti").write.mode("append").parquet(f"{folder}/taken")
    return f"{folder}/out"


def _started(spark: SparkSession, base: str, inputs: str) -> str:
    """A version in which no file has been taken yet."""
    nothing = spark.createDataFrame([], "file string, size long, modified timestamp")
    return versions.create(spark, base, lambda folder: nothing.write.parquet(f"{folder}/taken"), inputs)
