"""Writers: folders of Parquet and catalog tables, rerun-safe.

Every writer replaces earlier output.  Spark's file commit protocol stages
task files and moves them into place only when the job commits, so a job
that dies half-way leaves the previous complete output (or none), and
rerunning it leaves exactly one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces that the rows of one folder are dealt out in before Spark joins small ones.
PIECES = 16


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Save ``df`` as Parquet at ``path``, replacing what was there.

    A replacing write is always a full replacement, even for partitioned
    output and whatever the session's overwrite mode: a partition that the
    new data no longer has must not survive from an earlier run.
    """
    w = df.write.mode(mode)
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_parts(df: DataFrame, path: str, column: str) -> None:
    """Save ``df`` in one folder per value of ``column``, replacing what was there.

    A task has to sort its rows by folder before it writes them.  So rows are first
    dealt out in pieces of bounded size, which also leaves few files in a folder.
    A value with many rows is split into several pieces.
    """
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(PIECES))
    dealt = df.withColumn("_piece", piece).hint("rebalance", column, "_piece").drop("_piece")
    write_parquet(dealt, path, partition_by=[column])


def publish_table(
    df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Store ``df`` as Parquet at ``location`` and make it the catalog table ``name``.

    The files are finished before the catalog is touched.  A table that exists with
    the same columns is then pointed at them in one step, so a reader finds the old
    rows or the new ones, never a part and never a missing table.  ``location``
    should be a new folder: whoever has the old rows open can go on reading them.
    Partitioned tables and tables with other columns are dropped and created again.
    """
    spark = df.sparkSession
    if partition_by:
        w = df.write.mode("overwrite").format("parquet").option("path", location)
        w.option("partitionOverwriteMode", "static").partitionBy(*partition_by).saveAsTable(name)
        return
    write_parquet(df, location)
    columns = spark.read.parquet(location).schema
    if spark.catalog.tableExists(name):
        table = spark.table(name)
        if table.schema == columns and not any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, location, "parquet")
