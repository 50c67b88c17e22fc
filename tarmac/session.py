"""Session settings and the shared folder jobs write to.

Jobs write their outputs, quarantined rows, saved models and streaming
checkpoints under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted driver see the
same files.  The folder is read from the session; nothing here invents a
machine-local location.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings a session for these jobs should carry.  Adaptive execution
# re-plans joins and shuffle sizes from run-time statistics and splits
# skewed partitions; the time zone pins timestamp arithmetic to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Weather and forecast lookups are broadcast while they are this small.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing job output to a folder only
    one machine can see would lose it when that machine goes away.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder


def _tables_folder(spark: SparkSession, tables_dir: str) -> str:
    """Folder for everything made from the tables in ``tables_dir``, in any application."""
    path = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/tarmac/{tag}"


def output_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A new folder for one run's output over the tables in ``tables_dir``.

    No two calls get the same folder, so a result stays readable while later
    runs write theirs.  Folders under ``runs`` are never read again by other
    runs; delete old ones by age.
    """
    return "/".join([_tables_folder(spark, tables_dir), "runs", uuid.uuid4().hex, *parts])


def lasting_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """The folder in which later applications find saved models and stream progress."""
    return "/".join([_tables_folder(spark, tables_dir), "lasting", *parts])
