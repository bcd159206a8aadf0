"""Spark session settings the library relies on.

Operators never depend on the session time zone for their results (UTC dates
are computed from epoch micros), but a UTC session keeps printed timestamps
unambiguous.  Intermediate results that are read several times go to the
shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join side is broadcast only when its measured size is below this bound;
    # beyond it Spark falls back to a shuffled sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "mercato",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    Without ``shuffle_partitions`` a local session gets eight, and a cluster
    keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a temporary folder; a cluster
    must name one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.match(r"local(\[|$)", context.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="mercato-"))
    return context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written to the shared folder as Parquet, for results that are read several times."""
    folder = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores, for costly work on inputs that come in few files; larger inputs stay as they are read."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def python_tasks(spark: SparkSession) -> int:
    """Task count for stages whose cost is Python compute rather than bytes.

    Adaptive execution sizes partitions by bytes, which would pack a
    model-fitting stage into one or two tasks; those stages repartition by
    their key into this many tasks instead (one or two per core).
    """
    cores = spark.sparkContext.defaultParallelism
    return max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
