"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "ledgerlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    The setting is used as given, so outputs kept under fixed names are found
    again by later sessions.  Where it is unset, a local session gets a fresh
    temporary folder; on a cluster that folder would exist on one machine
    only, so there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    try:
        context = spark.sparkContext
    except Exception:  # a remote session has no context
        context = None
    if context is None or not context.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a written intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    Used where several results share an expensive intermediate: the
    intermediate is computed once, its lineage is cut (a lost executor does
    not recompute the shuffle behind it), and readers get column pruning and
    filter pushdown on the written table.
    """
    import uuid

    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
