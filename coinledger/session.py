"""Session helpers for scripts and tests.

Library code never creates a session: jobs take the caller's SparkSession.
These helpers build a local one and read the cluster's shared checkpoint
folder from the session, setting one only where the session has none.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "coinledger") -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("COINLEDGER_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """The checkpoint folder of the session, shared by all its executors.

    A folder set on the Spark context counts first, then ``spark.checkpoint.dir``.
    Where there is neither, a local session gets a fresh folder under
    ``fallback_parent`` (or the system temp folder); on a cluster, where a local
    folder would be lost with its machine, that is an error.
    """
    context = spark.sparkContext
    preset = context.getCheckpointDir()
    if preset:
        return preset
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="coinledger-ckpt-", dir=fallback_parent)
    context.setCheckpointDir(path)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several outputs of a run (facts, queue,
    status log): they then read it instead of each re-running its plan, and a
    lost executor recomputes from the checkpoint rather than from landed data.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
