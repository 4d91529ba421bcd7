"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "weaklabel") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that lineage can be
    cut and outputs survive executor loss.  On a cluster the setting must be
    present and name a shared file system.  Only a local-mode session, where
    driver and executors share one machine, gets a fresh folder of its own
    when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="weaklabel-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder there")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "weaklabel-runs", job, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, cutting its
    lineage: later stages neither recompute it nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
