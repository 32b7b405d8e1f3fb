"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sponsorlab",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE on, UI off.

    Iterative jobs (training epochs, grid searches) run thousands of small
    jobs, so the history the driver keeps per job and query is trimmed.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.ui.retainedTasks", "20000")
        .config("spark.sql.ui.retainedExecutions", "50")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh private folder; on a cluster
    the setting is required, because executors must all see the same path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sponsorlab-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (once per session).

    The archive is built on the driver; Spark copies it to every executor.
    """
    conf_key = "sponsorlab.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    import shutil
    base = tempfile.mkdtemp(prefix="sponsorlab-pyfiles-")
    archive = shutil.make_archive(os.path.join(base, "sponsorlab"), "zip",
                                  root_dir=os.path.dirname(_PACKAGE_DIR), base_dir="sponsorlab")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")


def checkpointed(df):
    """A reliable checkpoint of ``df`` in the session's shared checkpoint folder:
    the data is written once and later plans start from it, surviving lost
    executors (unlike a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
