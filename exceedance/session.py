"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "exceedance") -> SparkSession:
    """A local session configured like the cluster profile (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present and point at shared storage. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="exceedance-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/exceedance/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers once per session.

    Python UDFs pickle references to the package's functions, so workers must be
    able to import it. On a cluster the package is expected to be installed or
    passed with ``--py-files``; in local mode it is zipped and added here.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or spark.conf.get("exceedance.shipped", "false") == "true":
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="exceedance-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "exceedance"), "zip", os.path.dirname(pkg), "exceedance")
    sc.addPyFile(archive)
    spark.conf.set("exceedance.shipped", "true")
