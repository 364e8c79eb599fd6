"""Session helpers: a local session for tests and scripts, and the shared
checkpoint folder that iterative and streaming jobs write to."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "sparselogit") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. A session on one machine that names
    none gets a private one; on a cluster a machine-local folder would be
    unreadable for the other machines, so there the setting is required."""
    existing = checkpoint_dir(spark)
    if existing:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    path = tempfile.mkdtemp(prefix="sparselogit-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for a job's own output,
    in the same file system."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run NumPy inside tasks (the training passes) send functions of
    this package to the workers; the package is zipped once on the Spark
    driver and added with ``addPyFile``, which distributes it to every
    executor, including ones started later.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIPPING:
        if key in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="sparselogit-pkg-"), "sparselogit.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.join("sparselogit", os.path.relpath(full, root)))
        sc.addPyFile(out)
        _SHIPPED.add(key)
