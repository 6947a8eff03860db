"""Session helpers: building a session, the shared work folder, shipping the package.

Jobs that write tables (appends, CSV corpora, streaming checkpoints) put them in
a folder under the cluster's ``spark.checkpoint.dir``, which must be shared
storage on a cluster. Only a local session without that setting gets a folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages and articles run to ~150 KB each; keep Arrow batches to Python small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        # Fetch jobs have side effects; never run a task twice on purpose.
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints the jobs write.

    Read from ``spark.checkpoint.dir``; a local session without it gets a new
    temporary folder, which also becomes its RDD checkpoint folder.
    """
    with _lock:
        sc = spark.sparkContext
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if configured:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(configured)
            return configured.rstrip("/")
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that written tables and checkpoints survive executor loss")
        folder = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work folder, one per job run."""
    return f"{work_dir(spark)}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per application.

    Executors import the functions that Arrow UDFs and mapInPandas call. The
    zip is written to a folder of the driver and Spark's file distribution
    takes it to every executor, whatever storage the checkpoint folder is on.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="marketlens-py-"), "marketlens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(package_dir):
                for fname in files:
                    if fname.endswith((".py", ".sql")):
                        full = os.path.join(root, fname)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(app)
