"""Session helpers: a sensible local session, and the shared folder jobs write to.

Jobs that write side outputs (rejected rows, text files, models, table versions) put
them under one root folder that every executor can reach. The root is, in order:

1. the session setting ``spark.sparkloom.outputDir``;
2. ``<spark.checkpoint.dir>/sparkloom``, the shared folder a cluster names for
   checkpoints.

If neither is set and the session runs in local mode, a fresh folder is made and
registered as the checkpoint folder (this is what tests and single-machine runs get).
On a cluster with neither setting the helpers raise, rather than fall back to a
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.sparkloom.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sparkloom") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="sparkloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for side outputs of jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/sparkloom"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sparkloom`` importable in the Python workers of this session.

    Jobs with Python functions (pandas functions, per-partition NumPy steps) refer to
    helpers of this package. Where the package is not installed on the executors, a
    zip of it is built on the driver once per application and distributed with
    ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sparkloom-pkg-"), "sparkloom.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
