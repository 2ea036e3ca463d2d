"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "donorscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    Timestamps in the data carry no zone, so the session zone is pinned to UTC; adaptive
    execution is on so skewed joins and tiny shuffles are re-planned at run time. Pass
    ``master=None`` when the master comes from ``spark-submit``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_WORK: dict[str, str] = {}


def shared_work_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, published tables and models.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh temporary folder (there the local disk is the whole cluster), the same
    one for the rest of the application; a cluster session without the setting is an
    error, since a machine-local folder would not be visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_WORK:
        return _LOCAL_WORK[sc.applicationId]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="donorscope-")
    _LOCAL_WORK[sc.applicationId] = folder
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([shared_work_dir(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the shared work folder."""
    folder = shared_work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Stages that run Python on executors (pandas UDFs, ``mapInPandas``, stateful pandas
    streaming) reference functions of this package. Installing the package on every
    executor is the usual deployment; otherwise it is zipped from the driver and
    distributed with ``SparkContext.addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="donorscope-package-")
    archive = os.path.join(folder, "donorscope.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for current, _, files in os.walk(package_root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(current, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
