"""Session settings the warehouse relies on, and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse session should carry.  Times in the data are UTC,
# adaptive execution re-plans joins and partition counts from runtime sizes,
# and skewed join partitions (hot devices, hot SKUs) are split.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.retainedExecutions": "0",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "martflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**WAREHOUSE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every time in the shop data is UTC; dates, hours and window bounds are
    derived in UTC whatever zone the cluster default is.  Expressions capture
    the zone when a DataFrame is built, so call this before building one.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, job state tables and lineage cuts live under it, so
    that any executor (or a restarted driver) can reach them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no shared storage to name; give it a private folder.
        root = tempfile.mkdtemp(prefix="martflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Jobs with Python steps (stateful stream operators) call this; a cluster
    that installs the package on its executors needs nothing from it.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="martflow-code-")
    archive = shutil.make_archive(os.path.join(staging, "martflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
