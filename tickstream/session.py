"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tickstream", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and no UI.

    Results do not depend on the time zone; UTC only makes printed timestamps read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is created and
    registered as the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get(_CHECKPOINT_CONF, None)
    if base:
        return base.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster")
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstream-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tickstream/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers, for jobs that run Python code
    on executors. In local mode a zip of the package is added to the session once; on a
    cluster the package is expected to be deployed with the job (``--py-files`` or an
    installed wheel), so nothing is done."""
    import importlib.util
    import shutil

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(importlib.util.find_spec("tickstream").origin)
    staging = tempfile.mkdtemp(prefix="tickstream-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tickstream"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tickstream")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
