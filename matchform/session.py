"""Spark session helpers and the shared work folder for jobs that write."""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "matchform",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    The session time zone is pinned to UTC so that zone-free kick-off times
    never shift, and adaptive execution is on so that join strategies and
    partition counts follow the real data sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and checkpoints to.

    Taken from ``spark.checkpoint.dir`` when the cluster names one, else from
    the context's checkpoint folder, else a ``matchform-work`` folder under the
    session's warehouse location, which is then also made the checkpoint
    folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/matchform-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``matchform`` importable in Python workers of a local session.

    Jobs that run Python inside tasks (pandas UDFs, the network trainer)
    need the package on the workers.  On a cluster it is shipped with the
    application (``--py-files``); in local mode the package is zipped once per
    application into the work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        return
    folder = root.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(folder, f"matchform-{sc.applicationId}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
