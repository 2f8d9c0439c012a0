"""Session construction and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a
shared file system; a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "eventstats", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session
    without the setting gets its own new folder; a cluster session without it
    is a configuration error, because executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="eventstats-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def lasting_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, for what a later application goes on with.

    Below it Spark gives every application a checkpoint folder of its own, which ``checkpoint_root`` returns.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, "eventstats", *parts, uuid.uuid4().hex)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
