"""Spark session settings and the shared working folder.

Fitted models, saved predictions, stream checkpoints and written reports live below one shared
folder. On a cluster that folder is the one named by ``spark.checkpoint.dir`` (it must be on a
file system every executor can reach). Only a local-mode session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STORE_CONF = "spark.scorecraft.store.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "scorecraft",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and saved artefacts.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set and the
    session runs in local mode, a new temporary folder is created and registered as the checkpoint
    folder; on a cluster a missing setting is an error, since a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="scorecraft-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Folder for fitted models, saved predictions and reports (``spark.scorecraft.store.dir``
    if set, else a ``scorecraft`` folder inside the shared checkpoint folder)."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/scorecraft"
