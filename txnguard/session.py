"""Session settings and the shared scratch folder.

All jobs assume UTC: event times in the feed carry no zone and are read as UTC,
and reports bucket by UTC minute, hour and day. ``configure`` sets the few
options the jobs rely on without touching anything the cluster already set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Options the jobs need; applied only where the session has no value yet,
# except the time zone, which every job depends on.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Streaming state lives in RocksDB, which spills to local disk and commits
# only changes, instead of in executor memory; the window and join state of
# the detector grows with the number of active accounts.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Put the session in UTC, enable adaptive execution and RocksDB state.

    Settings the cluster made are kept; only defaults are replaced.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if spark.conf.get(_STATE_PROVIDER_KEY, _MEMORY_PROVIDER) == _MEMORY_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        spark.conf.set(_CHANGELOG_KEY, "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set, so that lineage cuts and written
    intermediate tables survive the loss of an executor. Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="txnguard-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/txnguard/{name}-{uuid.uuid4().hex}"
