"""Session helpers: a sensible local session and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "postlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    On a cluster the master and the checkpoint folder come from the
    deployment; locally we default to all cores and a UTC session clock.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # streaming de-duplication state lives in RocksDB on local disk,
               # checkpointed as change logs, so it never has to fit the heap
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               # checkpoints of finished jobs and micro-batches are deleted by Spark
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system
    folder; Spark then checkpoints under it by itself. The setting is fixed
    once the session runs, so a folder chosen later is handed to the
    context with ``setCheckpointDir``. Only a local-mode session with
    neither gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not sc.getCheckpointDir():
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_KEY} is not set; a cluster needs a shared checkpoint folder")
            base = tempfile.mkdtemp(prefix="postlens-ckpt-")
        sc.setCheckpointDir(base)
    return base or sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/postlens/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
