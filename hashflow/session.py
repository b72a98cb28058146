"""Session helpers: UTC time handling and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in posts and records are UTC; make Spark read and print them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_PREALLOCATE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, incremental
    checkpoints) unless a provider is already chosen. Takes effect for queries that
    start with a new checkpoint.

    A micro-batch commits the changes it made, not the files of the whole state, unless the session
    says otherwise; those are uploaded in the background. Nor does it reserve disk ahead of need, some 4 MB
    for every state partition of every run, which with many partitions is far more than the state."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(ROCKSDB_CHANGELOG, None) is None:
        spark.conf.set(ROCKSDB_CHANGELOG, "true")
    if spark.conf.get(ROCKSDB_PREALLOCATE, None) is None:
        spark.conf.set(ROCKSDB_PREALLOCATE, "false")


# Fewest state partitions of a new streaming query, so that one started while few cores are there can still grow.
MIN_STATE_PARTITIONS = 8


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that start inside get about one state partition per core, at most one per shuffle partition.

    Every micro-batch commits every state partition of every stateful operator, however few
    records it holds, so with the shuffle partitions of a large batch job those commits take nearly
    all its time. A query that resumes keeps the partitions of its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(key)
    spark.conf.set(key, str(min(int(configured), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, configured)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming state, lineage cuts and job outputs that must survive executor loss
    live below it. Whoever configures the cluster sets it; only a session that runs
    on one machine gets a temporary folder when it names none.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="hashflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "hashflow", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, cutting its lineage.

    Used for intermediate tables read several times by one job, so the archive
    behind them is scanned and parsed once, and a lost executor does not force
    recomputation from the source. The folder is the session's
    ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Like :func:`materialize`, for wide tables: columnar and compressed, so later
    passes read only the columns they need.
    """
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, shuffle_ratio: float = 0.25, target_bytes: int = 256 * 1024 * 1024,
                   scan_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes``.

    Jobs parse payloads before their first shuffle and keep only the fields they
    need, so the widest shuffle is roughly ``shuffle_ratio`` of the input. Shuffle
    partitions are sized to ``target_bytes`` each (adaptive execution coalesces
    smaller ones and splits skewed ones); scans read ``scan_bytes`` per task.
    """
    shuffle_parts = max(200, int(input_bytes * shuffle_ratio // target_bytes) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle_parts),
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
