"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "kirana",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Timestamps are read and written in UTC so date parts of arrival times do
    not depend on the machine's zone.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is (and must be set); a scratch folder is only a fallback for local-mode
    sessions, where every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="kirana-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return the stored copy.

    Reliable checkpoints survive the loss of executors, unlike cached blocks,
    and keep later statistics jobs from re-running the shuffles before them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` partitions of a table at once, so that it need not sort its rows first.

    Sorting wide rows spills them to disk once they outgrow a task's memory. Rows
    of further partitions, if there are more, are sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_copy(df: DataFrame, name: str, partition_by: str | None = None, at_once: int = 0) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Like :func:`cut_lineage` this cuts the lineage on shared storage, but the
    copy is columnar: later jobs read only the columns they use, push
    filters into the scan and, with ``partition_by``, skip whole partitions.
    Tasks sort their rows by partition, or write up to ``at_once`` partitions side by side.
    Each call writes a new folder, so a copy in use is never overwritten.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "kirana-tables", f"{name}-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        if not at_once:
            df = df.sortWithinPartitions(partition_by)
        writer = df.write.mode("errorifexists").partitionBy(partition_by)
    with open_files(spark, at_once):
        writer.parquet(path)
    # the schema is given, as an empty partitioned table has no file to take it from
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
