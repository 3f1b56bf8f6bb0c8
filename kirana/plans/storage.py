"""Where jobs store their tables when the caller names no folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import landing_state, read_if_stored, table_path

WAREHOUSE_CONF = "kirana.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """The folder for stored tables: ``kirana.warehouse.dir`` if set, else a
    folder inside Spark's warehouse, which outlives the session."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "kirana")


def table_folder(spark: SparkSession, job: str, source: str, name: str) -> str:
    """A stable folder for table ``name`` of ``job`` run over ``source``."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(warehouse_root(spark), job, tag, name)


def growing_folder(spark: SparkSession, job: str, source: str, *tables: str) -> str:
    """The folder of a job that adds what has newly landed in ``tables`` to what it stored before.

    It stays the same from session to session while files are only added. Once
    a file that the job may have read has been replaced or removed, what is
    stored no longer follows from what has landed, so the job starts anew in
    the next numbered folder.
    """
    root = table_folder(spark, job, source, "")
    now = landing_state(spark, *[table_path(source, name) for name in tables])
    notes = os.path.join(root, "landed")
    seen = read_if_stored(spark, notes)
    number = 0
    if seen is not None:
        number = seen.agg(F.max("number")).first()[0]
        if not seen.where(F.col("number") == number).join(now, now.columns, "left_anti").isEmpty():
            number += 1
    now.write.mode("overwrite").parquet(os.path.join(notes, f"number={number}"))
    return os.path.join(root, f"tables-{number}")
