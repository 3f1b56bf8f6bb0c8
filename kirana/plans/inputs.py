"""Inputs shared by the analyses: the clean table, cleaned once per session.

Analyses read clean order lines. Cleaning is the expensive part (parsing,
fill statistics, de-duplication), so a session cleans the files of a landing
folder once, and again when they have changed. It
stores the result as a Parquet table partitioned by order year in the shared
checkpoint folder and lets every analysis read that copy, as a nightly job
that writes the clean table would: each analysis reads only its columns.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from kirana.plans.clean import CleaningRun, clean_transactions_run
from kirana.session import stored_copy
from kirana.sources import (read_alias_map, read_catalog, read_city_geo,
                            read_festival_calendar, read_txn_raw)
from kirana.sources.tables import landed_files, table_path

#: Order years that a task writes side by side; rows of any further years are sorted first.
YEARS_AT_ONCE = 40

_LOCK = threading.Lock()
_RUNS: dict = {}


def _key(spark: SparkSession, base: str):
    """The session, the folder, and the files there as they are now."""
    files = landed_files(spark, table_path(base, "txn_raw"), table_path(base, "alias_map"))
    return (spark.sparkContext.applicationId, id(spark), base, files)


def cleaning_run(spark: SparkSession, base: str) -> CleaningRun:
    """The cleaning run for landing folder ``base`` (computed once for each state of its files)."""
    key = _key(spark, base)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            run = clean_transactions_run(read_txn_raw(spark, base), read_alias_map(spark, base))
            run.marked = stored_copy(run.marked, "clean", partition_by="order_year", at_once=YEARS_AT_ONCE)
            _RUNS[key] = run
        return run


def clean_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean order lines for the landing folder ``base``."""
    return cleaning_run(spark, base).clean


def dated_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean order lines for ``base`` whose order date was read, not filled."""
    return cleaning_run(spark, base).dated()


def forget(spark: SparkSession | None = None) -> None:
    """Drop remembered cleaning runs (all, or those of one session)."""
    with _LOCK:
        for key in list(_RUNS):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                del _RUNS[key]


__all__ = ["clean_rows", "cleaning_run", "dated_rows", "forget", "read_alias_map", "read_catalog",
           "read_city_geo", "read_festival_calendar", "read_txn_raw"]
