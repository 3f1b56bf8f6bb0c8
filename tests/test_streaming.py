"""Streaming jobs: first arrival wins, restarts lose and repeat nothing."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from kirana.plans import run


def _landing(data_root, scratch, parts, newest_first=False):
    """Copy the small raw table into ``parts`` landing files, in arrival order
    (or newest first, so later files hold earlier arrivals of the same ids)."""
    src = os.path.join(data_root, "odd")
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    order = "descending" if newest_first else "ascending"
    table = pq.read_table(os.path.join(src, "txn_raw.parquet")).sort_by([("loaded_at", order)])
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(land, f"txn_raw_{i:03d}.parquet"))
    shutil.copy(os.path.join(src, "alias_map.parquet"), os.path.join(land, "alias_map.parquet"))
    return land


def _rows(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


@pytest.fixture()
def table_folder(data_root, scratch):
    """A landing folder whose raw table is a folder of two files, with the rows of ``odd``."""
    land, folder = _landing(data_root, scratch, 2), os.path.join(scratch, "folder")
    shutil.copytree(land, os.path.join(folder, "txn_raw.parquet"), ignore=shutil.ignore_patterns("alias_map*"),
                    copy_function=lambda src, dst: shutil.copy(src, dst.replace("txn_raw_", "part-")))
    shutil.copy(os.path.join(land, "alias_map.parquet"), folder)
    return folder


def test_late_report_reads_a_table_stored_as_a_folder(spark, data_root, table_folder):
    got = _rows(run.run_late_arrival_report(spark, table_folder))
    assert got and got == _rows(run.run_late_arrival_report(spark, os.path.join(data_root, "odd")))


def test_ingest_reads_a_table_stored_as_a_folder(spark, data_root, table_folder):
    got = _rows(run.run_stream_ingest_transactions(spark, table_folder))
    assert got and got == _rows(run.run_stream_ingest_transactions(spark, os.path.join(data_root, "odd")))


def test_daily_revenue_reads_a_table_stored_as_a_folder(spark, data_root, table_folder):
    counts = ["order_date", "orders", "late_rows"]
    got = _rows(run.run_stream_daily_revenue(spark, table_folder).select(counts))
    assert got and got == _rows(run.run_stream_daily_revenue(spark, os.path.join(data_root, "odd")).select(counts))
