"""Stored tables: loads, key checks, the calendar and catalog merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest


def test_csv_landing_round_trip(spark, data_root, scratch):
    from kirana.sources import read_raw_csv, read_txn_raw, write_csv

    raw = read_txn_raw(spark, os.path.join(data_root, "odd")).limit(300)
    path = os.path.join(scratch, "landing_csv")
    write_csv(raw, path, null_value="\\N")
    back = read_raw_csv(spark, path, null_value="\\N")
    assert back.schema == raw.schema
    key = ["src_file", "src_row", "transaction_id", "loaded_at"]
    cols = [c for c in raw.columns if c not in ("loaded_at",)]
    a = sorted((tuple(r) for r in raw.select(*cols).collect()), key=str)
    b = sorted((tuple(r) for r in back.select(*cols).collect()), key=str)
    assert len(a) == len(b) and key
    assert sum(1 for x, y in zip(a, b) if x != y) == 0
