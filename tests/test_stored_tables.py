"""Reading stored tables, and figures that depend on exact limits and nulls."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import DataFrameWriter

from kirana.plans.inputs import YEARS_AT_ONCE, cleaning_run, forget
from kirana.plans.reports import as_sections
from kirana.session import stored_copy

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_sections_keep_null_fields_and_number_their_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 4.0)], "year int, growth double").repartition(3).orderBy("year")
    rows = sorted(as_sections({"growth": df}).collect(), key=lambda row: row["position"])
    assert [row["position"] for row in rows] == [0, 1, 2]
    assert json.loads(rows[0]["row_json"]) == {"year": 1, "growth": None}


def test_clean_rows_are_stored_by_year_without_sorting(spark, data_root, monkeypatch):
    written = {}
    write = DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().analyzed().toString()
        written[os.path.basename(path).split("-")[0]] = (plan.startswith("Sort"), spark.conf.get(OPEN_FILES))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    forget(spark)
    clean = cleaning_run(spark, os.path.join(data_root, "sf0.001")).clean
    assert written["clean"] == (False, str(YEARS_AT_ONCE)) and clean.select("order_year").distinct().count() > 1
    assert spark.conf.get(OPEN_FILES) == "0"


def test_more_partitions_than_open_files_keep_all_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as year")
    assert sorted(stored_copy(rows, "by-year", "year", at_once=3).collect()) == sorted(rows.collect())
