"""Landing-table readers with explicit schemas (no schema inference)."""

from __future__ import annotations

import csv
import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kirana.schema import (ALIAS_SCHEMA, CATALOG_SCHEMA, CITY_GEO_SCHEMA,
                           FESTIVAL_SCHEMA, RAW_TXN_SCHEMA)
from kirana.session import stored_copy


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def _read(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_txn_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw order lines; every dirty column is text.

    Known columns have their type from :data:`RAW_TXN_SCHEMA`. Columns that
    the files hold beside them are kept, and those that they lack stay absent.
    """
    known = {field.name: field for field in RAW_TXN_SCHEMA.fields}
    stored = spark.read.option("mergeSchema", True).parquet(table_path(base, "txn_raw")).schema
    return _read(spark, base, "txn_raw", StructType([known.get(field.name, field) for field in stored.fields]))


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Product change feed: one row per product version."""
    return _read(spark, base, "catalog", CATALOG_SCHEMA)


def read_alias_map(spark: SparkSession, base: str) -> DataFrame:
    """Spelling dictionary for cities, categories and payment methods."""
    return _read(spark, base, "alias_map", ALIAS_SCHEMA)


def read_city_geo(spark: SparkSession, base: str) -> DataFrame:
    """Canonical city to state and tier."""
    return _read(spark, base, "city_geo", CITY_GEO_SCHEMA)


def read_festival_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Sale months and their festival names."""
    return _read(spark, base, "festival_calendar", FESTIVAL_SCHEMA)


def landing_state(spark: SparkSession, *paths: str) -> DataFrame:
    """Path, length and modification time of every file under ``paths``; no contents are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select("path", "length", "modificationTime")


def landed_files(spark: SparkSession, *paths: str) -> tuple:
    """Path, length and modification time of every file under ``paths``, listed without a Spark job."""
    found, hadoop = [], spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(hadoop).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType, null_value: str = "") -> DataFrame:
    """CSV files of a folder, each read by its own header, with ``src_file`` and ``src_row``.

    Fields belong to columns by name, so files may order their columns as
    they like; a column that a file lacks is null, one that ``schema`` lacks is
    kept as text. Quotes inside a field are doubled, and a field may hold line
    breaks. Text equal to ``null_value`` is null; white space is kept.
    ``src_file`` is the file's path and ``src_row`` the record's place in it,
    from 1, unless the file has columns of these names.
    """
    file = F.col("_metadata.file_path")
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", file.alias("file"), place.alias("place"))
    heads = lines.groupBy("file").agg(F.min_by("value", "place").alias("head"))
    layouts = heads.groupBy("head").agg(F.collect_list("file").alias("files")).collect()
    rows = spark.createDataFrame([], "_file string, _id long")
    for layout in layouts:
        names = next(csv.reader([layout["head"].lstrip("\ufeff")]))
        text = (spark.read.schema(StructType([StructField(name, StringType()) for name in names]))
                .option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", null_value)
                .csv([unquote(name) for name in layout["files"]]))
        part = text.select(*[F.nullif(F.col(f"`{name}`"), F.lit(null_value)).alias(name) for name in names],
                           file.alias("_file"), F.monotonically_increasing_id().alias("_id"))
        rows = rows.unionByName(part, allowMissingColumns=True)
    # A file is read whole by one task, so its ids rise by one a record; storing the rows settles them.
    rows = stored_copy(rows, "csv-rows")
    firsts = rows.groupBy("_file").agg(F.min("_id").alias("_first"))
    typed = [(F.col(f.name).try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
             for f in schema.fields if f.name not in ("src_file", "src_row") or f.name in rows.columns]
    known = {f.name for f in schema.fields} | {"_file", "_id"}
    extra = [F.col(f"`{name}`") for name in rows.columns if name not in known]
    landed = {"src_file": F.col("_file"), "src_row": F.col("_id") - F.col("_first") + 1}
    # One row a file: sent to every task, so that the records stay where they are.
    return rows.join(F.broadcast(firsts), "_file").select(
        *typed, *extra, *[value.alias(name) for name, value in landed.items() if name not in rows.columns])


def read_catalog_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Catalog CSV files of a folder as a product change feed; see :func:`read_csv_by_header`."""
    return read_csv_by_header(spark, path, CATALOG_SCHEMA, null_value).drop("src_file", "src_row")


def read_raw_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Landing CSV files of a folder as raw order lines; see :func:`read_csv_by_header`."""
    return read_csv_by_header(spark, path, RAW_TXN_SCHEMA, null_value)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there yet.

    Any other failure is raised: a table that can't be read must not pass for
    a missing one, or the next write would replace it.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
