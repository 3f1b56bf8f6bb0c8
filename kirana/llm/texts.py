"""Applying a per-text function to whole documents in Arrow batches.

Texts reach Python as UTF-8 bytes, whole, one Arrow batch at a time; Spark
bounds a batch by rows and by bytes, so memory follows the batch and the
longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def column_bytes(column: pa.Array) -> Iterator[bytes]:
    """The values of a text column as UTF-8 bytes; a null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def map_texts(docs: DataFrame, make: Callable[[], Callable[[bytes], tuple]], results: str) -> DataFrame:
    """``doc_id`` with the columns that a function returns for each whole text.

    ``make`` builds the function once in each task, so what it loads or caches
    is shared by the texts of that task. ``results`` names the columns and
    their types. One row comes back for each row of ``docs``.
    """
    source = docs.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], *StructType.fromDDL(results)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            rows = [measure(text) for text in column_bytes(batch.column(1))]
            columns = zip(*rows) if rows else [()] * (len(arrow) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type),
                 *(pa.array(list(values), field.type) for values, field in zip(columns, list(arrow)[1:]))], schema=arrow)

    return source.mapInArrow(run, schema)
