"""Exchanging many small records as a few packed ones.

Records of a map task that go to the same part travel as one Arrow table in a
binary column. Spark still partitions, shuffles and recovers the work, at the
cost of one row for each task and part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED = "part long, payload binary"
_SCHEMA = pa.schema([("part", pa.int64()), ("payload", pa.binary())])


def part_count(spark: SparkSession) -> int:
    """Parts of a packed exchange: as many as the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(table: pa.Table, part: np.ndarray, codec: str | None = None) -> pa.RecordBatch:
    """The rows of ``table`` packed by their ``part``."""
    order = np.argsort(part, kind="stable")
    table, part = table.take(pa.array(order)), part[order]
    starts = np.flatnonzero(np.concatenate(([len(part) > 0], part[1:] != part[:-1]))) if len(part) else []
    payloads = []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as writer:
            writer.write_table(table.slice(start, end - start).combine_chunks())
        payloads.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array([int(part[i]) for i in starts], pa.int64()),
                                       pa.array(payloads, pa.binary())], schema=_SCHEMA)


def unpack(packed: pa.Table, schema: pa.Schema) -> pa.Table:
    """All rows that came packed to one part."""
    tables = [pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in packed.column("payload")]
    return pa.concat_tables(tables).combine_chunks() if tables else schema.empty_table()


def map_packed(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Pack what ``function`` makes of each Arrow batch of ``df``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield function(batch)

    return df.mapInArrow(run, PACKED)
