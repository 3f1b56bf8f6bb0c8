"""Substring dedup by line or paragraph hashing.

Every unit of every text is normalised and hashed. Passages are often quoted inside lines
that differ elsewhere, so a line is cut into its clauses first. Of units with equal digests
the one in the smallest document, earliest there, stays; the others are
removed, and each removal keeps the place that it had in the original text.
A short unit that repeats alone stays; a passage of them goes as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.texts import column_bytes
from kirana.session import stored_copy

#: The group holds what is compared: a clause is the same whatever mark ends it.
UNITS = {"clause": re.compile(rb"([^\n.,;:!?]+)[.,;:!?]*"), "line": re.compile(rb"([^\n]+)"),
         "paragraph": re.compile(rb"((?:[^\n]|\n(?!\s*\n))+)")}
#: Bytes of the shortest passage that is removed: repeated units with none between
#: them that stays. Headings, greetings and other lone short lines repeat by nature.
MIN_BYTES = 100


def unit_digests(docs: DataFrame, unit: str) -> DataFrame:
    """Each unit of ``docs`` that has words, with a 128-bit digest.

    Returns doc_id, a hash of the whole text, start and end in bytes, and low
    and high, which count the bytes of the normalised units before it and up to
    its own end.
    """
    pattern = UNITS[unit]
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.int32()), ("start", pa.int32()),
                        ("end", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("digest", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1))):
                own = int.from_bytes(hashlib.blake2b(text, digest_size=4).digest(), signed=True)
                low = 0
                for found in pattern.finditer(text):
                    normal = b" ".join(found[1].lower().split())
                    if normal:
                        high = low + len(normal)
                        rows.append((doc_id, own, found.start(), found.end(), low, high,
                                     hashlib.blake2b(normal, digest_size=16).digest()))
                        low = high
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, text int, start int, end int, low int, high int, digest binary")


def repeated_units(docs: DataFrame, unit: str = "clause", min_bytes: int = MIN_BYTES) -> DataFrame:
    """The units of ``docs`` (doc_id, text) to remove, one row for each.

    Returns doc_id, start and end (bytes in the original text), and the place
    of the occurrence that stays: first_doc_id and first_start. Units are equal
    if their words are, A-Z in lower case. Repeated units that follow each other
    are removed if they have ``min_bytes`` together. Null and empty texts have no units.
    Rows that repeat a doc_id with the same text count as one document.
    """
    units = stored_copy(unit_digests(docs, unit), "units")
    place = F.struct("doc_id", "start")
    firsts = (units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("found"))
              .where("found > 1").select("digest", "first"))
    # stored, so that Spark can split the rows of a very common unit in the join
    firsts = stored_copy(firsts, "repeated")
    repeated = units.join(firsts, "digest").where(place != F.col("first"))
    # a passage begins where units that stay lie before it
    text = Window.partitionBy("doc_id", "text").orderBy("low")
    before = F.max("high").over(text.rangeBetween(Window.unboundedPreceding, -1))
    passage = Window.partitionBy("doc_id", "text", "passage")
    return (repeated.withColumn("begin", F.when(before.isNull() | (before < F.col("low")), F.col("low")))
            .withColumn("passage", F.max("begin").over(text))
            .withColumn("size", F.max("high").over(passage) - F.min("low").over(passage)).where(F.col("size") >= min_bytes)
            .select("doc_id", F.col("start").cast("long"), F.col("end").cast("long"),
                    F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").cast("long").alias("first_start")))
