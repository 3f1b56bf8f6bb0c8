"""Writers for stored tables. Every write is a full, atomic-per-job refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: str | list[str]) -> str:
    """Replace the Parquet table at ``path``, partitioned by ``by``.

    Each task sorts its rows by the partition columns, so it writes one file
    per partition value it holds. No shuffle is added: hashing by a
    low-cardinality column such as the year would funnel the whole table
    through a handful of tasks.
    """
    keys = [by] if isinstance(by, str) else list(by)
    (df.sortWithinPartitions(*keys).write.mode("overwrite")
       .partitionBy(*keys).parquet(path))
    return path


def write_csv(df: DataFrame, path: str, null_value: str = "") -> str:
    """Replace the CSV folder at ``path`` with ``df``, one header per file.

    Surrounding white space is kept as it is and quotes are doubled; nulls are written as
    ``null_value`` (empty by default), so a marker such as ``\\N`` keeps
    empty text and null apart.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).option("escape", '"').csv(path))
    return path
