"""Duplicate handling: exact repeats, repeated ids and bulk-order flags.

"First" always means the smallest (loaded_at, src_file, src_row): the
landing position, which is stable however Spark partitions the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.stats import join_stats
from kirana.schema import ARRIVAL_ORDER, DATA_COLUMNS
from kirana.session import stored_copy

# Columns that identify a bulk order: the same customer buying the same
# product on the same day for the same amount.
BULK_KEYS = ["customer_id", "product_id", "order_date", "final_amount_inr"]

# Most key digests that are sent to every task (tens of bytes each, once there).
MOST_SENT = 4_000_000


def arrival_order(df: DataFrame):
    """Sort expressions for the landing order, for the columns present."""
    return [F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER if c in df.columns]


def keep_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value: the earliest arrival, with all its columns.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key repeated millions of times is cut down map-side.
    """
    order = arrival_order(df) or [F.col(c) for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """The rows whose ``keys`` occur once, and those whose keys may occur again.

    Only digests of the keys are shuffled, and those that repeat, normally few,
    go to every task; so rows that have no equal stay where they are. If too many
    repeat for that, all rows are in the second table and the first is None.
    ``df`` is read several times and should be stored.
    """
    # a hash passes over nulls, so their places are hashed too
    digest = F.xxhash64(*[F.col(c) for c in keys], *[F.col(c).isNull() for c in keys])
    counts = df.select(digest.alias("_digest")).groupBy("_digest").agg(F.count("*").alias("_rows"))
    repeated = stored_copy(counts.where("_rows > 1").select("_digest"), "repeated-keys")
    if repeated.count() > MOST_SENT:
        return None, df
    rows, repeated = df.withColumn("_digest", digest), F.broadcast(repeated)
    return (rows.join(repeated, "_digest", "left_anti").select(*df.columns),
            rows.join(repeated, "_digest", "left_semi").select(*df.columns))


def keep_first_stored(df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`keep_first` for a stored table in which few keys repeat: only rows that share keys are shuffled."""
    single, several = split_repeated(df, keys)
    firsts = keep_first(several, keys)
    return firsts if single is None else single.unionByName(firsts)


def data_columns(df: DataFrame) -> list[str]:
    """The data columns compared for exact duplicates, as present."""
    return [c for c in DATA_COLUMNS if c in df.columns]


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop rows whose data columns equal an earlier row's (nulls equal).

    The landing columns are not compared; the kept row is the earliest
    arrival of its group. A digest of each row tells which may have an equal;
    only these, normally few, are grouped by all their columns. The others
    pass without being sorted or compared.
    """
    cols = data_columns(df)
    order = [c for c in ARRIVAL_ORDER if c in df.columns]
    extra = [c for c in df.columns if c not in cols and c not in order]
    if not order:
        return df.dropDuplicates(cols)
    # a hash passes over nulls, so their places are hashed too
    digest = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    rows = df.withColumn("_digest", digest)
    repeated = rows.groupBy("_digest").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_digest")
    repeated = stored_copy(repeated, "repeated-digests")
    packed = F.struct(*[F.col(c) for c in order + extra])
    kept = rows.join(repeated, "_digest", "left_semi").groupBy(*cols).agg(F.min(packed).alias("_first"))
    firsts = kept.select(*cols, *[F.col(f"_first.{c}").alias(c) for c in order + extra]).select(*df.columns)
    return rows.join(repeated, "_digest", "left_anti").select(*df.columns).unionByName(firsts)


def drop_duplicate_ids(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keep the earliest arrival for each id; later rows with it are dropped."""
    return keep_first(df, [key])


def bulk_keys(df: DataFrame) -> list[str]:
    return [c for c in BULK_KEYS if c in df.columns]


def repeated_bulk_keys(df: DataFrame) -> DataFrame:
    """Key combinations held by more than one row (pre-aggregated map-side)."""
    keys = bulk_keys(df)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bulk_rows"))
            .where(F.col("_bulk_rows") > 1).select(*keys, F.lit(True).alias("_bulk")))


def flag_bulk_orders(df: DataFrame) -> DataFrame:
    """Add ``is_bulk_order``: the row's bulk key occurs in more than one row.

    Counting happens in an aggregate (hot keys collapse map-side), and only
    rows that may share their key are joined to the repeated ones.
    """
    keys = bulk_keys(df)
    if not keys:
        return df.withColumn("is_bulk_order", F.lit(False))
    single, several = split_repeated(df, keys)
    flagged = join_stats(several, repeated_bulk_keys(several), keys, "left")
    flagged = flagged.withColumn("is_bulk_order", F.coalesce(F.col("_bulk"), F.lit(False))).drop("_bulk")
    return flagged if single is None else single.withColumn("is_bulk_order", F.lit(False)).unionByName(flagged)
