"""Shared business measures and small-table shaping helpers.

revenue = sum of final_amount_inr (nulls ignored); orders = rows;
aov = revenue / non-null amounts; customers = exact distinct customer_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "final_amount_inr"


def revenue(col: str = AMOUNT) -> Column:
    return F.sum(F.col(col)).cast("double").alias("revenue")


def orders() -> Column:
    return F.count(F.lit(1)).alias("orders")


def aov(col: str = AMOUNT) -> Column:
    return F.try_divide(F.sum(F.col(col)).cast("double"), F.count(F.col(col)).cast("double")).alias("aov")


def customers(col: str = "customer_id") -> Column:
    return F.countDistinct(F.col(col)).alias("customers")


def mean(col: str, name: str) -> Column:
    return F.avg(F.col(col).cast("double")).alias(name)


def zero_filled_grid(df: DataFrame, row_key: str, col_key: str, value: str,
                     col_values: Sequence | None = None) -> DataFrame:
    """Long (row_key, col_key, value): the sum for every row_key present and every col_key.

    ``col_values`` lists the column keys, else all that are present. Pairs
    without rows are 0. Rows are summed first, so that only keys are paired,
    which is the size of the result.
    """
    sums = df.groupBy(row_key, col_key).agg(F.sum(value).cast("double").alias("_sum"))
    rows = df.select(row_key).distinct()
    if col_values is None:
        grid = rows.crossJoin(df.select(col_key).distinct())
    else:
        grid = rows.crossJoin(df.sparkSession.createDataFrame([(v,) for v in col_values], df.select(col_key).schema))
    same = F.col(f"g.{row_key}").eqNullSafe(F.col(f"s.{row_key}")) & F.col(f"g.{col_key}").eqNullSafe(F.col(f"s.{col_key}"))
    return grid.alias("g").join(sums.alias("s"), same, "left").select(
        f"g.{row_key}", f"g.{col_key}", F.coalesce("_sum", F.lit(0.0)).alias(value))
