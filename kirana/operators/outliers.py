"""Price outlier repair per category: lost decimal points, then extreme values.

Category statistics come from :func:`exact_quantiles`, which ranks prices
across many tasks, so a category holding a third of the table does not land
in one task. The per-category results are small and are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.stats import exact_quantiles, join_stats

# A price above this multiple of its category median lost its decimal point.
DECIMAL_SHIFT_FACTOR = 80.0
# Upper fence: Q3 plus this multiple of the interquartile range.
FENCE_IQR = 3.0


def _group(df: DataFrame, category: str) -> list[str]:
    return [category] if category in df.columns else []


def fix_decimal_shift(df: DataFrame, price: str = "original_price_inr",
                      category: str = "category") -> DataFrame:
    """Divide by 100 every price above 80 times its category median.

    Adds ``shifted``. Categories whose median is not positive are left alone;
    without a category column the table is one group.
    """
    keys = _group(df, category)
    med = exact_quantiles(df, price, [0.5], keys).select(*keys, F.col("q0").alias("_m"))
    joined = join_stats(df, med, keys, "left")
    hit = (F.col("_m") > 0) & (F.col(price) > F.lit(DECIMAL_SHIFT_FACTOR) * F.col("_m"))
    hit = F.coalesce(hit, F.lit(False))
    # Flag first: the test must see the price before it is divided.
    flagged = joined.withColumn("shifted", hit)
    return (flagged.withColumn(price, F.when(F.col("shifted"), F.col(price) / 100.0).otherwise(F.col(price)))
            .drop("_m"))


def replace_price_outliers(df: DataFrame, price: str = "original_price_inr",
                           category: str = "category") -> DataFrame:
    """Replace prices above Q3 + 3 IQR of their category with the category median.

    Adds ``capped``. Upper side only; categories whose median is not
    positive are skipped.
    """
    keys = _group(df, category)
    q = exact_quantiles(df, price, [0.25, 0.5, 0.75], keys).select(
        *keys, F.col("q0").alias("_q1"), F.col("q1").alias("_med"), F.col("q2").alias("_q3"))
    joined = join_stats(df, q, keys, "left")
    fence = F.col("_q3") + F.lit(FENCE_IQR) * (F.col("_q3") - F.col("_q1"))
    hit = F.coalesce((F.col("_med") > 0) & (F.col(price) > fence), F.lit(False))
    flagged = joined.withColumn("capped", hit)
    return (flagged.withColumn(price, F.when(F.col("capped"), F.col("_med")).otherwise(F.col(price)))
            .drop("_q1", "_med", "_q3"))
