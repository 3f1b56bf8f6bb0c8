"""Row-level selection, labelling, enrichment and sampling of clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.bands import (SPENDING_TIER_BOUNDS, SPENDING_TIER_LABELS,
                                    left_closed_tier)
from kirana.operators.stats import join_stats

MEMBERSHIP = ("all", "members", "non-members")



def filter_transactions(clean: DataFrame, year_from: int | None = None, year_to: int | None = None,
                        category: str | None = None, membership: str = "all") -> DataFrame:
    """Rows in an inclusive year range, optional category and membership.

    The filter is a plain predicate, so on a stored table partitioned by
    year it prunes partitions and reaches the Parquet scan.
    """
    if membership not in MEMBERSHIP:
        raise ValueError(f"membership must be one of {MEMBERSHIP}")
    cond = F.lit(True)
    if year_from is not None:
        cond = cond & (F.col("order_year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("order_year") <= year_to)
    if category is not None:
        cond = cond & (F.col("category") == category)
    if membership == "members":
        cond = cond & F.col("is_prime_member")
    elif membership == "non-members":
        cond = cond & ~F.coalesce(F.col("is_prime_member"), F.lit(False))
    return clean.where(cond)


def filter_domains(clean: DataFrame) -> DataFrame:
    """Values a user can filter on: years, categories, bounds and the row count."""
    years = (clean.where(F.col("order_year").isNotNull()).groupBy("order_year").count()
             .select(F.lit("year").alias("dimension"), F.col("order_year").cast("string").alias("value"),
                     F.col("count").alias("rows")))
    cats = (clean.where(F.col("category").isNotNull()).groupBy("category").count()
            .select(F.lit("category").alias("dimension"), F.col("category").alias("value"),
                    F.col("count").alias("rows")))
    agg = clean.agg(F.min("order_year").alias("lo"), F.max("order_year").alias("hi"),
                    F.count(F.lit(1)).alias("n"))
    bounds = agg.select(F.explode(F.array(
        F.struct(F.lit("year_min").alias("dimension"), F.col("lo").cast("string").alias("value"),
                 F.lit(None).cast("long").alias("rows")),
        F.struct(F.lit("year_max").alias("dimension"), F.col("hi").cast("string").alias("value"),
                 F.lit(None).cast("long").alias("rows")),
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"),
                 F.col("n").cast("long").alias("rows")))).alias("r")).select("r.*")
    return years.unionByName(cats).unionByName(bounds)


def assign_spending_tier(clean: DataFrame) -> DataFrame:
    """Spending tier of each order from its amount (below 500 Budget, ...)."""
    label, order = left_closed_tier(F.col("final_amount_inr"), SPENDING_TIER_BOUNDS, SPENDING_TIER_LABELS)
    return clean.select("transaction_id", "final_amount_inr", label.alias("spending_tier"),
                        order.alias("tier_order"))


def enrich_geography(clean: DataFrame, city_geo: DataFrame) -> DataFrame:
    """State and tier from the city dimension; unknown cities get nulls."""
    dim = city_geo.select(F.col("city").alias("customer_city"), "state", "tier").dropDuplicates(["customer_city"])
    dim = dim.where(F.col("customer_city").isNotNull())
    joined = join_stats(clean.select("transaction_id", "customer_city"), dim, "customer_city", "left")
    return joined.select("transaction_id", "customer_city", "state", "tier")


def festival_months(calendar: DataFrame) -> dict:
    """Month number -> festival name from the sale calendar, the first name of each month."""
    rows = (calendar.where(F.col("month").between(1, 12)).groupBy("month")
            .agg(F.min_by("festival_name", F.coalesce("festival_name", F.lit(""))).alias("name")).collect())
    return {int(r["month"]): r["name"] for r in sorted(rows, key=lambda r: r["month"])}


def tag_festivals(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Festival flag and name from the order month and the sale calendar."""
    months = festival_months(calendar)
    if months:
        m = F.create_map(*[x for k, v in months.items() for x in (F.lit(k), F.lit(v))])
        label = F.try_element_at(m, F.col("order_month"))
        flag = F.coalesce(F.col("order_month").isin(*months.keys()), F.lit(False))
    else:
        label, flag = F.lit(None).cast("string"), F.lit(False)
    return clean.select("transaction_id", "order_month", flag.alias("festival"), label.alias("festival_label"))


def sample_rows(clean: DataFrame, n: int = 2500, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows without replacement.

    Each row's chance depends only on a hash of the seed and its id, not on
    its position or partition; the smallest ``n`` hashes are taken with a
    distributed top-n (each task keeps at most ``n`` rows).
    """
    key = F.xxhash64(F.lit(seed), F.col("transaction_id"))
    return clean.orderBy(key, F.col("transaction_id")).limit(n)


# ---------------------------------------------------------------------------
# DuckDB SQL over the clean table ``clean``, used to check the Spark results.

FILTER_TRANSACTIONS_SQL = """
SELECT transaction_id, order_year, category, is_prime_member, final_amount_inr FROM clean
WHERE order_year BETWEEN 2019 AND 2023 AND category = 'Electronics' AND is_prime_member
"""

FILTER_DOMAINS_SQL = """
SELECT 'year' AS dimension, CAST(order_year AS VARCHAR) AS value, count(*) AS rows
FROM clean WHERE order_year IS NOT NULL GROUP BY order_year
UNION ALL SELECT 'category', category, count(*) FROM clean WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'year_min', CAST(min(order_year) AS VARCHAR), NULL FROM clean
UNION ALL SELECT 'year_max', CAST(max(order_year) AS VARCHAR), NULL FROM clean
UNION ALL SELECT 'total', NULL, count(*) FROM clean
"""

ASSIGN_SPENDING_TIER_SQL = """
SELECT transaction_id, final_amount_inr,
  CASE WHEN final_amount_inr IS NULL THEN NULL WHEN final_amount_inr < 500 THEN 'Budget'
       WHEN final_amount_inr < 2000 THEN 'Mid-range' WHEN final_amount_inr < 8000 THEN 'Premium' ELSE 'Luxury' END AS spending_tier,
  CASE WHEN final_amount_inr IS NULL THEN NULL WHEN final_amount_inr < 500 THEN 1
       WHEN final_amount_inr < 2000 THEN 2 WHEN final_amount_inr < 8000 THEN 3 ELSE 4 END AS tier_order
FROM clean
"""

ENRICH_GEOGRAPHY_SQL = """
SELECT c.transaction_id, c.customer_city, g.state, g.tier FROM clean c LEFT JOIN city_geo g ON g.city = c.customer_city
"""

TAG_FESTIVALS_SQL = """
SELECT c.transaction_id, c.order_month, f.month IS NOT NULL AS festival, f.festival_name AS festival_label
FROM clean c LEFT JOIN festival_calendar f ON f.month = c.order_month
"""

FILTERED_KPIS_SQL = """
SELECT count(*) AS orders, sum(final_amount_inr) AS revenue,
  sum(final_amount_inr) / nullif(count(final_amount_inr), 0) AS aov,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
  floor(100.0 * count(*) FILTER (WHERE is_prime_member) / nullif(count(*), 0) * 10 + 0.5) / 10 AS member_pct,
  floor(100.0 * count(*) FILTER (WHERE is_festival_sale) / nullif(count(*), 0) * 10 + 0.5) / 10 AS festival_pct
FROM clean WHERE order_year BETWEEN 2019 AND 2023 AND category = 'Electronics' AND is_prime_member
"""
