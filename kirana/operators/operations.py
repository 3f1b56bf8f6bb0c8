"""Geography, delivery, returns and payment analyses over clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.bands import (PRICE_SEGMENT_EDGES, PRICE_SEGMENT_LABELS,
                                    right_closed_band)
from kirana.functions.numeric import round_half_up
from kirana.operators.measures import (aov, mean, orders, revenue,
                                       zero_filled_grid)
from kirana.operators.stats import capped_histogram

# Payment methods counted as digital in the adoption view.
DIGITAL_METHODS = ["UPI", "Credit Card", "Wallet"]

RETURNED = "Returned"


def top_cities(clean: DataFrame, n: int = 15) -> DataFrame:
    """Top cities by revenue with state, tier, orders, delivery days and aov."""
    return (clean.groupBy("customer_city")
            .agg(F.min("customer_state").alias("state"), F.min("city_tier").alias("tier"),
                 revenue(), orders(), mean("delivery_days", "avg_delivery_days"), aov())
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_city")).limit(n))


def top_states(clean: DataFrame, n: int = 12) -> DataFrame:
    """Top stored states by revenue (null is a group, sorted last on ties)."""
    return (clean.groupBy("customer_state").agg(revenue())
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_state")).limit(n))


def delivery_performance(clean: DataFrame, min_orders: int = 30) -> DataFrame:
    """Per city with more than ``min_orders`` deliveries: tier, days, share within 3 days."""
    rows = clean.where(F.col("delivery_days").isNotNull())
    per = rows.groupBy("customer_city").agg(
        F.min("city_tier").alias("tier"), orders(),
        F.avg("delivery_days").alias("_avg"),
        F.count_if(F.col("delivery_days") <= 3).alias("_fast"))
    return (per.where(F.col("orders") > min_orders)
            .select("customer_city", "tier", "orders",
                    round_half_up(F.col("_avg"), 1).alias("avg_days"),
                    round_half_up(F.col("_fast") * 100.0 / F.col("orders"), 1).alias("fast_pct"))
            .orderBy("avg_days", "customer_city"))


def fastest_cities(clean: DataFrame, n: int = 10, min_orders: int = 30) -> DataFrame:
    """Cities with the lowest unrounded mean delivery days (more than 30 orders)."""
    per = clean.groupBy("customer_city").agg(orders(), F.avg("delivery_days").alias("avg_days"))
    return (per.where(F.col("orders") > min_orders)
            .orderBy(F.asc_nulls_last("avg_days"), F.asc_nulls_last("customer_city")).limit(n)
            .select("customer_city", "avg_days"))


def delivery_distribution(clean: DataFrame, bins: int = 35, cap_p: float = 0.97) -> DataFrame:
    """Histogram of delivery days capped at the 97th percentile."""
    return capped_histogram(clean, "delivery_days", bins, cap_p, "orders", mean=True, median=True)


def returns_by_category(clean: DataFrame) -> DataFrame:
    """Per category: orders, exact 'Returned' count and return rate (2 places)."""
    per = _returns(clean, F.col("return_status") == RETURNED)
    return per.withColumn("rate", round_half_up(F.col("rate"), 2)).orderBy(F.desc("rate"), "category")


def returns_by_category_contains(clean: DataFrame) -> DataFrame:
    """The return rate of older charts: every status that contains 'return' counts, 'Not Returned' too."""
    return _returns(clean, F.lower("return_status").contains("return")).orderBy(F.desc("rate"), "category")


def _returns(clean: DataFrame, returned) -> DataFrame:
    per = clean.groupBy("category").agg(F.count(F.lit(1)).alias("total"), F.count_if(returned).alias("returned"))
    return per.withColumn("rate", F.col("returned") * 100.0 / F.col("total"))


def returns_by_price_segment(clean: DataFrame) -> DataFrame:
    """Return rate per list-price segment (right-closed bands)."""
    label, order = right_closed_band(F.col("original_price_inr"), PRICE_SEGMENT_EDGES, PRICE_SEGMENT_LABELS)
    per = (clean.select(label.alias("segment"), order.alias("_o"), "return_status")
           .where(F.col("segment").isNotNull())
           .groupBy("segment", "_o").agg(F.count(F.lit(1)).alias("total"),
                                        F.count_if(F.col("return_status") == RETURNED).alias("returned")))
    return per.select("segment", "total", "returned",
                      (F.col("returned") * 100.0 / F.col("total")).alias("rate")).orderBy("_o")


def _yearly_method_orders(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("order_year", "payment_method").agg(orders())
    year_total = F.sum("orders").over(Window.partitionBy("order_year"))
    return per.withColumn("_year_orders", year_total)


def payment_trend(clean: DataFrame) -> DataFrame:
    """Orders per year and method with the method's share of the year (2 places)."""
    per = _yearly_method_orders(clean)
    return (per.select("order_year", "payment_method", "orders",
                       round_half_up(F.col("orders") * 100.0 / F.col("_year_orders"), 2).alias("share_pct"))
            .orderBy("order_year", F.desc("orders"), "payment_method"))


def top_payment_shares(clean: DataFrame, n: int = 6) -> DataFrame:
    """Yearly order shares of the leading methods, zero-filled, not rescaled.

    Leading methods have the largest sum of yearly shares (ties by name).
    """
    per = _yearly_method_orders(clean).withColumn(
        "share", F.col("orders") * 100.0 / F.col("_year_orders"))
    leaders = [r["payment_method"] for r in
               per.groupBy("payment_method").agg(F.sum("share").alias("_s"))
               .orderBy(F.desc("_s"), F.asc_nulls_last("payment_method")).limit(n).collect()]
    grid = zero_filled_grid(per.select("order_year", "payment_method", "share"),
                            "order_year", "payment_method", "share", leaders)
    return grid.orderBy("order_year", "payment_method")


def payment_leaders_by_orders(clean: DataFrame, n: int = 5) -> DataFrame:
    """Yearly share of all orders for the methods with most orders over all years (ties by name)."""
    per = _yearly_method_orders(clean)
    leaders = (per.groupBy("payment_method").agg(F.sum("orders").alias("_n"))
               .orderBy(F.desc("_n"), F.asc_nulls_last("payment_method")).limit(n).collect())
    return digital_payment_adoption(clean, [r["payment_method"] for r in leaders]).withColumnRenamed("pct", "share")


def digital_payment_adoption(clean: DataFrame, methods=DIGITAL_METHODS) -> DataFrame:
    """Yearly share of all orders for each listed method that has orders."""
    per = _yearly_method_orders(clean)
    return (per.where(F.col("payment_method").isin(*methods))
            .select("order_year", "payment_method",
                    (F.col("orders") * 100.0 / F.col("_year_orders")).alias("pct"))
            .orderBy("order_year", "payment_method"))


def payment_revenue(clean: DataFrame, n: int = 6) -> DataFrame:
    """Top payment methods by revenue."""
    return (clean.groupBy("payment_method").agg(revenue())
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("payment_method")).limit(n))


def rating_by_delivery(clean: DataFrame) -> DataFrame:
    """Rated orders and their mean customer rating per category and delivery time."""
    return clean.where(F.col("customer_rating").isNotNull()).groupBy("category", "delivery_days").agg(
        orders(), mean("customer_rating", "customer_rating"))


def free_vs_paid_delivery(clean: DataFrame) -> DataFrame:
    """Orders, aov and revenue for free against paid delivery."""
    kind = F.when(F.col("delivery_charges") > 0, F.lit("Paid")).otherwise(F.lit("Free"))
    return clean.groupBy(kind.alias("delivery")).agg(orders(), aov(), revenue()).orderBy("delivery")


# ---------------------------------------------------------------------------
# DuckDB SQL over the clean table ``clean``, used to check the Spark results.

TOP_CITIES_SQL = """
SELECT customer_city, min(customer_state) AS state, min(city_tier) AS tier, sum(final_amount_inr) AS revenue,
  count(*) AS orders, avg(delivery_days) AS avg_delivery_days, sum(final_amount_inr) / count(final_amount_inr) AS aov
FROM clean GROUP BY customer_city ORDER BY revenue DESC NULLS LAST, customer_city LIMIT 15
"""

TOP_STATES_SQL = """
SELECT customer_state, sum(final_amount_inr) AS revenue FROM clean GROUP BY customer_state
ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST LIMIT 12
"""

DELIVERY_PERFORMANCE_SQL = """
SELECT customer_city, min(city_tier) AS tier, count(*) AS orders, floor(avg(delivery_days) * 10 + 0.5) / 10 AS avg_days,
  floor(100.0 * count(*) FILTER (WHERE delivery_days <= 3) / count(*) * 10 + 0.5) / 10 AS fast_pct
FROM clean WHERE delivery_days IS NOT NULL GROUP BY customer_city HAVING count(*) > 30
"""

FASTEST_CITIES_SQL = """
SELECT customer_city, avg(delivery_days) AS avg_days FROM clean GROUP BY customer_city HAVING count(*) > 30
ORDER BY avg_days, customer_city LIMIT 10
"""

DELIVERY_DISTRIBUTION_SQL = """
WITH v AS (SELECT CAST(delivery_days AS DOUBLE) AS x FROM clean WHERE delivery_days IS NOT NULL),
s AS (SELECT min(x) AS lo, quantile_cont(x, 0.97) AS cap, avg(x) AS mean, quantile_cont(x, 0.5) AS med FROM v),
g AS (SELECT CASE WHEN cap > lo THEN 35 ELSE 1 END AS nb, lo, cap FROM s),
b AS (SELECT CASE WHEN g.cap > g.lo THEN least(CAST(floor((least(v.x, g.cap) - g.lo) / ((g.cap - g.lo) / g.nb)) AS INT) + 1, g.nb)
                  ELSE 1 END AS bin FROM v, g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT r.i AS bin, g.lo + (r.i - 1) * (g.cap - g.lo) / g.nb AS lower,
  CASE WHEN r.i = g.nb THEN g.cap ELSE g.lo + r.i * (g.cap - g.lo) / g.nb END AS upper,
  coalesce(c.n, 0) AS orders, s.mean AS mean_uncapped, s.med AS median_uncapped
FROM g, s, range(1, g.nb + 1) r(i) LEFT JOIN c ON c.bin = r.i
"""

DELIVERY_DISTRIBUTION_30_SQL = DELIVERY_DISTRIBUTION_SQL.replace("35", "30")

RETURNS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS total, count(*) FILTER (WHERE return_status = 'Returned') AS returned,
  floor(100.0 * count(*) FILTER (WHERE return_status = 'Returned') / count(*) * 100 + 0.5) / 100 AS rate
FROM clean GROUP BY category
"""

RETURNS_BY_CATEGORY_CONTAINS_SQL = """
SELECT category, count(*) AS total, count(*) FILTER (WHERE return_status ILIKE '%return%') AS returned,
  100.0 * count(*) FILTER (WHERE return_status ILIKE '%return%') / count(*) AS rate
FROM clean GROUP BY category
"""

RETURNS_BY_PRICE_SEGMENT_SQL = """
WITH s AS (SELECT *, CASE WHEN original_price_inr > 0 AND original_price_inr <= 500 THEN 'Budget'
    WHEN original_price_inr > 500 AND original_price_inr <= 2000 THEN 'Mid'
    WHEN original_price_inr > 2000 AND original_price_inr <= 8000 THEN 'Premium'
    WHEN original_price_inr > 8000 AND original_price_inr <= 1e9 THEN 'Luxury' END AS segment FROM clean)
SELECT segment, count(*) AS total, count(*) FILTER (WHERE return_status = 'Returned') AS returned,
  100.0 * count(*) FILTER (WHERE return_status = 'Returned') / count(*) AS rate
FROM s WHERE segment IS NOT NULL GROUP BY segment
"""

PAYMENT_TREND_SQL = """
SELECT order_year, payment_method, count(*) AS orders,
  floor(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY order_year) * 100 + 0.5) / 100 AS share_pct
FROM clean GROUP BY order_year, payment_method
"""

TOP_PAYMENT_SHARES_SQL = """
WITH s AS (SELECT order_year, payment_method, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY order_year) AS share
           FROM clean GROUP BY order_year, payment_method),
top AS (SELECT payment_method FROM s GROUP BY payment_method ORDER BY sum(share) DESC, payment_method LIMIT 6),
yrs AS (SELECT DISTINCT order_year FROM clean)
SELECT y.order_year, t.payment_method, coalesce(s.share, 0) AS share
FROM yrs y CROSS JOIN top t
LEFT JOIN s ON s.order_year IS NOT DISTINCT FROM y.order_year AND s.payment_method = t.payment_method
"""

PAYMENT_LEADERS_BY_ORDERS_SQL = """
WITH s AS (SELECT order_year, payment_method, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY order_year) AS share
           FROM clean GROUP BY order_year, payment_method)
SELECT * FROM s WHERE payment_method IN
  (SELECT payment_method FROM clean GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 5)
"""

DIGITAL_PAYMENT_ADOPTION_SQL = """
WITH s AS (SELECT order_year, payment_method, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY order_year) AS pct
           FROM clean GROUP BY order_year, payment_method)
SELECT * FROM s WHERE payment_method IN ('UPI', 'Credit Card', 'Wallet')
"""

PAYMENT_REVENUE_SQL = """
SELECT payment_method, sum(final_amount_inr) AS revenue FROM clean GROUP BY payment_method
ORDER BY revenue DESC NULLS LAST, payment_method LIMIT 6
"""

FREE_VS_PAID_DELIVERY_SQL = """
SELECT CASE WHEN delivery_charges > 0 THEN 'Paid' ELSE 'Free' END AS delivery, count(*) AS orders,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, sum(final_amount_inr) AS revenue
FROM clean GROUP BY 1
"""
