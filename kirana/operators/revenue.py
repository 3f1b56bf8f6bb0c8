"""Revenue and seasonality analyses over clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.bands import DISCOUNT_BAND_BOUNDS, DISCOUNT_BAND_LABELS
from kirana.functions.numeric import round_half_up
from kirana.operators.measures import (AMOUNT, aov, customers, mean, orders,
                                       revenue)


def _pct_of_rows(cond) -> F.Column:
    return F.try_divide(F.count_if(cond).cast("double") * 100.0, F.count(F.lit(1)).cast("double"))


def kpis(clean: DataFrame) -> DataFrame:
    """Headline figures in one row (also on empty input)."""
    return clean.agg(
        orders().cast("long").alias("orders"),
        revenue(),
        aov(),
        F.countDistinct("customer_id").cast("long").alias("customers"),
        F.countDistinct("product_id").cast("long").alias("products"),
        round_half_up(_pct_of_rows(F.col("is_prime_member")), 1).alias("member_pct"),
        round_half_up(_pct_of_rows(F.col("is_festival_sale")), 1).alias("festival_pct"))


def health_gauges(clean: DataFrame) -> DataFrame:
    """Return rate, mean delivery days and mean customer rating (1 place)."""
    return clean.agg(
        round_half_up(_pct_of_rows(F.col("return_status") == "Returned"), 1).alias("return_rate"),
        round_half_up(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
        round_half_up(F.avg("customer_rating"), 1).alias("avg_customer_rating"))


def yearly_revenue(clean: DataFrame) -> DataFrame:
    """Per order year: revenue, orders, customers, aov and mean discount."""
    return (clean.groupBy("order_year")
            .agg(revenue(), orders(), customers(), aov(), mean("discount_percent", "avg_discount"))
            .orderBy("order_year"))


def revenue_growth(clean: DataFrame) -> DataFrame:
    """Yearly revenue, in crore, and percent change from the previous year present."""
    yearly = clean.groupBy("order_year").agg(revenue())
    # The yearly table has one row per year: a whole-table window is small.
    prev = F.lag("revenue").over(Window.orderBy("order_year"))
    return (yearly.select("order_year", "revenue",
                          (F.col("revenue") / 1e7).alias("revenue_crore"),
                          F.try_divide((F.col("revenue") - prev) * 100.0, F.nullif(prev, F.lit(0.0)))
                          .alias("growth_pct"))
            .orderBy("order_year"))


def yearly_scorecard(clean: DataFrame) -> DataFrame:
    """Per year: revenue, orders, customers, aov, product rating, delivery days."""
    return (clean.groupBy("order_year")
            .agg(revenue(), orders(), customers(), aov(),
                 mean("product_rating", "avg_product_rating"),
                 mean("delivery_days", "avg_delivery_days"))
            .orderBy("order_year"))


def quarterly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per year and quarter labelled like '2020 Q1'."""
    return (clean.groupBy("order_year", "order_quarter").agg(revenue())
            .select("order_year", "order_quarter",
                    F.concat(F.col("order_year").cast("string"), F.lit(" Q"),
                             F.col("order_quarter").cast("string")).alias("label"),
                    "revenue")
            .orderBy("order_year", "order_quarter"))


def month_abbrev(month_col) -> F.Column:
    """Three-letter English month name of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month_col, F.lit(1)), "MMM")


def monthly_revenue(clean: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue and orders per year and month, optionally for one year."""
    rows = clean if year is None else clean.where(F.col("order_year") == year)
    return (rows.groupBy("order_year", "order_month").agg(revenue(), orders())
            .select("order_year", "order_month",
                    F.when(F.col("order_month").between(1, 12), month_abbrev(F.col("order_month")))
                    .alias("month_name"),
                    "revenue", "orders")
            .orderBy("order_year", "order_month"))


def seasonal_matrix(clean: DataFrame) -> DataFrame:
    """Year x month revenue in lakh, zero-filled, always twelve month columns."""
    wide = clean.groupBy("order_year").pivot("order_month", list(range(1, 13))).agg(
        F.sum(AMOUNT).cast("double"))
    return wide.select("order_year", *[
        (F.coalesce(F.col(str(m)), F.lit(0.0)) / 1e5).alias(f"m{m:02d}") for m in range(1, 13)
    ]).orderBy("order_year")


def month_profile(clean: DataFrame, festival_months: list[int]) -> DataFrame:
    """Per calendar month (all years): aov, orders, festival-month flag."""
    return (clean.groupBy("order_month").agg(aov(), orders())
            .select("order_month", "aov", "orders",
                    F.coalesce(F.col("order_month").isin(*festival_months), F.lit(False))
                    .alias("is_festival_month"))
            .orderBy("order_month"))


# Festival names that mean "no festival", after trimming.
NO_FESTIVAL_NAMES = ["", "None"]


def festival_label(col: str = "festival_name", blanks=NO_FESTIVAL_NAMES) -> F.Column:
    """Trimmed festival name; null, blank and 'None' become 'Regular'."""
    from kirana.functions.text import strip_ws
    t = strip_ws(F.col(col))
    return F.when(t.isNull() | t.isin(*blanks), F.lit("Regular")).otherwise(t)


def festival_impact(clean: DataFrame) -> DataFrame:
    """Orders, revenue, aov and mean discount per festival name."""
    return (clean.groupBy(festival_label().alias("festival"))
            .agg(orders(), revenue(), aov(), mean("discount_percent", "avg_discount"))
            .orderBy(F.desc_nulls_last("revenue"), "festival"))


def festival_vs_regular(clean: DataFrame) -> DataFrame:
    """Revenue, aov and orders for festival-sale against regular orders."""
    period = F.when(F.col("is_festival_sale"), F.lit("Festival")).otherwise(F.lit("Regular"))
    return clean.groupBy(period.alias("period")).agg(revenue(), aov(), orders()).orderBy("period")


def discount_band(col: str = "discount_percent"):
    """Discount band label and order; values below 0 or above 100 get none."""
    d = F.col(col)
    label = F.when(d == 0, F.lit(DISCOUNT_BAND_LABELS[0]))
    order = F.when(d == 0, F.lit(1))
    lo = 0
    for i, hi in enumerate(DISCOUNT_BAND_BOUNDS):
        cond = (d > lo) & (d <= hi)
        label = label.when(cond, F.lit(DISCOUNT_BAND_LABELS[i + 1]))
        order = order.when(cond, F.lit(i + 2))
        lo = hi
    return label, order


def discount_effectiveness(clean: DataFrame) -> DataFrame:
    """Orders, revenue and aov per discount band, in band order."""
    label, order = discount_band()
    return (clean.select(label.alias("band"), order.alias("band_order"), AMOUNT)
            .where(F.col("band").isNotNull())
            .groupBy("band", "band_order").agg(orders(), revenue(), aov())
            .select("band", F.col("band_order").cast("int"), "orders", "revenue", "aov")
            .orderBy("band_order"))


def revenue_forecast(clean: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares line through yearly revenue, fitted and projected ahead.

    The fit runs as one aggregate over the yearly table; forecast years are
    the ``horizon`` years after the last year present.
    """
    spark = clean.sparkSession
    yearly = clean.where(F.col("order_year").isNotNull()).groupBy("order_year").agg(revenue())
    fit = yearly.agg(F.regr_slope("revenue", "order_year").alias("b"),
                     F.regr_intercept("revenue", "order_year").alias("a"),
                     F.max("order_year").alias("last"),
                     F.count(F.lit(1)).alias("years")).first()
    a, b = fit["a"], fit["b"]
    usable = fit["years"] >= 2 and a is not None and b is not None
    value = (F.lit(a) + F.lit(b) * F.col("order_year")) if usable else F.lit(None).cast("double")
    fitted = yearly.select(F.col("order_year").cast("int"), F.lit("fitted").alias("kind"),
                           F.col("revenue").alias("actual"))
    if fit["last"] is not None:
        future = spark.createDataFrame(
            [(fit["last"] + i, "forecast", None) for i in range(1, horizon + 1)],
            "order_year int, kind string, actual double")
        fitted = fitted.unionByName(future)
    return fitted.select("order_year", "kind", "actual", value.cast("double").alias("value")).orderBy("order_year")


# ---------------------------------------------------------------------------
# DuckDB SQL over the clean table (a relation named ``clean``), one per
# analysis above, used to check the Spark results.

KPIS_SQL = """
SELECT count(*) AS orders, sum(final_amount_inr) AS revenue,
  sum(final_amount_inr) / nullif(count(final_amount_inr), 0) AS aov,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
  floor(100.0 * count(*) FILTER (WHERE is_prime_member) / nullif(count(*), 0) * 10 + 0.5) / 10 AS member_pct,
  floor(100.0 * count(*) FILTER (WHERE is_festival_sale) / nullif(count(*), 0) * 10 + 0.5) / 10 AS festival_pct
FROM clean
"""

HEALTH_GAUGES_SQL = """
SELECT floor(100.0 * count(*) FILTER (WHERE return_status = 'Returned') / count(*) * 10 + 0.5) / 10 AS return_rate,
  floor(avg(delivery_days) * 10 + 0.5) / 10 AS avg_delivery_days,
  floor(avg(customer_rating) * 10 + 0.5) / 10 AS avg_customer_rating
FROM clean
"""

YEARLY_REVENUE_SQL = """
SELECT order_year, sum(final_amount_inr) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, avg(discount_percent) AS avg_discount
FROM clean GROUP BY order_year
"""

REVENUE_GROWTH_SQL = """
WITH y AS (SELECT order_year, sum(final_amount_inr) AS revenue FROM clean GROUP BY order_year),
g AS (SELECT *, lag(revenue) OVER (ORDER BY order_year) AS prev FROM y)
SELECT order_year, revenue, revenue / 1e7 AS revenue_crore,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE 100.0 * (revenue - prev) / prev END AS growth_pct
FROM g
"""

YEARLY_SCORECARD_SQL = """
SELECT order_year, sum(final_amount_inr) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, avg(product_rating) AS avg_product_rating,
  avg(delivery_days) AS avg_delivery_days
FROM clean GROUP BY order_year
"""

QUARTERLY_REVENUE_SQL = """
SELECT order_year, order_quarter, CAST(order_year AS VARCHAR) || ' Q' || CAST(order_quarter AS VARCHAR) AS label,
  sum(final_amount_inr) AS revenue
FROM clean GROUP BY order_year, order_quarter
"""

MONTHLY_REVENUE_SQL = """
SELECT order_year, order_month, strftime(make_date(2000, order_month, 1), '%b') AS month_name,
  sum(final_amount_inr) AS revenue, count(*) AS orders
FROM clean GROUP BY order_year, order_month
"""

SEASONAL_MATRIX_SQL = "SELECT order_year, " + ", ".join(
    f"coalesce(sum(final_amount_inr) FILTER (WHERE order_month = {m}), 0) / 1e5 AS m{m:02d}" for m in range(1, 13)
) + " FROM clean GROUP BY order_year"

MONTH_PROFILE_SQL = """
SELECT order_month, sum(final_amount_inr) / count(final_amount_inr) AS aov, count(*) AS orders,
  order_month IN (SELECT month FROM festival_calendar) AS is_festival_month
FROM clean GROUP BY order_month
"""

FESTIVAL_IMPACT_SQL = r"""
WITH f AS (
  SELECT *, regexp_replace(festival_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS t FROM clean)
SELECT CASE WHEN t IS NULL OR t = '' OR t = 'None' THEN 'Regular' ELSE t END AS festival,
  count(*) AS orders, sum(final_amount_inr) AS revenue, sum(final_amount_inr) / count(final_amount_inr) AS aov,
  avg(discount_percent) AS avg_discount
FROM f GROUP BY 1
"""

FESTIVAL_VS_REGULAR_SQL = """
SELECT CASE WHEN is_festival_sale THEN 'Festival' ELSE 'Regular' END AS period, sum(final_amount_inr) AS revenue,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, count(*) AS orders
FROM clean GROUP BY 1
"""

DISCOUNT_EFFECTIVENESS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN discount_percent = 0 THEN 1 WHEN discount_percent > 0 AND discount_percent <= 10 THEN 2
    WHEN discount_percent > 10 AND discount_percent <= 20 THEN 3 WHEN discount_percent > 20 AND discount_percent <= 30 THEN 4
    WHEN discount_percent > 30 AND discount_percent <= 50 THEN 5 WHEN discount_percent > 50 AND discount_percent <= 100 THEN 6
    END AS band_order FROM clean)
SELECT ['0%', '1-10%', '11-20%', '21-30%', '31-50%', '51%+'][band_order] AS band, band_order, count(*) AS orders,
  sum(final_amount_inr) AS revenue, sum(final_amount_inr) / count(final_amount_inr) AS aov
FROM b WHERE band_order IS NOT NULL GROUP BY band_order
"""

REVENUE_FORECAST_SQL = """
WITH y AS (SELECT order_year, sum(final_amount_inr) AS revenue FROM clean WHERE order_year IS NOT NULL GROUP BY 1),
fit AS (SELECT regr_slope(revenue, order_year) AS b, regr_intercept(revenue, order_year) AS a,
               max(order_year) AS last, count(*) AS n FROM y),
yrs AS (SELECT order_year, 'fitted' AS kind, revenue AS actual FROM y
        UNION ALL SELECT last + i, 'forecast', NULL FROM fit, range(1, 4) t(i))
SELECT yrs.order_year, kind, actual, CASE WHEN fit.n >= 2 THEN fit.a + fit.b * yrs.order_year END AS value
FROM yrs, fit
"""

SQL_MONTHLY_REVENUE_SQL = """
SELECT order_year, order_month, sum(final_amount_inr) AS revenue, count(*) AS orders
FROM clean WHERE order_year = 2023 GROUP BY order_year, order_month
"""
