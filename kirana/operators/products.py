"""Category, brand, product and price analyses over clean order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.bands import (PRICE_BAND_EDGES, PRICE_BAND_LABELS,
                                    RATING_BAND_EDGES, RATING_BAND_LABELS,
                                    right_closed_band)
from kirana.functions.numeric import round_half_up
from kirana.operators.measures import (AMOUNT, aov, mean, orders, revenue,
                                       zero_filled_grid)
from kirana.operators.stats import box_stats, exact_quantiles
from kirana.session import stored_copy


def category_performance(clean: DataFrame) -> DataFrame:
    """Per category: revenue, orders, aov, mean rating and share of all orders."""
    per = clean.groupBy("category").agg(revenue(), orders(), aov(), mean("product_rating", "avg_rating"))
    # One row per category: the whole-table window is small.
    total = F.sum("orders").over(Window.partitionBy())
    return (per.withColumn("order_share", round_half_up(F.col("orders") * 100.0 / total, 2))
            .orderBy(F.desc_nulls_last("revenue"), "category"))


def top_categories_by_revenue(clean: DataFrame, top: int) -> DataFrame:
    """The ``top`` categories by revenue (ties by name), with their measures."""
    per = clean.groupBy("category").agg(revenue(), orders(), aov())
    return per.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")).limit(top)


def category_revenue_share(clean: DataFrame, top: int | None = 6) -> DataFrame:
    """Revenue share of each kept category among the kept ones (adds to 100)."""
    per = (top_categories_by_revenue(clean, top) if top
           else clean.groupBy("category").agg(revenue(), orders(), aov()))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per.withColumn("revenue_share", F.try_divide(F.col("revenue") * 100.0, total))
            .select("category", "revenue", "orders", "aov", "revenue_share")
            .orderBy(F.desc_nulls_last("revenue"), "category"))


def category_yearly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per order year and category (no zero rows)."""
    return clean.groupBy("order_year", "category").agg(revenue()).orderBy("order_year", "category")


def category_lifecycle(clean: DataFrame, top: int = 6, zero_rows: bool = True) -> DataFrame:
    """Yearly revenue of the top categories; with ``zero_rows``, for every year present."""
    leaders = [r["category"] for r in top_categories_by_revenue(clean, top).collect()]
    if not zero_rows:
        return category_yearly_revenue(clean.where(F.col("category").isin(leaders)))
    grid = zero_filled_grid(clean.select("order_year", "category", AMOUNT),
                            "order_year", "category", AMOUNT, leaders)
    return (grid.select("order_year", "category", F.col(AMOUNT).alias("revenue"))
            .orderBy("order_year", "category"))


def category_correlation(clean: DataFrame) -> DataFrame:
    """Pearson correlation of zero-filled yearly revenue for every category pair.

    Revenue is summed per year and category first; each category then holds
    its distances from its own mean, one per year, and pairs of categories,
    which are the rows of the result, multiply theirs. A constant series or
    fewer than two years gives null.
    """
    yearly = stored_copy(zero_filled_grid(clean, "order_year", "category", AMOUNT), "category-years")
    series = yearly.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("order_year", F.lit(-1)).alias("y"), F.col(AMOUNT).alias("r")))).alias("_s"),
        F.avg(AMOUNT).alias("_mean"), (F.min(AMOUNT) < F.max(AMOUNT)).alias("_varies"))
    off = F.transform("_s", lambda x: x["r"] - F.col("_mean"))

    def total(products):
        return F.aggregate(products, F.lit(0.0), lambda a, x: a + x)

    series = series.select("category", "_varies", off.alias("_off")).withColumn(
        "_norm", F.sqrt(total(F.transform("_off", lambda x: x * x))))
    a, b = (series.select(*[F.col(c).alias(f"{c}_{side}") for c in series.columns]) for side in "ab")
    product = total(F.zip_with("_off_a", "_off_b", lambda x, y: x * y))
    corr = (F.when(~(F.col("_varies_a") & F.col("_varies_b")), F.lit(None))
            .when(F.col("category_a").eqNullSafe(F.col("category_b")), F.lit(1.0))
            .otherwise(product / (F.col("_norm_a") * F.col("_norm_b"))))
    return a.crossJoin(b).select("category_a", "category_b", corr.cast("double").alias("corr"))


def top_by_revenue(clean: DataFrame, key: str, n: int, extra=()) -> DataFrame:
    """Top ``n`` groups of ``key`` (null is a group) by revenue, ties by key."""
    return (clean.groupBy(key).agg(revenue(), *extra)
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(key)).limit(n))


def top_brands(clean: DataFrame, n: int = 15) -> DataFrame:
    """Top brands by revenue with orders and mean product rating."""
    return top_by_revenue(clean, "brand", n, (orders(), mean("product_rating", "avg_rating"))).select(
        "brand", "revenue", "orders", "avg_rating")


def brand_cross_sell(clean: DataFrame) -> DataFrame:
    """Pairs of brands that the same customers buy, and how much more often than by chance.

    A customer counts once for each brand. Pairs come from these distinct
    purchases, so a shared account with many orders adds each pair once.
    """
    everyone = clean.agg(F.countDistinct("customer_id")).first()[0]
    bought = stored_copy(clean.select("customer_id", "brand").dropna().distinct(), "customer-brands")
    sizes = bought.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    a, b = (bought.select("customer_id", F.col("brand").alias(f"brand_{side}")) for side in "ab")
    both = (a.join(b, "customer_id").where("brand_a < brand_b").groupBy("brand_a", "brand_b")
            .agg(F.count(F.lit(1)).alias("customers_both")))
    for side in "ab":
        both = both.join(sizes.toDF(f"brand_{side}", f"customers_{side}"), f"brand_{side}")
    lift = (F.col("customers_both").cast("double") * F.lit(everyone)
            / (F.col("customers_a").cast("double") * F.col("customers_b")))
    return both.select("brand_a", "brand_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def top_products(clean: DataFrame, n: int = 15) -> DataFrame:
    """Top product names by revenue (grouped by name, not id)."""
    return top_by_revenue(clean, "product_name", n, (orders(),)).select("product_name", "revenue", "orders")


def bucketize(clean: DataFrame) -> DataFrame:
    """Each order's list-price band (right-closed), with its band order."""
    label, order = right_closed_band(F.col("original_price_inr"), PRICE_BAND_EDGES, PRICE_BAND_LABELS)
    return clean.select("transaction_id", "original_price_inr",
                        label.alias("price_band"), order.cast("int").alias("band_order"))


def price_demand(clean: DataFrame) -> DataFrame:
    """Orders, revenue and aov per list-price band; unbanded rows left out."""
    label, order = right_closed_band(F.col("original_price_inr"), PRICE_BAND_EDGES, PRICE_BAND_LABELS)
    return (clean.select(label.alias("price_band"), order.alias("band_order"), AMOUNT)
            .where(F.col("price_band").isNotNull())
            .groupBy("price_band", "band_order").agg(orders(), revenue(), aov())
            .select("price_band", F.col("band_order").cast("int"), "orders", "revenue", "aov")
            .orderBy("band_order"))


def rating_impact(clean: DataFrame) -> DataFrame:
    """Orders and revenue per product-rating band."""
    label, order = right_closed_band(F.col("product_rating"), RATING_BAND_EDGES, RATING_BAND_LABELS)
    return (clean.select(label.alias("rating_band"), order.alias("band_order"), AMOUNT)
            .where(F.col("rating_band").isNotNull())
            .groupBy("rating_band", "band_order").agg(orders(), revenue())
            .select("rating_band", F.col("band_order").cast("int"), "orders", "revenue")
            .orderBy("band_order"))


def busiest_categories(clean: DataFrame, top: int = 6) -> list:
    """The ``top`` categories with most rows, ties by name."""
    rows = (clean.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("category")).limit(top).collect())
    return [r["category"] for r in rows]


def price_box_stats(clean: DataFrame, top: int = 6, cap_p: float = 0.92) -> DataFrame:
    """Box statistics of list price for the busiest categories, capped at their pooled quantile."""
    cats = busiest_categories(clean, top)
    rows = clean.where(F.col("category").isin(*cats)).select("category", "original_price_inr")
    cap = exact_quantiles(rows, "original_price_inr", [cap_p]).first()["q0"]
    capped = rows.select("category", F.least(F.col("original_price_inr"), F.lit(cap)).alias("price")) \
        if cap is not None else rows.select("category", F.col("original_price_inr").alias("price"))
    return box_stats(capped, "price", "category").orderBy("category")


def rating_box_stats(clean: DataFrame, top: int = 6) -> DataFrame:
    """Box statistics of product rating for the busiest categories (no cap)."""
    cats = busiest_categories(clean, top)
    rows = clean.where(F.col("category").isin(*cats)).select("category", "product_rating")
    return box_stats(rows, "product_rating", "category").orderBy("category")


def product_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Every product that is listed or has sold: its list entry beside its sales.

    Sales without a product id form one row. Sales are summed per product
    before the join, so a best seller is one row there.
    """
    sold = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(AMOUNT).alias("revenue"),
        F.count_if(F.col("return_status") == "Returned").alias("returned"), F.max("order_date").alias("last_order"))
    listed = products.select("product_id", F.lit(True).alias("in_catalog"), "product_name", "category", "brand",
                             "launch_year", F.col("base_price_2015").alias("list_price"))
    return listed.join(sold, "product_id", "full").select(
        "product_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "product_name", "category", "brand",
        "launch_year", "list_price", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("returned", F.lit(0)).alias("returned"),
        "last_order")


def price_against_catalog(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each order's list price beside the catalog price in force on its day.

    A catalog version holds from its UTC day until the day of the next one;
    of several on one day the latest counts. These spans don't overlap, so an
    order meets one at most, and the join adds no rows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86400).cast("int"))
    versions = (catalog.groupBy("product_id", day.alias("_from"))
                .agg(F.max(F.struct("updated_at", "base_price_2015")).alias("_v"))
                .select(F.col("product_id").alias("_id"), "_from", F.col("_v.updated_at").alias("version_time"),
                        F.col("_v.base_price_2015").alias("catalog_price"),
                        F.lead("_from").over(Window.partitionBy("product_id").orderBy("_from")).alias("_until")))
    in_force = ((F.col("product_id") == F.col("_id")) & (F.col("order_date") >= F.col("_from"))
                & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until"))))
    off = F.col("original_price_inr") - F.col("catalog_price")
    return clean.join(versions, in_force, "left").select(
        "transaction_id", "product_id", "order_date", "original_price_inr", "version_time", "catalog_price",
        F.try_divide(off * 100.0, F.col("catalog_price")).alias("deviation_pct"))


def _same_name(name: str) -> F.Column:
    """A product name in lower case with single spaces; null if nothing else is left."""
    spaces = F.regexp_replace(name, r"[\s\x85\p{Z}]+", " ")
    return F.nullif(F.lower(F.trim(spaces)), F.lit(""))


def link_unknown_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product id ``products`` lacks, linked to the product of the same name.

    ``matches`` counts the products of that name; only a single one is linked.
    """
    known = products.select("product_id").distinct()
    unknown = clean.select("transaction_id", "product_id", "product_name", AMOUNT).join(known, "product_id", "left_anti")
    names = products.groupBy(_same_name("product_name").alias("_name")).agg(
        F.count("*").alias("matches"), F.min("product_id").alias("_id")).where("_name IS NOT NULL")
    return unknown.withColumn("_name", _same_name("product_name")).join(names, "_name", "left").select(
        "transaction_id", "product_id", "product_name", AMOUNT, F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.when(F.col("matches") == 1, F.col("_id")).alias("linked_product_id"))


# ---------------------------------------------------------------------------
# DuckDB SQL over the clean table ``clean``, used to check the Spark results.

CATEGORY_PERFORMANCE_SQL = """
SELECT category, sum(final_amount_inr) AS revenue, count(*) AS orders,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, avg(product_rating) AS avg_rating,
  floor(100.0 * count(*) / sum(count(*)) OVER () * 100 + 0.5) / 100 AS order_share
FROM clean GROUP BY category
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (SELECT category, sum(final_amount_inr) AS revenue, count(*) AS orders,
                  sum(final_amount_inr) / count(final_amount_inr) AS aov
           FROM clean GROUP BY category ORDER BY revenue DESC NULLS LAST, category LIMIT 6)
SELECT category, revenue, orders, aov, 100.0 * revenue / sum(revenue) OVER () AS revenue_share FROM c
"""

CATEGORY_YEARLY_REVENUE_SQL = """
SELECT order_year, category, sum(final_amount_inr) AS revenue FROM clean GROUP BY order_year, category
"""

CATEGORY_LIFECYCLE_SQL = """
WITH top AS (SELECT category FROM clean GROUP BY category ORDER BY sum(final_amount_inr) DESC NULLS LAST, category LIMIT 6),
yrs AS (SELECT DISTINCT order_year FROM clean)
SELECT y.order_year, t.category, coalesce((SELECT sum(final_amount_inr) FROM clean c
  WHERE c.order_year IS NOT DISTINCT FROM y.order_year AND c.category = t.category), 0) AS revenue
FROM yrs y CROSS JOIN top t
"""

CATEGORY_CORRELATION_SQL = """
WITH yrs AS (SELECT DISTINCT order_year FROM clean),
cats AS (SELECT DISTINCT category FROM clean),
s AS (SELECT y.order_year, k.category, coalesce(sum(c.final_amount_inr), 0) AS r
      FROM yrs y CROSS JOIN cats k LEFT JOIN clean c
        ON c.order_year IS NOT DISTINCT FROM y.order_year AND c.category = k.category
      GROUP BY y.order_year, k.category),
pairs AS (SELECT a.category AS category_a, b.category AS category_b,
                 covar_samp(a.r, b.r) AS cv, stddev_samp(a.r) AS sa, stddev_samp(b.r) AS sb
          FROM s a JOIN s b ON a.order_year IS NOT DISTINCT FROM b.order_year GROUP BY 1, 2)
SELECT category_a, category_b,
  CASE WHEN sa IS NULL OR sb IS NULL OR sa = 0 OR sb = 0 THEN NULL
       WHEN category_a = category_b THEN 1.0 ELSE cv / (sa * sb) END AS corr
FROM pairs
"""

TOP_BRANDS_SQL = """
SELECT brand, sum(final_amount_inr) AS revenue, count(*) AS orders, avg(product_rating) AS avg_rating
FROM clean GROUP BY brand ORDER BY revenue DESC NULLS LAST, brand NULLS LAST LIMIT 15
"""

BRAND_CROSS_SELL_SQL = """
WITH b AS (SELECT DISTINCT customer_id, brand FROM clean WHERE customer_id IS NOT NULL AND brand IS NOT NULL),
n AS (SELECT brand, count(*) AS n FROM b GROUP BY brand),
p AS (SELECT x.brand AS brand_a, y.brand AS brand_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.brand < y.brand GROUP BY ALL)
SELECT brand_a, brand_b, customers_both, na.n AS customers_a, nb.n AS customers_b,
  CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM clean) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.brand = brand_a JOIN n nb ON nb.brand = brand_b
"""

TOP_PRODUCTS_SQL = """
SELECT product_name, sum(final_amount_inr) AS revenue, count(*) AS orders
FROM clean GROUP BY product_name ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST LIMIT 15
"""

_PRICE_BAND_SQL = """CASE WHEN original_price_inr > 0 AND original_price_inr <= 500 THEN 1
    WHEN original_price_inr > 500 AND original_price_inr <= 1000 THEN 2
    WHEN original_price_inr > 1000 AND original_price_inr <= 2000 THEN 3
    WHEN original_price_inr > 2000 AND original_price_inr <= 5000 THEN 4
    WHEN original_price_inr > 5000 AND original_price_inr <= 10000 THEN 5
    WHEN original_price_inr > 10000 AND original_price_inr <= 50000 THEN 6
    WHEN original_price_inr > 50000 AND original_price_inr <= 1e9 THEN 7 END"""
_PRICE_LABELS_SQL = "['<500', '500-1K', '1K-2K', '2K-5K', '5K-10K', '10K-50K', '50K+']"

BUCKETIZE_SQL = f"""
WITH b AS (SELECT transaction_id, original_price_inr, {_PRICE_BAND_SQL} AS band_order FROM clean)
SELECT transaction_id, original_price_inr, {_PRICE_LABELS_SQL}[band_order] AS price_band, band_order FROM b
"""

PRICE_DEMAND_SQL = f"""
WITH b AS (SELECT *, {_PRICE_BAND_SQL} AS band_order FROM clean)
SELECT {_PRICE_LABELS_SQL}[band_order] AS price_band, band_order, count(*) AS orders,
  sum(final_amount_inr) AS revenue, sum(final_amount_inr) / count(final_amount_inr) AS aov
FROM b WHERE band_order IS NOT NULL GROUP BY band_order
"""

RATING_IMPACT_SQL = """
WITH b AS (SELECT *, CASE WHEN product_rating > 0 AND product_rating <= 2 THEN 1
    WHEN product_rating > 2 AND product_rating <= 3 THEN 2 WHEN product_rating > 3 AND product_rating <= 4 THEN 3
    WHEN product_rating > 4 AND product_rating <= 4.5 THEN 4 WHEN product_rating > 4.5 AND product_rating <= 5.01 THEN 5
    END AS band_order FROM clean)
SELECT ['0-2', '2-3', '3-4', '4-4.5', '4.5-5'][band_order] AS rating_band, band_order, count(*) AS orders,
  sum(final_amount_inr) AS revenue
FROM b WHERE band_order IS NOT NULL GROUP BY band_order
"""

_BOX_SQL = """
q AS (SELECT category, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY category),
w AS (SELECT q.category, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM vals JOIN q USING (category) GROUP BY q.category)
SELECT q.category, n, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM vals x WHERE x.category = q.category AND (x.v < w.whisker_low OR x.v > w.whisker_high)) AS outliers,
  median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high
FROM q JOIN w USING (category)
"""

PRICE_BOX_STATS_SQL = """
WITH top AS (SELECT category FROM clean GROUP BY category ORDER BY count(*) DESC, category LIMIT 6),
base AS (SELECT category, original_price_inr AS v FROM clean WHERE category IN (SELECT category FROM top)),
cap AS (SELECT quantile_cont(v, 0.92) AS c FROM base),
vals AS (SELECT category, least(v, c) AS v FROM base, cap WHERE v IS NOT NULL),
""" + _BOX_SQL

RATING_BOX_STATS_SQL = """
WITH top AS (SELECT category FROM clean GROUP BY category ORDER BY count(*) DESC, category LIMIT 6),
vals AS (SELECT category, product_rating AS v FROM clean
         WHERE category IN (SELECT category FROM top) AND product_rating IS NOT NULL),
""" + _BOX_SQL

PRODUCT_SALES_REPORT_SQL = """
WITH p AS (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
s AS (SELECT product_id, count(*) AS orders, sum(final_amount_inr) AS revenue,
        count(*) FILTER (WHERE return_status = 'Returned') AS returned, max(order_date) AS last_order
      FROM clean GROUP BY product_id)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.product_id IS NOT NULL AS in_catalog, p.product_name,
  p.category, p.brand, p.launch_year, p.base_price_2015 AS list_price, coalesce(orders, 0) AS orders,
  coalesce(revenue, 0) AS revenue, coalesce(returned, 0) AS returned, last_order
FROM p FULL JOIN s ON p.product_id = s.product_id
"""

PRICE_AGAINST_CATALOG_SQL = """
WITH v AS (SELECT DISTINCT product_id, updated_at, base_price_2015 FROM catalog),
j AS (SELECT c.transaction_id, c.product_id, c.order_date, c.original_price_inr, v.updated_at AS version_time,
        v.base_price_2015 AS catalog_price
      FROM clean c LEFT JOIN v ON v.product_id = c.product_id AND CAST(v.updated_at AS DATE) <= c.order_date
      QUALIFY row_number() OVER (PARTITION BY c.transaction_id ORDER BY v.updated_at DESC NULLS LAST) = 1)
SELECT *, 100.0 * (original_price_inr - catalog_price) / nullif(catalog_price, 0) AS deviation_pct FROM j
"""

LINK_UNKNOWN_PRODUCTS_SQL = r"""
WITH products AS (SELECT product_id, nullif(trim(regexp_replace(lower(product_name), '[\s\x85\pZ]+', ' ', 'g')), '') AS name
  FROM catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, base_price_2015 DESC NULLS LAST,
    rating DESC NULLS LAST, product_name) = 1),
names AS (SELECT name, count(*) AS n, min(product_id) AS id FROM products WHERE name IS NOT NULL GROUP BY name)
SELECT c.transaction_id, c.product_id, c.product_name, c.final_amount_inr, coalesce(n.n, 0) AS matches,
  CASE WHEN n.n = 1 THEN n.id END AS linked_product_id
FROM clean c LEFT JOIN names n ON n.name = trim(regexp_replace(lower(c.product_name), '[\s\x85\pZ]+', ' ', 'g'))
WHERE c.product_id IS NULL OR c.product_id NOT IN (SELECT product_id FROM catalog)
"""
