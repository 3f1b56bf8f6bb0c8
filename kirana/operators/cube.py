"""Headline figures for every dashboard filter, computed ahead in one pass.

Sums add up over years, but customers do not: one who buys in three years counts once.
So each customer's years are stored with the year of its purchase before. A
customer is new to a range of years where that earlier purchase lies before the range, which
makes exact distinct counts of any range a sum of stored numbers. Products work alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.numeric import round_half_up
from kirana.operators.measures import AMOUNT
from kirana.session import stored_copy

#: What tells the views of the table apart: a category or all, a membership or all.
VIEW = ["category", "member", "all_categories", "all_members"]
SUMS = ["orders", "amounts", "revenue", "members", "festival_orders"]


def _views(rows: DataFrame, keys: list[str], sums: dict) -> DataFrame:
    """Aggregate by ``keys``, each category and all, each membership and all, in one scan."""
    # all_categories and all_members tell a total from a value
    cube = rows.groupingSets(
        [[*keys, *part] for part in ([F.col("category"), F.col("member")], [F.col("category")], [F.col("member")], [])],
        *keys, "category", "member")
    return cube.agg(F.grouping("category").alias("all_categories"), F.grouping("member").alias("all_members"),
                    *[value.alias(name) for name, value in sums.items()])


def yearly_figures(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the figures of any range of years are made of.

    Sums per year, and for customers and products how many were active in a year after
    being active last in another (null: never before); both for each view.
    """
    member = F.coalesce("is_prime_member", F.lit(False)).alias("member")
    rows = clean.select("order_year", "category", member, "customer_id", "product_id", AMOUNT, "is_festival_sale")
    sums = _views(rows, [F.col("order_year")], {
        "orders": F.count("*"), "amounts": F.count(AMOUNT), "revenue": F.sum(AMOUNT).cast("double"),
        "members": F.count_if("member"), "festival_orders": F.count_if("is_festival_sale")})
    active = []
    for column in ("customer_id", "product_id"):
        years = _views(rows.where(F.col(column).isNotNull()), [F.col(column), F.col("order_year")], {})
        before = F.lag("order_year").over(Window.partitionBy(column, *VIEW).orderBy("order_year"))
        active.append(years.withColumn("before", before).groupBy(*VIEW, "order_year", "before")
                      .agg(F.count("*").alias("n")).withColumn("of", F.lit(column)))
    return sums, active[0].unionByName(active[1])


def filter_cube(clean: DataFrame) -> DataFrame:
    """The headline figures of every filter: two years, a category or null for all, and a membership.

    Filters that no row matches are included, with counts of 0 and no other figures.
    """
    sums, active = (stored_copy(part, name) for part, name in zip(yearly_figures(clean), ("yearly-sums", "active-years")))
    years = sums.select("order_year").distinct()
    categories = sums.where("all_categories = 0").select("category", F.lit(0).alias("all_categories")).distinct()
    categories = categories.union(categories.sparkSession.createDataFrame([(None, 1)], categories.schema))
    members = F.explode(F.array(*[F.struct(F.lit(name).alias("membership"), F.lit(value).alias("member"), F.lit(every).alias("all_members"))
                                  for name, value, every in (("all", None, 1), ("members", True, 0), ("non-members", False, 0))]))
    # every filter is a row of the result, so the few years and categories are paired
    ranges = years.toDF("year_from").join(years.toDF("year_to"), F.col("year_from") <= F.col("year_to"))
    filters = ranges.crossJoin(categories).select("*", members.alias("m")).select("year_from", "year_to", "category", "all_categories", "m.*")

    def matching(part: DataFrame) -> DataFrame:
        renamed = part.withColumnsRenamed({c: f"_{c}" for c in (*VIEW, "order_year")})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VIEW]
        return filters.join(renamed, reduce(and_, same, F.col("_order_year").between(F.col("year_from"), F.col("year_to"))))

    key = ["year_from", "year_to", "category", "all_categories", "membership"]
    totals = matching(sums).groupBy(*key).agg(*[F.sum(name).alias(name) for name in SUMS])
    new = matching(active).where("before IS NULL OR before < year_from").groupBy(*key).agg(
        *[F.sum(F.when(F.col("of") == column, F.col("n"))).alias(name)
          for column, name in (("customer_id", "customers"), ("product_id", "products"))])

    def pct(count: str):
        return round_half_up(F.try_divide(F.col(count) * 100.0, F.col("orders").cast("double")), 1)

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    out = filters.select(*key)
    for part in (totals, new):
        renamed = part.select(*[F.col(c).alias(f"_{c}") for c in key], *[c for c in part.columns if c not in key])
        out = out.join(renamed, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left").drop(
            *[f"_{c}" for c in key])
    return out.select("year_from", "year_to", "category", "membership", count("orders"), "revenue",
                      F.try_divide("revenue", F.col("amounts").cast("double")).alias("aov"), count("customers"), count("products"),
                      pct("members").alias("member_pct"), pct("festival_orders").alias("festival_pct"))


# DuckDB SQL over the clean table ``clean``, used to check the result.
FILTER_CUBE_SQL = """
WITH years AS (SELECT DISTINCT order_year AS y FROM clean),
filters AS (
  SELECT a.y AS year_from, b.y AS year_to, c.category, c.every, m.membership
  FROM years a JOIN years b ON a.y <= b.y
  CROSS JOIN (SELECT DISTINCT category, false AS every FROM clean UNION ALL SELECT NULL, true) c
  CROSS JOIN (VALUES ('all'), ('members'), ('non-members')) m(membership))
SELECT f.year_from, f.year_to, f.category, f.membership, count(t.transaction_id) AS orders, sum(final_amount_inr) AS revenue,
  sum(final_amount_inr) / nullif(count(final_amount_inr), 0) AS aov,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
  floor(100.0 * count(*) FILTER (WHERE is_prime_member) / nullif(count(t.transaction_id), 0) * 10 + 0.5) / 10 AS member_pct,
  floor(100.0 * count(*) FILTER (WHERE is_festival_sale) / nullif(count(t.transaction_id), 0) * 10 + 0.5) / 10 AS festival_pct
FROM filters f LEFT JOIN clean t ON t.order_year BETWEEN f.year_from AND f.year_to
  AND (f.every OR t.category IS NOT DISTINCT FROM f.category)
  AND (f.membership = 'all' OR (f.membership = 'members') = coalesce(t.is_prime_member, false))
GROUP BY f.year_from, f.year_to, f.category, f.every, f.membership
"""
