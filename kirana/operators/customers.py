"""Customer analyses: RFM, cohorts, lifetime value, membership, age, tiers.

Membership, age group and spending tier belong to the order row, not to the
customer, so one customer can count in several groups.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.measures import (AMOUNT, aov, customers, mean,
                                       orders, revenue, zero_filled_grid)
from kirana.operators.stats import (capped_histogram, exact_quantiles,
                                    global_rank, join_stats, value_counts,
                                    weighted_quantiles)
from kirana.session import stored_copy


def membership() -> F.Column:
    """'Member' when the row's membership flag is true, else 'Non-member'."""
    return F.when(F.col("is_prime_member"), F.lit("Member")).otherwise(F.lit("Non-member"))


def rfm_metrics(clean: DataFrame, as_of=None) -> DataFrame:
    """Per customer: days since last order, orders and total spend.

    ``as_of`` defaults to the latest order date over all rows. One aggregate
    per customer; a shared account with many rows collapses map-side.
    """
    if as_of is None:
        as_of = clean.agg(F.max("order_date")).first()[0]
    return (clean.groupBy("customer_id")
            .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum(AMOUNT).cast("double").alias("monetary"))
            .select("customer_id",
                    F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency"),
                    F.col("frequency").cast("long"), "monetary"))


def quantile_bins(metrics: DataFrame, value: str, name: str, n_bins: int = 5) -> DataFrame:
    """Quintile-style bin of ``value`` per customer, 1..k, and the top bin k.

    Edges and ranks use the customers whose value is not null; a null value
    gets a null bin. Returns (customer_id, ``name``, ``name``_top).
    """
    bin_col, top, ranked = _bin_plan(metrics, value, n_bins)
    if ranked is None:
        return metrics.select("customer_id", bin_col.alias(name), F.lit(top).alias(f"{name}_top"))
    return (metrics.select("customer_id").join(ranked, "customer_id", "left")
            .select("customer_id", F.col("_bin").alias(name), F.lit(top).alias(f"{name}_top")))


def _bin_plan(metrics: DataFrame, value: str, n_bins: int = 5, quantiles=None):
    """How to bin ``value``: (bin column, top bin, ranked table or None).

    With distinct quantile edges the bin is 1 plus the number of inner edges
    strictly below the value: a plain column expression. With repeated edges,
    k = min(n_bins, distinct values) and the bin is
    max(1, ceil((r - 1) * k / (n - 1))) for the rank r by (value,
    customer_id); that rank is computed across tasks and returned as a
    (customer_id, ``_bin``) table. ``quantiles`` may hold the edges.
    """
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = quantiles or exact_quantiles(metrics, value, probs).first()
    n = q["n"] or 0
    edges = [q[f"q{i}"] for i in range(len(probs))]
    v = F.col(value)
    if n == 0:
        return F.lit(None).cast("int"), n_bins, None
    if len(set(edges)) == len(edges):
        b = F.lit(1)
        for e in edges[1:-1]:
            b = b + F.when(v > F.lit(e), F.lit(1)).otherwise(F.lit(0))
        return F.when(v.isNotNull(), b).cast("int"), n_bins, None
    present = metrics.where(v.isNotNull())
    k = min(n_bins, present.select(value).distinct().count())
    if n == 1:
        return F.when(v.isNotNull(), F.lit(1)), k, None
    ranked = global_rank(present.select("customer_id", value), [value, "customer_id"], "_r")
    b = F.greatest(F.lit(1), F.ceil((F.col("_r") - 1) * F.lit(k) / F.lit(n - 1)))
    return None, k, ranked.select("customer_id", b.cast("int").alias("_bin"))


def rfm_quantile_segments(metrics: DataFrame, inverted: bool = False) -> DataFrame:
    """Segments from summed quintile scores; recent, frequent, big spenders score high.

    With ``inverted``, every score is turned round: long absent, rare and
    low-spending customers score high. A customer without any amount has spent 0.

    The per-customer metrics are stored once (columnar), and one job finds the quantiles
    of all three measures. Bins are column expressions on that table; only a
    measure whose quantile edges repeat needs its ranked bins joined back.
    """
    spend = F.coalesce("monetary", F.lit(0.0)).alias("monetary")
    metrics = stored_copy(metrics.select("customer_id", "recency", "frequency", spend), "rfm")
    scored, measures = metrics, {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
    values = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("m")).select("m.*")
    edges = {row["measure"]: row for row in weighted_quantiles(
        value_counts(values, "v", "measure"), [i / 5 for i in range(6)], "measure").collect()}
    for measure, name in measures.items():
        bin_col, top, ranked = _bin_plan(metrics, measure, quantiles=edges.get(measure))
        if ranked is None:
            scored = scored.withColumn(name, bin_col)
        else:
            scored = scored.join(ranked.withColumnRenamed("_bin", name), "customer_id", "left")
        if (measure == "recency") != inverted:
            scored = scored.withColumn(name, (F.lit(top + 1) - F.col(name)).cast("int"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select("customer_id", "r_score", "f_score", "m_score", total.cast("int").alias("total"),
                         segment_of(total, [(13, "Champions"), (10, "Loyal"), (7, "At Risk")]).alias("segment"))


def segment_of(total, rules) -> F.Column:
    expr = None
    for threshold, label in rules:
        cond = total >= threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Dormant"))


def _with_rule_scores(metrics: DataFrame) -> DataFrame:
    r = F.when(F.col("recency") < 200, 3).when(F.col("recency") < 400, 2).otherwise(1)
    f = F.when(F.col("frequency") >= 4, 3).when(F.col("frequency") >= 2, 2).otherwise(1)
    m = F.when(F.col("monetary") > 10000, 3).when(F.col("monetary") > 3000, 2).otherwise(1)
    total = r + f + m
    seg = (F.when(total == 9, "Champions").when(total >= 7, "Loyal").when(total >= 5, "At Risk")
           .otherwise("Dormant"))
    return metrics.withColumns({"r_score": r.cast("int"), "f_score": f.cast("int"), "m_score": m.cast("int"),
                                "total": total.cast("int"), "segment": seg})


def rfm_rule_segments(metrics: DataFrame) -> DataFrame:
    """Segments from fixed recency, frequency and spend thresholds."""
    return _with_rule_scores(metrics).select("customer_id", "r_score", "f_score", "m_score", "total", "segment")


def segment_migration(clean: DataFrame) -> DataFrame:
    """How many customers went from one rule-based segment to another in each year.

    A customer's segment of a year rests on all its orders up to the year's end. Orders
    are summed per customer and year first; running sums over these few rows then give
    the measures at the end of every year since its first one.
    """
    yearly = clean.where("order_year IS NOT NULL").groupBy("customer_id", "order_year").agg(
        F.max("order_date").alias("last"), F.count("*").alias("orders"), F.sum(AMOUNT).cast("double").alias("spent"))
    yearly = stored_copy(yearly, "customer-years")
    years = F.lit([r[0] for r in yearly.select("order_year").distinct().orderBy("order_year").collect()] or None).cast("array<int>")
    first = yearly.groupBy("customer_id").agg(F.min("order_year").alias("first"))
    since = first.select("customer_id", F.explode(F.filter(years, lambda y: y >= F.col("first"))).alias("order_year"))
    so_far = Window.partitionBy("customer_id").orderBy("order_year")
    end = F.make_date("order_year", F.lit(12), F.lit(31))
    measured = since.join(yearly, ["customer_id", "order_year"], "left").select(
        "customer_id", "order_year", F.datediff(end, F.max("last").over(so_far)).alias("recency"),
        F.sum("orders").over(so_far).alias("frequency"), F.sum("spent").over(so_far).alias("monetary"))
    moved = _with_rule_scores(measured).select(
        "order_year", F.lag("segment").over(so_far).alias("from_segment"), F.col("segment").alias("to_segment"))
    counts = moved.groupBy("order_year", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
    all_from = F.sum("customers").over(Window.partitionBy("order_year", "from_segment"))
    return counts.withColumn("pct", F.col("customers") * 100.0 / all_from)


def rfm_scatter(metrics: DataFrame) -> DataFrame:
    """Customers and their mean spend per rule-based segment and number of orders."""
    return _with_rule_scores(metrics).groupBy("segment", "frequency").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.coalesce("monetary", F.lit(0.0))).alias("monetary"))


def rfm_segment_mix(segments: DataFrame) -> DataFrame:
    """Customer count and share per segment (shares add to 100)."""
    per = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return per.select("segment", "customers", (F.col("customers") * 100.0 / total).alias("share")).orderBy("segment")


def customer_lifetimes(clean: DataFrame) -> DataFrame:
    """Per customer: first order year (cohort) and lifetime spend (0 if no amounts)."""
    return clean.groupBy("customer_id").agg(
        F.min("order_year").alias("cohort"),
        F.coalesce(F.sum(AMOUNT).cast("double"), F.lit(0.0)).alias("lifetime"),
        F.count(F.lit(1)).alias("orders"))


def cohort_clv(clean: DataFrame) -> DataFrame:
    """Per cohort: customers, mean and median lifetime spend."""
    life = customer_lifetimes(clean)
    stats = life.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"), F.avg("lifetime").alias("avg_clv"))
    med = exact_quantiles(life, "lifetime", [0.5], "cohort").select("cohort", F.col("q0").alias("median_clv"))
    return (join_stats(stats, med, "cohort", "left")
            .select(F.col("cohort").cast("int"), F.col("customers").cast("long"), "avg_clv", "median_clv")
            .orderBy("cohort"))


#: A customer with a greater share of all rows than this is joined by itself; at most 1,000 can be.
HOT_SHARE = 0.001


def with_cohort(clean: DataFrame) -> DataFrame:
    """Add ``cohort``, the first order year of the row's customer.

    A shared account may hold a large part of all rows, which a join by customer would send to
    one task. The few customers with that many rows are joined where the rows are.
    """
    customers = stored_copy(clean.groupBy("customer_id").agg(
        F.min("order_year").alias("cohort"), F.count(F.lit(1)).alias("_rows")), "cohorts")
    limit = (customers.agg(F.sum("_rows")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(customers.where(F.col("_rows") > limit).drop("_rows"))
    others = customers.where(F.col("_rows") <= limit).drop("_rows")
    return clean.join(hot, "customer_id").unionByName(clean.join(hot, "customer_id", "left_anti").join(others, "customer_id"))


def cohort_order_value(clean: DataFrame) -> DataFrame:
    """Per cohort: orders, mean and median order amount of its customers' orders."""
    tagged = with_cohort(clean.select("customer_id", "order_year", F.col(AMOUNT).cast("double").alias("_v")))
    counts = stored_copy(tagged.groupBy("cohort", "_v").agg(F.count(F.lit(1)).alias("_w")), "cohort-amounts")
    amounts = F.when(F.col("_v").isNotNull(), F.col("_w"))
    stats = counts.groupBy("cohort").agg(F.sum("_w").alias("orders"),
                                         F.try_divide(F.sum(F.col("_v") * F.col("_w")), F.sum(amounts).cast("double")).alias("avg_order"))
    med = weighted_quantiles(counts.where("_v IS NOT NULL"), [0.5], "cohort").select("cohort", F.col("q0").alias("median_order"))
    return (join_stats(stats, med, "cohort", "left")
            .select(F.col("cohort").cast("int"), F.col("orders").cast("long"), "avg_order", "median_order")
            .orderBy("cohort"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per cohort and later year: customers that still buy, their percent of the cohort and their spend."""
    yearly = clean.groupBy("customer_id", "order_year").agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("_r"))
    cohort = F.min("order_year").over(Window.partitionBy("customer_id"))
    cells = stored_copy(yearly.withColumn("cohort", cohort).groupBy("cohort", "order_year").agg(
        F.count(F.lit(1)).alias("active"), F.sum("_r").alias("revenue")), "cohort-years")
    sizes = cells.where("cohort = order_year").select("cohort", F.col("active").alias("cohort_size"))
    # One row per cohort and year is the size of the result.
    grid = sizes.crossJoin(cells.select("order_year").distinct()).where("order_year >= cohort")
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "order_year"], "left").select(
        "cohort", "order_year", "cohort_size", active.alias("active"),
        (active * 100.0 / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue")).orderBy("cohort", "order_year")


def customer_profiles(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per customer: history, favourite category and payment method, latest city, segment.

    Favourites are the most frequent values, the smallest text on a tie. The
    latest order is the one with the greatest date, then transaction id.
    """
    latest = F.max(F.struct("order_date", "transaction_id", "customer_city", "is_prime_member"))
    profiles = clean.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"), orders(),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("revenue"),
        (F.count_if(F.col("return_status") == "Returned") * 100.0 / F.count(F.lit(1))).alias("return_pct"),
        latest.alias("_latest"))
    for column, name in (("category", "top_category"), ("payment_method", "top_payment")):
        counts = clean.groupBy("customer_id", column).agg(F.count(F.lit(1)).alias("_n"))
        top = counts.groupBy("customer_id").agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(name))
        profiles = profiles.join(top, "customer_id")
    return profiles.join(segments.select("customer_id", "segment"), "customer_id").select(
        "customer_id", "first_order", "last_order", "orders", "revenue", "return_pct", "top_category", "top_payment",
        F.col("_latest.customer_city").alias("city"), F.col("_latest.is_prime_member").alias("is_member"), "segment")


def clv_distribution(clean: DataFrame, bins: int = 40, cap_p: float = 0.95) -> DataFrame:
    """Histogram of lifetime spend capped at its 95th percentile; uncapped median."""
    life = stored_copy(customer_lifetimes(clean).select("lifetime"), "lifetimes")
    return capped_histogram(life, "lifetime", bins, cap_p, "customers", median=True)


def purchase_frequency(clean: DataFrame, bins: int = 40, cap_p: float = 0.95) -> DataFrame:
    """Histogram of orders per customer capped at the 95th percentile."""
    counts = stored_copy(customer_lifetimes(clean).select("orders"), "order-counts")
    return capped_histogram(counts, "orders", bins, cap_p, "customers", mean=True, median=True)


def prime_comparison(clean: DataFrame) -> DataFrame:
    """Members against non-members: customers, orders, aov, revenue, rating."""
    return (clean.groupBy(membership().alias("membership"))
            .agg(customers(), orders(), aov(), revenue(), mean("customer_rating", "avg_customer_rating"))
            .orderBy("membership"))


def prime_trend(clean: DataFrame) -> DataFrame:
    """Revenue per year for members and non-members."""
    return clean.groupBy("order_year", membership().alias("membership")).agg(revenue()).orderBy("order_year", "membership")


def age_behavior(clean: DataFrame) -> DataFrame:
    """Per stored age group: customers, orders, aov and revenue."""
    return (clean.groupBy("age_group").agg(customers(), orders(), aov(), revenue())
            .orderBy(F.desc_nulls_last("aov"), F.asc_nulls_last("age_group")))


def age_category_mix(clean: DataFrame) -> DataFrame:
    """Each category's percent of an age group's revenue, zero-filled."""
    rows = clean.where(F.col("age_group").isNotNull()).select("age_group", "category", AMOUNT)
    grid = zero_filled_grid(rows, "age_group", "category", AMOUNT)
    group_total = F.sum(AMOUNT).over(Window.partitionBy("age_group"))
    return (grid.select("age_group", "category",
                        F.try_divide(F.col(AMOUNT) * 100.0, F.nullif(group_total, F.lit(0.0))).alias("pct"))
            .orderBy("age_group", "category"))


def tier_revenue(clean: DataFrame) -> DataFrame:
    """Per stored spending tier: customers, orders, revenue and aov."""
    return (clean.groupBy(F.col("customer_spending_tier").alias("tier"))
            .agg(customers(), orders(), revenue(), aov())
            .orderBy(F.desc_nulls_last("aov"), F.asc_nulls_last("tier")))




# ---------------------------------------------------------------------------
# DuckDB SQL over the clean table ``clean``, used to check the Spark results.

RFM_METRICS_SQL = """
SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM clean)) AS INTEGER) AS recency,
  count(*) AS frequency, sum(final_amount_inr) AS monetary
FROM clean GROUP BY customer_id
"""

RFM_RULE_SEGMENTS_SQL = """
WITH m AS (""" + RFM_METRICS_SQL + """),
s AS (SELECT customer_id,
  CASE WHEN recency < 200 THEN 3 WHEN recency < 400 THEN 2 ELSE 1 END AS r_score,
  CASE WHEN frequency >= 4 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN monetary > 10000 THEN 3 WHEN monetary > 3000 THEN 2 ELSE 1 END AS m_score FROM m)
SELECT *, r_score + f_score + m_score AS total,
  CASE WHEN r_score + f_score + m_score = 9 THEN 'Champions' WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 5 THEN 'At Risk' ELSE 'Dormant' END AS segment
FROM s
"""


def _quintile_sql(measure: str) -> str:
    """Quintile bin of one RFM measure, with the rank fallback for repeated edges."""
    return f"""
{measure}_e AS (SELECT quantile_cont({measure}, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e, count({measure}) AS n,
                       least(5, count(DISTINCT {measure})) AS k FROM m),
{measure}_b AS (
  SELECT m.customer_id,
    CASE WHEN m.{measure} IS NULL THEN NULL
         WHEN len(list_distinct(x.e)) = 6
         THEN 1 + (m.{measure} > x.e[2])::INT + (m.{measure} > x.e[3])::INT + (m.{measure} > x.e[4])::INT
                + (m.{measure} > x.e[5])::INT
         WHEN x.n = 1 THEN 1
         ELSE greatest(1, CAST(ceil((row_number() OVER (ORDER BY m.{measure} NULLS LAST, m.customer_id) - 1) * x.k / (x.n - 1)) AS INT))
    END AS b,
    CASE WHEN m.{measure} IS NULL THEN NULL
         WHEN len(list_distinct(x.e)) = 6 THEN 5 ELSE x.k END AS top
  FROM m CROSS JOIN {measure}_e x)"""


RFM_QUANTILE_SEGMENTS_SQL = """WITH m AS (SELECT * REPLACE (coalesce(monetary, 0) AS monetary)
  FROM (""" + RFM_METRICS_SQL + "))," + ",".join(
    _quintile_sql(x) for x in ("recency", "frequency", "monetary")) + """
, s AS (SELECT r.customer_id, r.top + 1 - r.b AS r_score, f.b AS f_score, mo.b AS m_score
        FROM recency_b r JOIN frequency_b f USING (customer_id) JOIN monetary_b mo USING (customer_id))
SELECT customer_id, r_score, f_score, m_score, r_score + f_score + m_score AS total,
  CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 7 THEN 'At Risk' ELSE 'Dormant' END AS segment
FROM s
"""

RFM_QUANTILE_SEGMENTS_INVERTED_SQL = RFM_QUANTILE_SEGMENTS_SQL.replace(
    "r.top + 1 - r.b AS r_score, f.b AS f_score, mo.b AS m_score",
    "r.b AS r_score, f.top + 1 - f.b AS f_score, mo.top + 1 - mo.b AS m_score")

RFM_SEGMENT_MIX_SQL = "WITH q AS (" + RFM_QUANTILE_SEGMENTS_SQL + """)
SELECT segment, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM q GROUP BY segment
"""

_LIFETIMES_SQL = """SELECT customer_id, min(order_year) AS cohort, coalesce(sum(final_amount_inr), 0) AS lifetime,
  count(*) AS orders FROM clean GROUP BY customer_id"""

COHORT_CLV_SQL = "WITH l AS (" + _LIFETIMES_SQL + """)
SELECT cohort, count(*) AS customers, avg(lifetime) AS avg_clv, quantile_cont(lifetime, 0.5) AS median_clv
FROM l GROUP BY cohort
"""

COHORT_ORDER_VALUE_SQL = """
WITH c AS (SELECT customer_id, min(order_year) AS cohort FROM clean GROUP BY customer_id)
SELECT c.cohort, count(*) AS orders, avg(t.final_amount_inr) AS avg_order,
  quantile_cont(t.final_amount_inr, 0.5) AS median_order
FROM clean t JOIN c USING (customer_id) GROUP BY c.cohort
"""


def _histogram_sql(values: str, cap_p: float, bins: int, count_name: str, extras: str) -> str:
    return f"""
WITH v AS ({values}),
s AS (SELECT min(x) AS lo, quantile_cont(x, {cap_p}) AS cap {extras} FROM v),
g AS (SELECT CASE WHEN cap > lo THEN {bins} ELSE 1 END AS nb, lo, cap FROM s),
b AS (SELECT CASE WHEN g.cap > g.lo THEN least(CAST(floor((least(v.x, g.cap) - g.lo) / ((g.cap - g.lo) / g.nb)) AS INT) + 1, g.nb)
                  ELSE 1 END AS bin FROM v, g),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT r.i AS bin, g.lo + (r.i - 1) * (g.cap - g.lo) / g.nb AS lower,
  CASE WHEN r.i = g.nb THEN g.cap ELSE g.lo + r.i * (g.cap - g.lo) / g.nb END AS upper,
  coalesce(c.n, 0) AS {count_name}"""


CLV_DISTRIBUTION_SQL = _histogram_sql(
    "SELECT coalesce(sum(final_amount_inr), 0) AS x FROM clean GROUP BY customer_id", 0.95, 40, "customers",
    ", quantile_cont(x, 0.5) AS med") + """, s.med AS median_uncapped
FROM g, s, range(1, g.nb + 1) r(i) LEFT JOIN c ON c.bin = r.i
"""

PURCHASE_FREQUENCY_SQL = _histogram_sql(
    "SELECT CAST(count(*) AS DOUBLE) AS x FROM clean GROUP BY customer_id", 0.95, 40, "customers",
    ", avg(x) AS mean, quantile_cont(x, 0.5) AS med") + """, s.mean AS mean_uncapped, s.med AS median_uncapped
FROM g, s, range(1, g.nb + 1) r(i) LEFT JOIN c ON c.bin = r.i
"""

PRIME_COMPARISON_SQL = """
SELECT CASE WHEN is_prime_member THEN 'Member' ELSE 'Non-member' END AS membership,
  count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(final_amount_inr) / count(final_amount_inr) AS aov,
  sum(final_amount_inr) AS revenue, avg(customer_rating) AS avg_customer_rating
FROM clean GROUP BY 1
"""

PRIME_TREND_SQL = """
SELECT order_year, CASE WHEN is_prime_member THEN 'Member' ELSE 'Non-member' END AS membership,
  sum(final_amount_inr) AS revenue
FROM clean GROUP BY 1, 2
"""

AGE_BEHAVIOR_SQL = """
SELECT age_group, count(DISTINCT customer_id) AS customers, count(*) AS orders,
  sum(final_amount_inr) / count(final_amount_inr) AS aov, sum(final_amount_inr) AS revenue
FROM clean GROUP BY age_group
"""

AGE_CATEGORY_MIX_SQL = """
WITH r AS (SELECT * FROM clean WHERE age_group IS NOT NULL),
ages AS (SELECT DISTINCT age_group FROM r), cats AS (SELECT DISTINCT category FROM r),
pair AS (SELECT a.age_group, k.category,
           coalesce((SELECT sum(final_amount_inr) FROM r WHERE r.age_group = a.age_group AND r.category = k.category), 0) AS rev
         FROM ages a CROSS JOIN cats k)
SELECT age_group, category, 100.0 * rev / nullif(sum(rev) OVER (PARTITION BY age_group), 0) AS pct FROM pair
"""

TIER_REVENUE_SQL = """
SELECT customer_spending_tier AS tier, count(DISTINCT customer_id) AS customers, count(*) AS orders,
  sum(final_amount_inr) AS revenue, sum(final_amount_inr) / count(final_amount_inr) AS aov
FROM clean GROUP BY customer_spending_tier
"""

COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, min(order_year) AS cohort FROM clean GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
yrs AS (SELECT DISTINCT order_year FROM clean),
a AS (SELECT c.cohort, t.order_year, count(DISTINCT t.customer_id) AS active, sum(t.final_amount_inr) AS revenue
      FROM clean t JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT s.cohort, y.order_year, s.cohort_size, coalesce(a.active, 0) AS active,
  100.0 * coalesce(a.active, 0) / s.cohort_size AS retention_pct, coalesce(a.revenue, 0) AS revenue
FROM sizes s JOIN yrs y ON y.order_year >= s.cohort LEFT JOIN a ON a.cohort = s.cohort AND a.order_year = y.order_year
"""

CUSTOMER_PROFILES_SQL = "WITH seg AS (" + RFM_QUANTILE_SEGMENTS_SQL + """),
cat AS (SELECT customer_id, category FROM clean GROUP BY customer_id, category
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1),
pay AS (SELECT customer_id, payment_method FROM clean GROUP BY customer_id, payment_method
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1),
last AS (SELECT customer_id, customer_city, is_prime_member FROM clean
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, transaction_id DESC) = 1),
h AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order, count(*) AS orders,
        coalesce(sum(final_amount_inr), 0) AS revenue,
        100.0 * count(*) FILTER (WHERE return_status = 'Returned') / count(*) AS return_pct
      FROM clean GROUP BY customer_id)
SELECT h.*, cat.category AS top_category, pay.payment_method AS top_payment, last.customer_city AS city,
  last.is_prime_member AS is_member, seg.segment
FROM h JOIN cat USING (customer_id) JOIN pay USING (customer_id) JOIN last USING (customer_id) JOIN seg USING (customer_id)
"""

SEGMENT_MIGRATION_SQL = """
WITH years AS (SELECT order_year AS y, row_number() OVER (ORDER BY order_year) AS i FROM (SELECT DISTINCT order_year FROM clean)),
m AS (SELECT y, i, customer_id, date_diff('day', max(order_date), make_date(y, 12, 31)) AS recency, count(*) AS frequency,
        sum(final_amount_inr) AS monetary
      FROM clean JOIN years ON order_year <= y GROUP BY y, i, customer_id),
s AS (SELECT y, i, customer_id,
  CASE WHEN recency < 200 THEN 3 WHEN recency < 400 THEN 2 ELSE 1 END
  + CASE WHEN frequency >= 4 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END
  + CASE WHEN monetary > 10000 THEN 3 WHEN monetary > 3000 THEN 2 ELSE 1 END AS total FROM m),
g AS (SELECT *, CASE WHEN total = 9 THEN 'Champions' WHEN total >= 7 THEN 'Loyal' WHEN total >= 5 THEN 'At Risk'
                ELSE 'Dormant' END AS segment FROM s),
c AS (SELECT b.y AS order_year, a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
      FROM g b LEFT JOIN g a ON a.customer_id = b.customer_id AND a.i = b.i - 1 GROUP BY ALL)
SELECT *, customers * 100.0 / sum(customers) OVER (PARTITION BY order_year, from_segment) AS pct FROM c
"""
