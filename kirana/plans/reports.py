"""Composite reports: the executive summary, a dashboard page and the
nightly refresh that stores every analysis table.

Report sections have different shapes, so a combined report is long form:
one row per section row, with the row as JSON text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from kirana.operators import customers as U
from kirana.operators import operations as O
from kirana.operators import products as P
from kirana.operators import revenue as R
from kirana.operators.enrich import filter_transactions
from kirana.session import stored_copy
from kirana.sources.sinks import write_parquet


def as_sections(sections: dict) -> DataFrame:
    """Union of section tables as (section, position, row_json)."""
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"),
                         (F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1)
                         .cast("long").alias("position"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def executive_summary(clean: DataFrame, festival_months: list[int]) -> DataFrame:
    """Headline figures, yearly revenue, category shares, month profile, top payments."""
    return as_sections({
        "kpis": R.kpis(clean),
        "yearly_revenue": R.yearly_revenue(clean),
        "category_share": P.category_revenue_share(clean, 6),
        "month_profile": R.month_profile(clean, festival_months),
        "payment_revenue": O.payment_revenue(clean, 6),
    })


# Chart tables behind each dashboard page.
PAGES = {
    "executive": lambda c, fm: {
        "kpis": R.kpis(c), "revenue_growth": R.revenue_growth(c),
        "category_revenue_share": P.category_revenue_share(c, None), "top_cities": O.top_cities(c, 10),
        "seasonal_matrix": R.seasonal_matrix(c), "health_gauges": R.health_gauges(c)},
    "revenue": lambda c, fm: {
        "quarterly_revenue": R.quarterly_revenue(c), "monthly_revenue": R.monthly_revenue(c),
        "category_yearly_revenue": P.category_yearly_revenue(c), "festival_vs_regular": R.festival_vs_regular(c),
        "month_profile": R.month_profile(c, fm), "discount_effectiveness": R.discount_effectiveness(c)},
    "customers": lambda c, fm: {
        "tier_revenue": U.tier_revenue(c), "rfm_scatter": U.rfm_scatter(U.rfm_metrics(c)),
        "prime_comparison": U.prime_comparison(c), "prime_trend": U.prime_trend(c),
        "cohort_order_value": U.cohort_order_value(c), "age_behavior": U.age_behavior(c)},
    "products": lambda c, fm: {
        "top_products": P.top_products(c), "top_brands": P.top_brands(c, 10),
        "rating_box_stats": P.rating_box_stats(c), "category_lifecycle": P.category_lifecycle(c, zero_rows=False),
        "price_demand": P.price_demand(c)},
    "operations": lambda c, fm: {
        "delivery_distribution_30": O.delivery_distribution(c, 30), "fastest_cities": O.fastest_cities(c),
        "payment_leaders_by_orders": O.payment_leaders_by_orders(c),
        "returns_by_category": O.returns_by_category(c).where("total > 50"),
        "free_vs_paid_delivery": O.free_vs_paid_delivery(c), "rating_vs_delivery": O.rating_by_delivery(c)},
    "advanced": lambda c, fm: {
        "revenue_forecast": R.revenue_forecast(c), "digital_payment_adoption": O.digital_payment_adoption(c),
        "category_correlation": P.category_correlation(c), "top_states": O.top_states(c),
        "yearly_scorecard": R.yearly_scorecard(c)},
}

# Chart tables whose rows are known by their first two columns; one does for the others.
TWO_KEYS = {"quarterly_revenue", "monthly_revenue", "category_yearly_revenue", "prime_trend", "rfm_scatter",
            "category_lifecycle", "payment_leaders_by_orders", "rating_vs_delivery", "digital_payment_adoption",
            "category_correlation"}


def as_measures(charts: dict) -> DataFrame:
    """Union of chart tables as (chart, key1, key2, measure, value).

    One row for each number or flag of a table row; flags are 1 and 0.
    """
    out = None
    for name, df in charts.items():
        keys = df.columns[:2 if name in TWO_KEYS else 1]
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        measures = [f.name for f in df.schema.fields
                    if f.name not in keys and isinstance(f.dataType, (NumericType, BooleanType))]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        part = df.select(F.lit(name).alias("chart"), texts[0].alias("key1"), texts[1].alias("key2"), F.inline(pairs))
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_page(clean: DataFrame, festival_months: list[int], page: str, year_from=None, year_to=None,
                   category=None, membership: str = "all") -> DataFrame:
    """Every chart table of ``page`` over the user's filtered rows, in long form.

    ``clean`` should be stored by order year: each chart then reads its own columns of the
    wanted years, and the filtered rows need not be copied.
    """
    filtered = filter_transactions(clean, year_from, year_to, category, membership)
    return as_measures(PAGES[page](filtered, festival_months))


def dashboard_session(clean: DataFrame, festival_months: list[int], page: str = "executive",
                      year_from=None, year_to=None, category=None, membership: str = "all") -> DataFrame:
    """Apply the user's filter once, then build every chart table of ``page``.

    The filtered rows are stored once (columnar, in the shared checkpoint
    folder) so the page's charts read them instead of re-filtering the whole
    table per chart.
    """
    if page not in PAGES:
        raise ValueError(f"unknown page {page!r}; pages: {sorted(PAGES)}")
    filtered = stored_copy(filter_transactions(clean, year_from, year_to, category, membership), "filtered")
    return as_sections(PAGES[page](filtered, festival_months))


def refresh_analytics(spark: SparkSession, clean: DataFrame, festival_months: list[int],
                      root: str) -> DataFrame:
    """Store every analysis table under ``root``; return (table, rows, path).

    The segments are made from the stored customer metrics, and their mix from the stored segments.
    """
    paths = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        paths[name] = write_parquet(df, os.path.join(root, name))
        return spark.read.parquet(paths[name])

    metrics = store("rfm_metrics", U.rfm_metrics(clean))
    segments = store("rfm_quantile_segments", U.rfm_quantile_segments(metrics))
    tables = {"rfm_segment_mix": U.rfm_segment_mix(segments)}
    for page in PAGES.values():
        tables.update(page(clean, festival_months))
    tables.update({
        "yearly_revenue": R.yearly_revenue(clean), "category_performance": P.category_performance(clean),
        "festival_impact": R.festival_impact(clean), "payment_trend": O.payment_trend(clean),
        "returns_by_price_segment": O.returns_by_price_segment(clean),
        "delivery_performance": O.delivery_performance(clean), "rating_impact": P.rating_impact(clean),
        "price_box_stats": P.price_box_stats(clean), "cohort_clv": U.cohort_clv(clean),
        "clv_distribution": U.clv_distribution(clean), "purchase_frequency": U.purchase_frequency(clean),
        "age_category_mix": U.age_category_mix(clean), "payment_revenue": O.payment_revenue(clean),
    })
    for name, df in tables.items():
        store(name, df)
    out = [(name, spark.read.parquet(path).count(), path) for name, path in sorted(paths.items())]
    return spark.createDataFrame(out, "table_name string, rows long, path string")
