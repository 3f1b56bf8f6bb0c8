"""Ready-to-run jobs over a landing folder: each takes (spark, folder).

``folder`` holds the landing tables (``txn_raw``, ``catalog``,
``alias_map``, ``city_geo``, ``festival_calendar``, one Parquet each).
Analyses read the clean order lines, cleaned once per session and state of
the landing files (see :mod:`kirana.plans.inputs`). Jobs that store tables write them under the
warehouse folder (:mod:`kirana.plans.storage`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import approx as A
from kirana.operators import cleaning as K
from kirana.operators import cube
from kirana.operators import customers as U
from kirana.operators import dedup as D
from kirana.operators import enrich as E
from kirana.operators import forecast
from kirana.operators import operations as O
from kirana.operators import outliers as X
from kirana.operators import products as P
from kirana.operators import revenue as R
from kirana.operators import warehouse as W
from kirana.plans import arrivals, reports
from kirana.plans import warehouse as WH
from kirana.plans.inputs import clean_rows, cleaning_run, dated_rows
from kirana.plans.storage import growing_folder, table_folder
from kirana.sources import (read_alias_map, read_catalog, read_city_geo,
                            read_festival_calendar, read_txn_raw)
from kirana.sources.sinks import write_csv, write_parquet
from kirana.streaming import daily, ingest, late

#: Forecasts are made for the year from this day on, from what was sold before.
FIRST_FORECAST_DAY = dt.date(2025, 1, 1)
#: Rows that arrived from then on (UTC) are brought in as a second load.
NEW_SINCE = "2025-10-01 00:00:00+00:00"


def _raw(spark, base):
    return read_txn_raw(spark, base)


def _dicts(spark, base):
    return K.Dictionaries.from_table(read_alias_map(spark, base))


def _fest(spark, base):
    return sorted(E.festival_months(read_festival_calendar(spark, base)).keys())


# ------------------------------------------------------------- cleaning

def run_clean_dates(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_dates(_raw(spark, base))


def run_clean_prices(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_prices(_raw(spark, base))


def run_clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_ratings(_raw(spark, base))


def run_clean_cities(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_cities(_raw(spark, base), _dicts(spark, base))


def run_clean_booleans(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_booleans(_raw(spark, base))


def run_clean_categories(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_categories(_raw(spark, base), _dicts(spark, base))


def run_clean_delivery_days(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_delivery_days(_raw(spark, base))


def run_clean_payments(spark: SparkSession, base: str) -> DataFrame:
    return K.clean_payments(_raw(spark, base), _dicts(spark, base))


def _column_cleaned(spark, base) -> DataFrame:
    """Raw rows after the seven column cleaners (payments still raw)."""
    run = cleaning_run(spark, base)
    return run.filled.drop(*[c for c in run.filled.columns if c.startswith("_st")])


def run_drop_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    out = D.drop_exact_duplicates(_column_cleaned(spark, base))
    return out.select("transaction_id", "customer_id", "product_id", "order_date", "final_amount_inr",
                      "payment_method", "src_file", "src_row", "loaded_at")


def run_drop_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    out = cleaning_run(spark, base).deduped
    return out.select("transaction_id", "customer_id", "final_amount_inr", "src_file", "src_row", "loaded_at")


def run_flag_bulk_orders(spark: SparkSession, base: str) -> DataFrame:
    return clean_rows(spark, base).select("transaction_id", "customer_id", "product_id", "order_date",
                                          "final_amount_inr", "is_bulk_order")


def run_fix_decimal_shift(spark: SparkSession, base: str) -> DataFrame:
    shifted = X.fix_decimal_shift(cleaning_run(spark, base).deduped)
    return shifted.select("transaction_id", "category", "original_price_inr", "shifted")


def run_replace_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    return cleaning_run(spark, base).repaired.select("transaction_id", "category", "original_price_inr", "capped")


def run_derive_calendar(spark: SparkSession, base: str) -> DataFrame:
    return K.derive_calendar(_raw(spark, base))


def run_derive_amounts(spark: SparkSession, base: str) -> DataFrame:
    return K.derive_amounts(_raw(spark, base))


def run_quality_report(spark: SparkSession, base: str) -> DataFrame:
    report = cleaning_run(spark, base).report()
    path = write_parquet(report, table_folder(spark, "quality_report", base, "report"))
    return spark.read.parquet(path)


def run_clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    run = cleaning_run(spark, base)
    folder = table_folder(spark, "clean_transactions", base, "")
    write_parquet(run.clean, os.path.join(folder, "clean"))
    write_csv(run.clean, os.path.join(folder, "clean_csv"))
    write_parquet(run.report(), os.path.join(folder, "quality_report"))
    return spark.read.parquet(os.path.join(folder, "clean"))


def run_load_new_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Store the clean table of the older rows, bring in the new ones, and list what this changed."""
    root = table_folder(spark, "load_new_arrivals", base, "")
    raw, aliases = read_txn_raw(spark, base), read_alias_map(spark, base)
    is_new = F.col("loaded_at") >= F.lit(NEW_SINCE).cast("timestamp")
    old = arrivals.load_arrivals(raw.where(~is_new), aliases, root, 0)
    new = arrivals.load_arrivals(raw.where(is_new), aliases, root, 1)
    return spark.read.parquet(write_parquet(arrivals.changed_rows(old, new), os.path.join(root, "changes")))


# ------------------------------------------------------ rows and labels

def run_filter_transactions(spark: SparkSession, base: str) -> DataFrame:
    rows = E.filter_transactions(clean_rows(spark, base), 2019, 2023, "Electronics", "members")
    return rows.select("transaction_id", "order_year", "category", "is_prime_member", "final_amount_inr")


def run_filter_domains(spark: SparkSession, base: str) -> DataFrame:
    return E.filter_domains(clean_rows(spark, base))


def run_bucketize(spark: SparkSession, base: str) -> DataFrame:
    return P.bucketize(clean_rows(spark, base))


def run_assign_spending_tier(spark: SparkSession, base: str) -> DataFrame:
    return E.assign_spending_tier(clean_rows(spark, base))


def run_enrich_geography(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_geography(clean_rows(spark, base), read_city_geo(spark, base))


def run_tag_festivals(spark: SparkSession, base: str) -> DataFrame:
    return E.tag_festivals(clean_rows(spark, base), read_festival_calendar(spark, base))


def run_sample_rows(spark: SparkSession, base: str) -> DataFrame:
    return E.sample_rows(clean_rows(spark, base)).select(
        "transaction_id", "customer_id", "final_amount_inr", "delivery_days", "customer_rating", "category")


# -------------------------------------------------------------- revenue

def run_kpis(spark: SparkSession, base: str) -> DataFrame:
    return R.kpis(clean_rows(spark, base))


def run_filtered_kpis(spark: SparkSession, base: str) -> DataFrame:
    return R.kpis(E.filter_transactions(clean_rows(spark, base), 2019, 2023, "Electronics", "members"))


def run_health_gauges(spark: SparkSession, base: str) -> DataFrame:
    return R.health_gauges(clean_rows(spark, base))


def run_yearly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return R.yearly_revenue(clean_rows(spark, base))


def run_revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    return R.revenue_growth(clean_rows(spark, base))


def run_yearly_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return R.yearly_scorecard(clean_rows(spark, base))


def run_quarterly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return R.quarterly_revenue(clean_rows(spark, base))


def run_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return R.monthly_revenue(clean_rows(spark, base))


def run_seasonal_matrix(spark: SparkSession, base: str) -> DataFrame:
    return R.seasonal_matrix(clean_rows(spark, base))


def run_month_profile(spark: SparkSession, base: str) -> DataFrame:
    return R.month_profile(clean_rows(spark, base), _fest(spark, base))


def run_festival_impact(spark: SparkSession, base: str) -> DataFrame:
    return R.festival_impact(clean_rows(spark, base))


def run_festival_vs_regular(spark: SparkSession, base: str) -> DataFrame:
    return R.festival_vs_regular(clean_rows(spark, base))


def run_discount_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    return R.discount_effectiveness(clean_rows(spark, base))


def run_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    return R.revenue_forecast(clean_rows(spark, base))


def run_category_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.category_demand(dated_rows(spark, base), FIRST_FORECAST_DAY)


def run_dashboard_filter_cube(spark: SparkSession, base: str) -> DataFrame:
    """Store the figures of every dashboard filter, for the dashboard to look up."""
    path = table_folder(spark, "dashboard_filter_cube", base, "figures")
    return spark.read.parquet(write_parquet(cube.filter_cube(clean_rows(spark, base)), path))


# ----------------------------------------------------- categories, prices

def run_category_performance(spark: SparkSession, base: str) -> DataFrame:
    return P.category_performance(clean_rows(spark, base))


def run_category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return P.category_revenue_share(clean_rows(spark, base), 6)


def run_category_yearly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return P.category_yearly_revenue(clean_rows(spark, base))


def run_category_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return P.category_lifecycle(clean_rows(spark, base))


def run_category_correlation(spark: SparkSession, base: str) -> DataFrame:
    return P.category_correlation(clean_rows(spark, base))


def run_top_brands(spark: SparkSession, base: str) -> DataFrame:
    return P.top_brands(clean_rows(spark, base), 15)


def run_brand_cross_sell(spark: SparkSession, base: str) -> DataFrame:
    return P.brand_cross_sell(clean_rows(spark, base))


def run_top_products(spark: SparkSession, base: str) -> DataFrame:
    return P.top_products(clean_rows(spark, base), 15)


def run_price_demand(spark: SparkSession, base: str) -> DataFrame:
    return P.price_demand(clean_rows(spark, base))


def run_rating_impact(spark: SparkSession, base: str) -> DataFrame:
    return P.rating_impact(clean_rows(spark, base))


def run_price_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.price_box_stats(clean_rows(spark, base))


def run_rating_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.rating_box_stats(clean_rows(spark, base))


def run_product_sales_report(spark: SparkSession, base: str) -> DataFrame:
    return P.product_sales(clean_rows(spark, base), W.products_table(read_catalog(spark, base)))


def run_price_against_catalog(spark: SparkSession, base: str) -> DataFrame:
    return P.price_against_catalog(clean_rows(spark, base), read_catalog(spark, base))


def run_link_unknown_products(spark: SparkSession, base: str) -> DataFrame:
    return P.link_unknown_products(clean_rows(spark, base), W.products_table(read_catalog(spark, base)))


# ------------------------------------------------------------ customers

def run_rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    return U.rfm_metrics(clean_rows(spark, base))


def run_rfm_quantile_segments(spark: SparkSession, base: str) -> DataFrame:
    return U.rfm_quantile_segments(U.rfm_metrics(clean_rows(spark, base)))


def run_rfm_quantile_segments_inverted(spark: SparkSession, base: str) -> DataFrame:
    return U.rfm_quantile_segments(U.rfm_metrics(clean_rows(spark, base)), inverted=True)


def run_rfm_rule_segments(spark: SparkSession, base: str) -> DataFrame:
    return U.rfm_rule_segments(U.rfm_metrics(clean_rows(spark, base)))


def run_rfm_segment_mix(spark: SparkSession, base: str) -> DataFrame:
    return U.rfm_segment_mix(U.rfm_quantile_segments(U.rfm_metrics(clean_rows(spark, base))))


def run_cohort_clv(spark: SparkSession, base: str) -> DataFrame:
    return U.cohort_clv(clean_rows(spark, base))


def run_cohort_order_value(spark: SparkSession, base: str) -> DataFrame:
    return U.cohort_order_value(clean_rows(spark, base))


def run_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return U.cohort_retention(clean_rows(spark, base))


def run_segment_migration(spark: SparkSession, base: str) -> DataFrame:
    return U.segment_migration(clean_rows(spark, base))


def run_repurchase_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.repurchase_chances(dated_rows(spark, base), FIRST_FORECAST_DAY)


def run_recommend_products(spark: SparkSession, base: str) -> DataFrame:
    return forecast.suggested_products(dated_rows(spark, base), W.products_table(read_catalog(spark, base)), FIRST_FORECAST_DAY)


def run_customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Store the customer table and the segmentation tables; return the customer table."""
    clean = clean_rows(spark, base)
    root = table_folder(spark, "customer_profiles", base, "")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, os.path.join(root, name)))

    metrics = stored(U.rfm_metrics(clean), "rfm_metrics")
    segments = stored(U.rfm_quantile_segments(metrics), "rfm_quantile_segments")
    stored(U.rfm_segment_mix(segments), "rfm_segment_mix")
    return stored(U.customer_profiles(clean, segments), "customers")


def run_clv_distribution(spark: SparkSession, base: str) -> DataFrame:
    return U.clv_distribution(clean_rows(spark, base))


def run_purchase_frequency(spark: SparkSession, base: str) -> DataFrame:
    return U.purchase_frequency(clean_rows(spark, base))


def run_prime_comparison(spark: SparkSession, base: str) -> DataFrame:
    return U.prime_comparison(clean_rows(spark, base))


def run_prime_trend(spark: SparkSession, base: str) -> DataFrame:
    return U.prime_trend(clean_rows(spark, base))


def run_age_behavior(spark: SparkSession, base: str) -> DataFrame:
    return U.age_behavior(clean_rows(spark, base))


def run_age_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return U.age_category_mix(clean_rows(spark, base))


def run_tier_revenue(spark: SparkSession, base: str) -> DataFrame:
    return U.tier_revenue(clean_rows(spark, base))


# ----------------------------------------------------------- operations

def run_top_cities(spark: SparkSession, base: str) -> DataFrame:
    return O.top_cities(clean_rows(spark, base), 15)


def run_top_states(spark: SparkSession, base: str) -> DataFrame:
    return O.top_states(clean_rows(spark, base), 12)


def run_delivery_performance(spark: SparkSession, base: str) -> DataFrame:
    return O.delivery_performance(clean_rows(spark, base))


def run_fastest_cities(spark: SparkSession, base: str) -> DataFrame:
    return O.fastest_cities(clean_rows(spark, base))


def run_delivery_distribution(spark: SparkSession, base: str) -> DataFrame:
    return O.delivery_distribution(clean_rows(spark, base), 35)


def run_delivery_distribution_30(spark: SparkSession, base: str) -> DataFrame:
    return O.delivery_distribution(clean_rows(spark, base), 30)


def run_returns_by_category_contains(spark: SparkSession, base: str) -> DataFrame:
    return O.returns_by_category_contains(clean_rows(spark, base))


def run_payment_leaders_by_orders(spark: SparkSession, base: str) -> DataFrame:
    return O.payment_leaders_by_orders(clean_rows(spark, base))


def run_returns_by_category(spark: SparkSession, base: str) -> DataFrame:
    return O.returns_by_category(clean_rows(spark, base))


def run_returns_by_price_segment(spark: SparkSession, base: str) -> DataFrame:
    return O.returns_by_price_segment(clean_rows(spark, base))


def run_payment_trend(spark: SparkSession, base: str) -> DataFrame:
    return O.payment_trend(clean_rows(spark, base))


def run_top_payment_shares(spark: SparkSession, base: str) -> DataFrame:
    return O.top_payment_shares(clean_rows(spark, base), 6)


def run_digital_payment_adoption(spark: SparkSession, base: str) -> DataFrame:
    return O.digital_payment_adoption(clean_rows(spark, base))


def run_payment_revenue(spark: SparkSession, base: str) -> DataFrame:
    return O.payment_revenue(clean_rows(spark, base), 6)


def run_rating_vs_delivery(spark: SparkSession, base: str) -> DataFrame:
    sample = E.sample_rows(clean_rows(spark, base))
    return (sample.where(F.col("delivery_days").isNotNull() & F.col("customer_rating").isNotNull())
            .select("transaction_id", "delivery_days", "customer_rating", "category"))


def run_free_vs_paid_delivery(spark: SparkSession, base: str) -> DataFrame:
    return O.free_vs_paid_delivery(clean_rows(spark, base))


# --------------------------------------------------------------- approx

def run_approx_yearly_customers(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_yearly_customers(clean_rows(spark, base))


def run_approx_clv_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_clv_quantiles(clean_rows(spark, base))


def run_approx_category_price_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_category_price_quartiles(clean_rows(spark, base))


# -------------------------------------------------------- stored tables

def run_conform_transactions(spark: SparkSession, base: str) -> DataFrame:
    return W.conform_transactions(clean_rows(spark, base))


def run_check_keys(spark: SparkSession, base: str) -> DataFrame:
    out = W.check_keys({
        "txn_raw": (read_txn_raw(spark, base), ["transaction_id"], ["customer_id"]),
        "catalog": (read_catalog(spark, base), ["product_id", "updated_at"], []),
    })
    path = write_parquet(out, table_folder(spark, "check_keys", base, "violations"))
    return spark.read.parquet(path)


def run_time_dim(spark: SparkSession, base: str) -> DataFrame:
    path = table_folder(spark, "time_dim", base, "time_dim")
    WH.load_time_dim(spark, read_festival_calendar(spark, base), path)
    return spark.read.parquet(path)


def run_load_products(spark: SparkSession, base: str) -> DataFrame:
    path = table_folder(spark, "load_products", base, "products")
    WH.load_products(read_catalog(spark, base), path)
    return spark.read.parquet(path)


def run_upsert_catalog(spark: SparkSession, base: str) -> DataFrame:
    path = os.path.join(growing_folder(spark, "upsert_catalog", base, "catalog"), "products")
    return WH.upsert_catalog(spark, read_catalog(spark, base), path)


def run_build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    root = table_folder(spark, "build_warehouse", base, "")
    return WH.build_warehouse(spark, clean_rows(spark, base), read_catalog(spark, base),
                              read_festival_calendar(spark, base), root)


def run_sql_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Load the warehouse, then run a parameterised SQL statement over it (year 2023)."""
    root = table_folder(spark, "sql_monthly_revenue", base, "")
    WH.build_warehouse(spark, clean_rows(spark, base), read_catalog(spark, base),
                       read_festival_calendar(spark, base), root)
    return WH.sql_over_warehouse(spark, root, WH.MONTHLY_REVENUE_STATEMENT, {"year": 2023})


def run_refresh_analytics(spark: SparkSession, base: str) -> DataFrame:
    root = table_folder(spark, "refresh_analytics", base, "")
    clean = clean_rows(spark, base)
    WH.build_warehouse(spark, clean, read_catalog(spark, base), read_festival_calendar(spark, base),
                       os.path.join(root, "warehouse"))
    return reports.refresh_analytics(spark, clean, _fest(spark, base), os.path.join(root, "analysis"))


def run_executive_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.executive_summary(clean_rows(spark, base), _fest(spark, base))


def run_dashboard_session(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_session(clean_rows(spark, base), _fest(spark, base), "executive",
                                     2019, 2023, None, "all")


def run_dashboard_revenue_page(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_page(clean_rows(spark, base), _fest(spark, base), "revenue", 2019, 2023)


def run_dashboard_customers_page(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_page(clean_rows(spark, base), _fest(spark, base), "customers", 2019, 2023)


def run_dashboard_products_page(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_page(clean_rows(spark, base), _fest(spark, base), "products", 2019, 2023)


def run_dashboard_operations_page(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_page(clean_rows(spark, base), _fest(spark, base), "operations", 2019, 2023)


def run_dashboard_advanced_page(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_page(clean_rows(spark, base), _fest(spark, base), "advanced", 2019, 2023)


# ------------------------------------------------------------ streaming

def run_stream_ingest_transactions(spark: SparkSession, base: str) -> DataFrame:
    root = growing_folder(spark, "stream_ingest", base, "txn_raw")
    table = os.path.join(root, "clean")
    ingest.ingest_stream(spark, base, read_alias_map(spark, base), table, os.path.join(root, "_checkpoint"))
    ingest.compact_ingested(spark, table)
    return ingest.read_ingested(spark, table)


def run_stream_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    root = growing_folder(spark, "stream_daily", base, "txn_raw")
    return daily.run_daily_revenue(spark, base, read_alias_map(spark, base), os.path.join(root, "ingested"),
                                   os.path.join(root, "daily"), os.path.join(root, "_checkpoint"))


def run_late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    root = growing_folder(spark, "late_arrivals", base, "txn_raw")
    return late.run_late_arrival_report(spark, base, os.path.join(root, "report"),
                                        os.path.join(root, "_checkpoint"))
