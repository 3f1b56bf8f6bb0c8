"""DuckDB SQL for each query, assembled from the SQL kept beside its code.

Every statement reads the landing tables registered as views under their
own names (``txn_raw``, ``alias_map``, ``catalog``, ``city_geo``,
``festival_calendar``). It is an independent statement of what each Spark
job returns, used by the test suite to check the jobs.
"""

from __future__ import annotations

from kirana.operators import cleaning as K
from kirana.operators import cube
from kirana.operators import customers as U
from kirana.operators import enrich as E
from kirana.operators import operations as O
from kirana.operators import products as P
from kirana.operators import revenue as R
from kirana.plans.clean import CLEAN_STEPS_SQL, CLEAN_TRANSACTIONS_SQL

# Final SELECTs over the cleaning steps.
_STEP_QUERIES = {
    "clean_dates": K.CLEAN_DATES_SQL,
    "clean_prices": K.CLEAN_PRICES_SQL,
    "clean_ratings": K.CLEAN_RATINGS_SQL,
    "clean_cities": K.CLEAN_CITIES_SQL,
    "clean_booleans": K.CLEAN_BOOLEANS_SQL,
    "clean_categories": K.CLEAN_CATEGORIES_SQL,
    "clean_delivery_days": K.CLEAN_DELIVERY_DAYS_SQL,
    "clean_payments": K.CLEAN_PAYMENTS_SQL,
    "derive_calendar": K.DERIVE_CALENDAR_SQL,
    "derive_amounts": K.DERIVE_AMOUNTS_SQL,
    "drop_exact_duplicates": K.DROP_EXACT_DUPLICATES_SQL,
    "drop_duplicate_ids": K.DROP_DUPLICATE_IDS_SQL,
    "flag_bulk_orders": K.FLAG_BULK_ORDERS_SQL,
    "fix_decimal_shift": K.FIX_DECIMAL_SHIFT_SQL,
    "replace_price_outliers": K.REPLACE_PRICE_OUTLIERS_SQL,
}

# Queries over the clean table, visible as ``clean``.
_CLEAN_QUERIES = {
    "clean_transactions": "SELECT * FROM clean",
    "filter_transactions": E.FILTER_TRANSACTIONS_SQL,
    "filter_domains": E.FILTER_DOMAINS_SQL,
    "bucketize": P.BUCKETIZE_SQL,
    "assign_spending_tier": E.ASSIGN_SPENDING_TIER_SQL,
    "enrich_geography": E.ENRICH_GEOGRAPHY_SQL,
    "tag_festivals": E.TAG_FESTIVALS_SQL,
    "kpis": R.KPIS_SQL,
    "filtered_kpis": E.FILTERED_KPIS_SQL,
    "build_warehouse": R.KPIS_SQL,
    "sql_monthly_revenue": R.SQL_MONTHLY_REVENUE_SQL,
    "health_gauges": R.HEALTH_GAUGES_SQL,
    "yearly_revenue": R.YEARLY_REVENUE_SQL,
    "revenue_growth": R.REVENUE_GROWTH_SQL,
    "yearly_scorecard": R.YEARLY_SCORECARD_SQL,
    "quarterly_revenue": R.QUARTERLY_REVENUE_SQL,
    "monthly_revenue": R.MONTHLY_REVENUE_SQL,
    "seasonal_matrix": R.SEASONAL_MATRIX_SQL,
    "month_profile": R.MONTH_PROFILE_SQL,
    "festival_impact": R.FESTIVAL_IMPACT_SQL,
    "festival_vs_regular": R.FESTIVAL_VS_REGULAR_SQL,
    "discount_effectiveness": R.DISCOUNT_EFFECTIVENESS_SQL,
    "revenue_forecast": R.REVENUE_FORECAST_SQL,
    "category_performance": P.CATEGORY_PERFORMANCE_SQL,
    "category_revenue_share": P.CATEGORY_REVENUE_SHARE_SQL,
    "category_yearly_revenue": P.CATEGORY_YEARLY_REVENUE_SQL,
    "category_lifecycle": P.CATEGORY_LIFECYCLE_SQL,
    "category_correlation": P.CATEGORY_CORRELATION_SQL,
    "top_brands": P.TOP_BRANDS_SQL,
    "brand_cross_sell": P.BRAND_CROSS_SELL_SQL,
    "top_products": P.TOP_PRODUCTS_SQL,
    "price_demand": P.PRICE_DEMAND_SQL,
    "rating_impact": P.RATING_IMPACT_SQL,
    "price_box_stats": P.PRICE_BOX_STATS_SQL,
    "rating_box_stats": P.RATING_BOX_STATS_SQL,
    "rfm_metrics": U.RFM_METRICS_SQL,
    "rfm_quantile_segments": U.RFM_QUANTILE_SEGMENTS_SQL,
    "rfm_rule_segments": U.RFM_RULE_SEGMENTS_SQL,
    "rfm_segment_mix": U.RFM_SEGMENT_MIX_SQL,
    "cohort_clv": U.COHORT_CLV_SQL,
    "cohort_order_value": U.COHORT_ORDER_VALUE_SQL,
    "clv_distribution": U.CLV_DISTRIBUTION_SQL,
    "purchase_frequency": U.PURCHASE_FREQUENCY_SQL,
    "prime_comparison": U.PRIME_COMPARISON_SQL,
    "prime_trend": U.PRIME_TREND_SQL,
    "age_behavior": U.AGE_BEHAVIOR_SQL,
    "age_category_mix": U.AGE_CATEGORY_MIX_SQL,
    "tier_revenue": U.TIER_REVENUE_SQL,
    "top_cities": O.TOP_CITIES_SQL,
    "top_states": O.TOP_STATES_SQL,
    "delivery_performance": O.DELIVERY_PERFORMANCE_SQL,
    "fastest_cities": O.FASTEST_CITIES_SQL,
    "delivery_distribution": O.DELIVERY_DISTRIBUTION_SQL,
    "returns_by_category": O.RETURNS_BY_CATEGORY_SQL,
    "returns_by_price_segment": O.RETURNS_BY_PRICE_SEGMENT_SQL,
    "payment_trend": O.PAYMENT_TREND_SQL,
    "top_payment_shares": O.TOP_PAYMENT_SHARES_SQL,
    "digital_payment_adoption": O.DIGITAL_PAYMENT_ADOPTION_SQL,
    "payment_revenue": O.PAYMENT_REVENUE_SQL,
    "free_vs_paid_delivery": O.FREE_VS_PAID_DELIVERY_SQL,
    "delivery_distribution_30": O.DELIVERY_DISTRIBUTION_30_SQL,
    "returns_by_category_contains": O.RETURNS_BY_CATEGORY_CONTAINS_SQL,
    "payment_leaders_by_orders": O.PAYMENT_LEADERS_BY_ORDERS_SQL,
    "rfm_quantile_segments_inverted": U.RFM_QUANTILE_SEGMENTS_INVERTED_SQL,
    "cohort_retention": U.COHORT_RETENTION_SQL,
    "customer_profiles": U.CUSTOMER_PROFILES_SQL,
    "product_sales_report": P.PRODUCT_SALES_REPORT_SQL,
    "price_against_catalog": P.PRICE_AGAINST_CATALOG_SQL,
    "dashboard_filter_cube": cube.FILTER_CUBE_SQL,
    "segment_migration": U.SEGMENT_MIGRATION_SQL,
    "link_unknown_products": P.LINK_UNKNOWN_PRODUCTS_SQL,
}

# Queries over the landing tables alone.
_RAW_QUERIES = {
}


def duckdb_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement over the landing tables."""
    out = {}
    for name, body in _STEP_QUERIES.items():
        out[name] = "WITH " + CLEAN_STEPS_SQL + body
    for name, body in _CLEAN_QUERIES.items():
        out[name] = "WITH clean AS (" + CLEAN_TRANSACTIONS_SQL + ") SELECT * FROM (" + body + ")"
    out.update(_RAW_QUERIES)
    return out
