"""Analyses on a hand-built four-order table with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import clean_table, four_orders

from kirana.operators import customers as U
from kirana.operators import enrich as E
from kirana.operators import operations as O
from kirana.operators import products as P
from kirana.operators import revenue as R
from kirana.session import stored_copy


def test_kpis(spark):
    r = R.kpis(four_orders(spark)).collect()[0]
    assert (r["orders"], r["revenue"], r["aov"], r["customers"]) == (4, 600.0, 150.0, 2)


def test_kpis_on_empty_input(spark):
    r = R.kpis(four_orders(spark).limit(0)).collect()
    assert len(r) == 1 and r[0]["orders"] == 0 and r[0]["revenue"] is None and r[0]["member_pct"] is None


def test_revenue_growth_and_forecast(spark):
    rows = R.revenue_growth(four_orders(spark)).collect()
    assert [(r["order_year"], r["revenue"], r["growth_pct"]) for r in rows] == [
        (2023, 100.0, None), (2024, 200.0, 100.0), (2025, 300.0, 50.0)]
    fc = {r["order_year"]: r["value"] for r in R.revenue_forecast(four_orders(spark)).collect()
          if r["kind"] == "forecast"}
    assert fc == pytest.approx({2026: 400.0, 2027: 500.0, 2028: 600.0})


def test_growth_skips_gap_years(spark):
    df = clean_table(spark, [{"order_date": dt.date(2020, 1, 1), "final_amount_inr": 100.0},
                             {"order_date": dt.date(2022, 1, 1), "final_amount_inr": 150.0}])
    rows = R.revenue_growth(df).collect()
    assert [r["growth_pct"] for r in rows] == [None, 50.0]


def test_rfm_metrics_and_rule_segments(spark):
    m = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
         for r in U.rfm_metrics(four_orders(spark)).collect()}
    assert m == {"A": (366, 2, 250.0), "B": (0, 2, 350.0)}
    seg = {r["customer_id"]: (r["total"], r["segment"])
           for r in U.rfm_rule_segments(U.rfm_metrics(four_orders(spark))).collect()}
    assert seg == {"A": (5, "At Risk"), "B": (6, "At Risk")}


def test_cohorts(spark):
    clv = {r["cohort"]: (r["customers"], r["avg_clv"]) for r in U.cohort_clv(four_orders(spark)).collect()}
    assert clv == {2023: (1, 250.0), 2024: (1, 350.0)}
    ov = {r["cohort"]: r["avg_order"] for r in U.cohort_order_value(four_orders(spark)).collect()}
    assert ov == {2023: 125.0, 2024: 175.0}


def test_return_rate_counts_exact_status_only(spark):
    r = R.health_gauges(four_orders(spark)).collect()[0]
    assert r["return_rate"] == 25.0
    by_cat = O.returns_by_category(four_orders(spark)).collect()[0]
    assert (by_cat["total"], by_cat["returned"], by_cat["rate"]) == (4, 1, 25.0)


def test_band_edges(spark):
    df = clean_table(spark, [{"original_price_inr": p, "final_amount_inr": p} for p in (0.0, 500.0, 500.01, -3.0)])
    bands = [r["price_band"] for r in P.bucketize(df).orderBy("transaction_id").collect()]
    assert bands == [None, "<500", "500-1K", None]
    tiers = [r["spending_tier"] for r in E.assign_spending_tier(df).orderBy("transaction_id").collect()]
    assert tiers == ["Budget", "Mid-range", "Mid-range", "Budget"]


def test_quintile_fallback_sizes_differ_from_ntile(spark):
    # Seven customers with repeated frequencies force the rank fallback.
    metrics = spark.createDataFrame([(f"C{i}", 1) for i in range(5)] + [("C5", 2), ("C6", 3)],
                                    "customer_id string, frequency long")
    bins = sorted(r["b"] for r in U.quantile_bins(metrics, "frequency", "b").collect())
    # k = 3 distinct values: bin = max(1, ceil((r - 1) * 3 / 6)).
    assert bins == [1, 1, 1, 2, 2, 3, 3]


def test_quintile_distinct_edges(spark):
    metrics = spark.createDataFrame([(f"C{i}", float(i)) for i in range(10)], "customer_id string, monetary double")
    bins = {r["customer_id"]: r["b"] for r in U.quantile_bins(metrics, "monetary", "b").collect()}
    assert [bins[f"C{i}"] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_brands_bought_by_the_same_customers(spark):
    bought = [("A", "x"), ("A", "x"), ("A", "y"), ("B", "x"), ("B", "y"), ("C", "x"), ("D", None), (None, "y"), ("C", "z")]
    rows = P.brand_cross_sell(clean_table(spark, [{"customer_id": c, "brand": b} for c, b in bought])).collect()
    assert {tuple(r) for r in rows} == {("x", "y", 2, 3, 2, 4 / 3), ("x", "z", 1, 3, 1, 4 / 3)}


def test_stored_copy_of_an_empty_partitioned_table(spark):
    empty = stored_copy(four_orders(spark).limit(0), "empty", partition_by="order_year")
    assert empty.count() == 0 and empty.columns == four_orders(spark).columns


def test_zero_filled_lifecycle_and_shares(spark):
    rows = P.category_lifecycle(four_orders(spark)).collect()
    assert {(r["order_year"], r["revenue"]) for r in rows} == {(2023, 100.0), (2024, 200.0), (2025, 300.0)}
    share = O.top_payment_shares(four_orders(spark)).collect()
    assert all(r["share"] == 100.0 for r in share)


def test_sample_is_repeatable_and_exact_size(spark):
    df = clean_table(spark, [{"final_amount_inr": float(i)} for i in range(50)])
    a = [r["transaction_id"] for r in E.sample_rows(df, 10).collect()]
    b = [r["transaction_id"] for r in E.sample_rows(df.repartition(5), 10).collect()]
    assert a == b and len(set(a)) == 10
    assert E.sample_rows(df, 500).count() == 50
