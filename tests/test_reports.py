"""Composite reports carry the same figures as the single analyses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from kirana.operators import revenue as R
from kirana.plans import reports
from kirana.plans.inputs import clean_rows
from kirana.session import stored_copy


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_rows(spark, os.path.join(data_root, "sf0.001"))


def _sections(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["section"], []).append(json.loads(r["row_json"]))
    return out


def test_executive_summary(clean):
    s = _sections(reports.executive_summary(clean, [1, 7, 8, 10, 11]))
    assert set(s) == {"kpis", "yearly_revenue", "category_share", "month_profile", "payment_revenue"}
    assert s["kpis"][0]["orders"] == R.kpis(clean).collect()[0]["orders"]
    assert len(s["category_share"]) <= 6 and len(s["payment_revenue"]) <= 6
    assert sum(r["revenue_share"] for r in s["category_share"]) == pytest.approx(100.0)


def test_dashboard_page_uses_the_filter(clean):
    s = _sections(reports.dashboard_session(clean, [1, 7, 8, 10, 11], "revenue", 2020, 2021))
    years = {r["order_year"] for r in s["quarterly_revenue"]}
    assert years <= {2020, 2021}
    with pytest.raises(ValueError):
        reports.dashboard_session(clean, [], "nope")


def test_refresh_stores_every_table(spark, clean, scratch):
    out = reports.refresh_analytics(spark, clean, [1, 7, 8, 10, 11], scratch).collect()
    assert len(out) >= 40
    for r in out:
        assert spark.read.parquet(r["path"]).count() == r["rows"]


def test_segments_are_made_from_the_stored_metrics(spark, clean, scratch, monkeypatch):
    class Seen(Exception):
        pass

    def segments(metrics):
        raise Seen(metrics.inputFiles())

    monkeypatch.setattr(reports.U, "rfm_quantile_segments", segments)
    with pytest.raises(Seen) as seen:
        reports.refresh_analytics(spark, clean, [1], scratch)
    assert seen.value.args[0] and all("/rfm_metrics/" in path for path in seen.value.args[0])


def test_a_page_reads_stored_rows_without_copying_them(spark, monkeypatch):
    # made-up orders
    rows = [(f"c{i % 3}", 2019 + i % 4, dt.date(2019 + i % 4, 5, 1), 10.0 * i, 4.0, i % 2 == 0, "26-35", "Budget", "Books") for i in range(12)]
    clean = stored_copy(spark.createDataFrame(
        rows, "customer_id string, order_year int, order_date date, final_amount_inr double, customer_rating double, "
        "is_prime_member boolean, age_group string, customer_spending_tier string, category string"), "orders", "order_year")

    def copied(df, name, *args, **kwargs):
        raise AssertionError(f"{name} was copied")

    monkeypatch.setattr(reports, "stored_copy", copied)
    page = {(r["chart"], r["key1"], r["measure"]): r["value"]
            for r in reports.dashboard_page(clean, [], "customers", 2020, 2021).where("key2 is null").collect()}
    wanted = [r for r in rows if 2020 <= r[1] <= 2021]
    assert page["tier_revenue", "Budget", "orders"] == len(wanted) == 6
    assert page["age_behavior", "26-35", "revenue"] == sum(r[3] for r in wanted)
