"""Forecasts keep their bounds, and rest only on what was sold before."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kirana.operators.forecast import category_demand, repurchase_chances, suggested_products
from kirana.plans.inputs import dated_rows

START = dt.date(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def dated(spark, folder):
    return dated_rows(spark, folder)


def changed_later(dated):
    """The same rows with other amounts and customers from START on."""
    later = F.col("order_date") >= F.lit(START)
    return dated.withColumns({"final_amount_inr": F.when(later, F.lit(1e9)).otherwise(F.col("final_amount_inr")),
                              "customer_id": F.when(later, F.lit("someone else")).otherwise(F.col("customer_id"))})


def test_category_demand(dated):
    sold = defaultdict(float)
    for r in dated.select("category", "order_date", "final_amount_inr").collect():
        sold[r["category"], r["order_date"].replace(day=1)] += r["final_amount_inr"] or 0
    rows = category_demand(dated, START).collect()
    months = [START.replace(month=m) for m in range(1, 13)]
    assert Counter((r["category"], r["month"]) for r in rows) == Counter(
        (category, month) for category in {c for c, month in sold if month < START} for month in months)
    off = last_off = 0.0
    for r in rows:
        assert r["forecast"] >= 0 and r["actual"] == pytest.approx(sold.get((r["category"], r["month"]), 0.0))
        off += abs(r["forecast"] - r["actual"])
        last_off += abs(sold.get((r["category"], r["month"].replace(year=2024)), 0.0) - r["actual"])
    assert off <= last_off
    again = {(r["category"], r["month"]): r["forecast"] for r in category_demand(changed_later(dated), START).collect()}
    assert again == pytest.approx({(r["category"], r["month"]): r["forecast"] for r in rows})


def test_repurchase_chances(dated):
    days = defaultdict(list)
    for r in dated.select("customer_id", "order_date").collect():
        days[r["customer_id"]].append(r["order_date"])
    rows = {r["customer_id"]: r for r in repurchase_chances(dated, START).collect()}
    assert set(rows) == {c for c, own in days.items() if min(own) < START}
    assert all(r["returned"] == any(START <= day < START.replace(year=2026) for day in days[c]) for c, r in rows.items())
    assert all(0 <= r["probability"] <= 1 for r in rows.values())
    before = [own for own in days.values() if min(own) < START.replace(year=2024)]
    share = sum(any(day.year == 2024 for day in own) for own in before) / len(before)
    if len(rows) >= 1000:
        assert sum((r["probability"] - r["returned"]) ** 2 for r in rows.values()) < sum(
            (share - r["returned"]) ** 2 for r in rows.values())
    again = {r["customer_id"]: r["probability"] for r in repurchase_chances(changed_later(dated), START).collect()}
    assert again == pytest.approx({c: r["probability"] for c, r in rows.items()})


def test_without_orders(dated):
    none = dated.limit(0)
    assert category_demand(none, START).count() == repurchase_chances(none, START).count() == 0
    assert suggested_products(none, none.select("product_id"), START).count() == 0
