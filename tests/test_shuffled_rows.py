"""Cleaning shuffles only the rows that share an id or a bulk-order key with another."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kirana.operators import dedup
from kirana.plans import clean
from kirana.session import stored_copy


def _orders(spark):
    """Made-up orders: ids 0 to 4 and null arrive twice, and orders 10 to 12 are the same purchase."""
    rows = [(str(i), f"c{i}", None, 1.0 * i, i) for i in range(2000)]
    rows += [(str(i), f"c{i}", None, 1.0 * i, 5000 + i) for i in range(5)] + [(None, "n", "p", None, 1), (None, "m", "p", None, 0)]
    rows += [(f"b{i}", "c10", None, 10.0, 0) for i in range(2)]
    return stored_copy(spark.createDataFrame(
        rows, "transaction_id string, customer_id string, product_id string, final_amount_inr double, src_row long"), "orders")


@pytest.mark.parametrize("most", [dedup.MOST_SENT, 2])
def test_same_rows_with_few_and_many_repeats(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "MOST_SENT", most)
    orders = _orders(spark)
    firsts = dedup.keep_first_stored(orders, ["transaction_id"])
    assert sorted(firsts.collect(), key=str) == sorted(dedup.keep_first(orders, ["transaction_id"]).collect(), key=str)
    assert firsts.where("transaction_id is null").first()["customer_id"] == "m"
    flagged = dedup.flag_bulk_orders(firsts)
    assert flagged.count() == 2003
    assert {r[0] for r in flagged.where("is_bulk_order").select("transaction_id").collect()} == {"10", "b0", "b1"}


def test_rows_without_an_equal_are_not_shuffled(spark):
    orders = _orders(spark)
    for job in (lambda df: dedup.keep_first_stored(df, ["transaction_id"]), dedup.flag_bulk_orders):
        out = job(orders)
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftAnti" in plan.split("LeftSemi")[0]
        assert "Exchange hashpartitioning" not in plan.split("LeftSemi")[0].split("LeftAnti")[1].split("BroadcastExchange")[0]


def test_cleaning_copies_only_orders_that_share_an_id(spark, monkeypatch):
    # made-up orders: 0 and null are sent twice unchanged, 1 is sent again with another amount
    rows = [(str(i), f"c{i}", "2024-05-01", 10.0 * i, i) for i in range(100)] + [(None, "n", "2024-05-01", 5.0, 200)]
    rows += [("0", "c0", "2024-05-01", 0.0, 300), (None, "n", "2024-05-01", 5.0, 301), ("1", "c1", "2024-05-01", 7.0, 302)]
    raw = spark.createDataFrame(rows, "transaction_id string, customer_id string, order_date string, final_amount_inr double, src_row long")
    aliases = spark.createDataFrame([("city", "bombay", "Mumbai", 1)], "domain string, alias string, canonical string, priority int")
    stored = {}

    def noted(df, name, *args, **kwargs):
        copy = stored_copy(df, name, *args, **kwargs)
        stored[name] = copy.count()
        return copy

    monkeypatch.setattr(clean, "stored_copy", noted)
    run = clean.clean_transactions_run(raw, aliases)
    assert stored.pop("parsed") == 104 and max(stored.values()) == 3
    assert {r["transaction_id"]: r["final_amount_inr"] for r in run.clean.collect()} == {r[0]: r[3] for r in rows[:101]}
    counts = {r["metric"]: r["value"] for r in run.report().where("step = 'duplicates'").collect()}
    assert (counts["exact_removed"], counts["txnid_removed"], counts["final_rows"]) == (2, 1, 101)
