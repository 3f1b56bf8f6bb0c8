"""Duplicates and price repair on hand-built rows."""

from __future__ import annotations

import datetime as dt

from helpers import ALIASES, BASE_TIME, alias_table, raw_rows
from pyspark.sql import functions as F

from kirana.operators.dedup import drop_exact_duplicates, flag_bulk_orders, keep_first
from kirana.operators.outliers import fix_decimal_shift, replace_price_outliers
from kirana.plans.clean import clean_transactions_run


def _row(i, tid, amount, minutes, **kw):
    base = {"transaction_id": tid, "customer_id": "C1", "product_id": "P1", "order_date": "2024-02-01",
            "final_amount_inr": amount, "original_price_inr": "500", "category": "Books",
            "src_row": i, "loaded_at": BASE_TIME + dt.timedelta(minutes=minutes)}
    base.update(kw)
    return base


def test_duplicate_steps_and_bulk_flags(spark):
    rows = [
        _row(0, "T1", 100.0, 0),           # original
        _row(1, "T1", 100.0, 5),           # exact copy arriving later
        _row(2, "T1", 120.0, 9),           # same id, another amount
        _row(3, "T2", 100.0, 7),           # same order under a new id
        _row(4, "T9", 55.0, 1, customer_id="C2"),
    ]
    run = clean_transactions_run(raw_rows(spark, rows), alias_table(spark, ALIASES))
    clean = {r["transaction_id"]: r for r in run.clean.collect()}
    assert sorted(clean) == ["T1", "T2", "T9"]
    assert clean["T1"]["final_amount_inr"] == 100.0 and clean["T1"]["src_row"] == 0
    assert clean["T1"]["is_bulk_order"] and clean["T2"]["is_bulk_order"] and not clean["T9"]["is_bulk_order"]
    report = {(r["step"], r["metric"]): r["value"] for r in run.report().collect()}
    assert report[("duplicates", "before")] == 5
    assert report[("duplicates", "exact_removed")] == 1
    assert report[("duplicates", "txnid_removed")] == 1
    assert report[("duplicates", "bulk_orders_flagged")] == 2
    assert report[("duplicates", "final_rows")] == 3


def test_exact_duplicates_keep_earliest_and_nulls_match(spark):
    rows = [_row(0, "T1", None, 3), _row(1, "T1", None, 1), _row(2, "T1", 10.0, 2)]
    df = raw_rows(spark, rows)
    out = drop_exact_duplicates(df).orderBy("src_row").collect()
    assert [r["src_row"] for r in out] == [1, 2]


def test_keep_first_is_partition_independent(spark):
    rows = [_row(i, f"T{i % 3}", float(i), 100 - i) for i in range(30)]
    df = raw_rows(spark, rows)
    a = sorted(tuple(r) for r in keep_first(df, ["transaction_id"]).collect())
    b = sorted(tuple(r) for r in keep_first(df.repartition(7), ["transaction_id"]).collect())
    assert a == b and len(a) == 3
    assert {r["src_row"] for r in keep_first(df, ["transaction_id"]).collect()} == {27, 28, 29}


def test_bulk_flag_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([("a", None, None, None, None), ("b", None, None, None, None),
                                ("c", "C", "P", None, 1.0)],
                               "transaction_id string, customer_id string, product_id string, order_date date, "
                               "final_amount_inr double")
    out = {r["transaction_id"]: r["is_bulk_order"] for r in flag_bulk_orders(df).collect()}
    assert out == {"a": True, "b": True, "c": False}


def test_price_repair_hand_case(spark):
    prices = [90.0, 100.0, 100.0, 110.0, 120.0, 1000.0, 10000.0]
    df = spark.createDataFrame([(f"T{i}", "Books", p) for i, p in enumerate(prices)],
                               "transaction_id string, category string, original_price_inr double")
    shifted = fix_decimal_shift(df)
    got = {r["transaction_id"]: (r["original_price_inr"], r["shifted"]) for r in shifted.collect()}
    assert got["T6"] == (100.0, True) and got["T5"] == (1000.0, False)
    capped = replace_price_outliers(shifted)
    got = {r["transaction_id"]: (r["original_price_inr"], r["capped"]) for r in capped.collect()}
    assert got["T5"] == (100.0, True)
    assert sum(1 for v in got.values() if v[1]) == 1


def test_repair_skips_non_positive_median_and_works_without_category(spark):
    df = spark.createDataFrame([("a", "X", 0.0), ("b", "X", 0.0), ("c", "X", 5000.0)],
                               "transaction_id string, category string, original_price_inr double")
    out = fix_decimal_shift(df).where(F.col("shifted")).count()
    assert out == 0
    one = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 10000.0)],
                                "transaction_id string, original_price_inr double")
    assert fix_decimal_shift(one).where(F.col("shifted")).count() == 1
