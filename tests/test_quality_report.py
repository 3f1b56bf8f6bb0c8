"""The quality report agrees with the per-step checks and adds up."""

from __future__ import annotations

import os

from compare import duckdb_connection

from kirana.plans.clean import CLEAN_STEPS_SQL, CLEAN_TRANSACTIONS_SQL
from kirana.plans.inputs import cleaning_run
from kirana.operators import cleaning as K

STEPS = {"dates": K.CLEAN_DATES_SQL, "prices": K.CLEAN_PRICES_SQL, "ratings": K.CLEAN_RATINGS_SQL,
         "delivery": K.CLEAN_DELIVERY_DAYS_SQL}


def test_report_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    report = {(r["step"], r["metric"]): r["value"] for r in cleaning_run(spark, folder).report().collect()}
    con = duckdb_connection(folder)
    for step, sql in STEPS.items():
        counts = dict(con.sql(f"WITH {CLEAN_STEPS_SQL} SELECT status, count(*) FROM ({sql}) GROUP BY 1").fetchall())
        total = report[(step, "total")]
        statuses = {m: v for (s, m), v in report.items()
                    if s == step and m not in ("total", "fill_value", "modal_date")
                    and not m.endswith("_filled") and m != "filled_with_modal"}
        assert sum(statuses.values()) == total
        assert {k: v for k, v in statuses.items() if v} == {k: float(v) for k, v in counts.items()}
    raw_rows = con.sql("SELECT count(*) FROM txn_raw").fetchall()[0][0]
    final = con.sql(f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}) "
                    "SELECT count(*) FROM clean").fetchall()[0][0]
    assert report[("duplicates", "before")] == raw_rows
    assert report[("duplicates", "final_rows")] == final
    assert (report[("duplicates", "exact_removed")] + report[("duplicates", "txnid_removed")]
            == raw_rows - final)
    assert report[("outliers", "total_corrected")] == (report[("outliers", "decimal_shift_corrected")]
                                                       + report[("outliers", "extreme_capped")])


def test_report_form(spark, data_root):
    rows = cleaning_run(spark, os.path.join(data_root, "odd")).report().collect()
    assert all((r["value"] is None) != (r["text_value"] is None) for r in rows)
    columns = {(r["step"], r["column_name"]) for r in rows}
    assert columns == {("dates", "order_date"), ("prices", "original_price_inr"), ("ratings", "product_rating"),
                       ("city", "customer_city"), ("flags", "is_prime_member"), ("flags", "is_prime_eligible"),
                       ("flags", "is_festival_sale"), ("category", "category"), ("delivery", "delivery_days"),
                       ("duplicates", None), ("outliers", "original_price_inr"), ("payment", "payment_method")}
    values = {(r["step"], r["column_name"], r["metric"]): r["value"] for r in rows}
    methods = {metric: v for (step, _, metric), v in values.items() if metric.startswith("distribution:")}
    assert "distribution:Other" in methods and sum(methods.values()) == values["payment", "payment_method", "total"]
    assert len(methods) == values["payment", "payment_method", "unique_after"]
