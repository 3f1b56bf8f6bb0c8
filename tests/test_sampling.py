"""Sampling queries against a brute-force selection over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kirana.operators.enrich import sample_rows
from kirana.plans import run
from kirana.plans.inputs import clean_rows


def test_sample_is_the_smallest_hashes(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = clean_rows(spark, folder)
    keyed = clean.select("transaction_id", F.xxhash64(F.lit(42), F.col("transaction_id")).alias("h")).collect()
    expect = [r["transaction_id"] for r in sorted(keyed, key=lambda r: (r["h"], r["transaction_id"]))[:2500]]
    got = [r["transaction_id"] for r in sample_rows(clean, 2500, 42).collect()]
    assert sorted(got) == sorted(expect) and len(set(got)) == 2500
    other = {r["transaction_id"] for r in sample_rows(clean, 2500, 7).collect()}
    assert other != set(got)


def test_scatter_rows_drop_nulls_after_sampling(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sample = {r["transaction_id"]: r for r in run.run_sample_rows(spark, folder).collect()}
    scatter = {r["transaction_id"]: r for r in run.run_rating_vs_delivery(spark, folder).collect()}
    kept = {k for k, r in sample.items() if r["delivery_days"] is not None and r["customer_rating"] is not None}
    assert set(scatter) == kept
    for k, r in scatter.items():
        assert (r["delivery_days"], r["customer_rating"], r["category"]) == (
            sample[k]["delivery_days"], sample[k]["customer_rating"], sample[k]["category"])
