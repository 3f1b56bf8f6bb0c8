"""Distributed statistics against direct computation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kirana.operators import stats as S


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abcd"), float(rnd.randint(0, 300)) if rnd.random() > 0.05 else None)
            for _ in range(3000)]
    # One hot group holding a third of the rows, with many repeats.
    rows += [("hot", float(rnd.choice([1, 2, 2, 3]))) for _ in range(1500)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_grouped(values):
    rows, df = values
    out = {r["g"]: r for r in S.exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.92, 1.0], "g").collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        want = np.quantile(vals, [0.0, 0.25, 0.5, 0.92, 1.0])
        got = [out[g][f"q{i}"] for i in range(5)]
        assert got == pytest.approx(list(want))
        assert out[g]["n"] == len(vals)


def test_exact_quantiles_global_and_empty(values, spark):
    rows, df = values
    r = S.exact_quantiles(df, "v", [0.5, 0.95]).collect()[0]
    vals = [v for _, v in rows if v is not None]
    assert [r["q0"], r["q1"]] == pytest.approx(list(np.quantile(vals, [0.5, 0.95])))
    empty = S.exact_quantiles(df.where("v < 0"), "v", [0.5]).collect()
    assert len(empty) == 1 and empty[0]["q0"] is None and empty[0]["n"] == 0


def test_a_null_group_has_quantiles(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 7.0), ("a", 1.0), ("b", None)], "g string, v double")
    assert {r["g"]: r["q0"] for r in S.exact_quantiles(df, "v", [0.5], "g").collect()} == {None: 6.0, "a": 1.0}


def test_global_rank_matches_sort(spark, values):
    rows, df = values
    ids = spark.createDataFrame([(f"c{i:04d}", v) for i, (_, v) in enumerate(rows) if v is not None],
                                "cid string, v double")
    ranked = {r["cid"]: r["rank"] for r in S.global_rank(ids, ["v", "cid"]).collect()}
    expect = sorted(((v, f"c{i:04d}") for i, (_, v) in enumerate(rows) if v is not None))
    assert [ranked[c] for _, c in expect] == list(range(1, len(expect) + 1))


def test_capped_histogram_counts_everything(spark, values):
    rows, df = values
    h = S.capped_histogram(df, "v", 40, 0.95).collect()
    assert len(h) == 40 and sum(r["count"] for r in h) == sum(1 for _, v in rows if v is not None)
    assert h[-1]["upper"] == pytest.approx(np.quantile([v for _, v in rows if v is not None], 0.95))
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    one = S.capped_histogram(const, "v", 40, 0.95).collect()
    assert len(one) == 1 and one[0]["count"] == 2


def test_box_stats(spark, values):
    rows, df = values
    out = {r["g"]: r for r in S.box_stats(df, "v", "g").collect()}
    for g in ("a", "hot"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        inside = vals[(vals >= q1 - 1.5 * iqr) & (vals <= q3 + 1.5 * iqr)]
        r = out[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["whisker_low"] == inside.min() and r["whisker_high"] == inside.max()
        assert r["outliers"] == len(vals) - len(inside)
