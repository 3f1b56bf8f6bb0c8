"""Physical plans: no Python in the row path, filters reach the scan."""

from __future__ import annotations

import os
from kirana.plans.clean import clean_transactions_run
from kirana.sources import read_alias_map, read_txn_raw


def _plan(df) -> str:
    """The physical plan after execution (the final adaptive plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    run = clean_transactions_run(read_txn_raw(spark, folder), read_alias_map(spark, folder))
    plan = _plan(run.clean)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_keep_first_uses_partial_limit(spark, data_root):
    from kirana.operators.dedup import keep_first

    raw = read_txn_raw(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(keep_first(raw, ["transaction_id"]))
    assert "WindowGroupLimit" in plan
