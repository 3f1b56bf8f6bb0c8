"""The corpus pipeline on tables with odd rows and columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, cut int, n_chars int, number string, row int, kept string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, words(1, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run_stages(spark, docs, folder):
    import corpus_pipeline
    from kirana.session import stored_copy

    kept = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stored_copy(stage(spark, docs, folder), "stage")
        kept.append(docs)
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == before
    return kept


def test_each_row_counts_for_itself(spark, folder):
    passage = words(2, 60)
    texts = [(1, words(3, 200)), (1, words(4, 200) + "\n" + passage), (None, words(5, 200) + "\n" + passage),
             (None, words(6, 200)), (7, words(6, 200)), (8, words(7, 50) + " " + words(1, 40) + " " + words(8, 50)),
             (9, None), (10, ""), (11, "too short")]
    rows = [(i, text, 5, len(text or ""), "clash", 3, None) for i, text in texts]
    # of a copy without doc_id and one with it, the latter comes first and stays
    good, single, cut, clean, encoded = run_stages(spark, spark.createDataFrame(rows, SCHEMA).coalesce(1), folder)
    assert good.count() == 6 and single.count() == 5
    assert sorted((r["doc_id"] or 0, r["n_chars"] == len(r["text"]), passage in r["text"], r["cut"]) for r in cut.collect()) == [
        (0, True, False, 5), (1, True, False, 5), (1, True, True, 5), (7, True, False, 5), (8, True, False, 5)]
    assert sorted(r["doc_id"] or 0 for r in clean.collect()) == [0, 1, 1, 7] and encoded.count() == 4


def test_no_documents(spark, folder):
    assert all(docs.count() == 0 for docs in run_stages(spark, spark.createDataFrame([], SCHEMA), folder))
