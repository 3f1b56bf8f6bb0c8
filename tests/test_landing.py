"""Landing files that change, differ in their columns or bring many labels."""

from __future__ import annotations

import os
from random import Random

import pytest
from pyspark.sql import functions as F

from kirana.functions.aliases import AliasDictionary, canonicalize, clean_city_value
from kirana.operators.customers import age_category_mix
from kirana.operators.products import category_correlation
from kirana.plans import run
from kirana.plans.storage import growing_folder
from kirana.sources import read_alias_map, read_txn_raw
from kirana.sources.tables import read_raw_csv


@pytest.fixture()
def landing(spark, data_root, scratch):
    """A folder with the alias table, and a function that lands order lines there."""
    source = os.path.join(data_root, "sf0.001")
    read_alias_map(spark, source).write.parquet(os.path.join(scratch, "alias_map.parquet"))
    rows = read_txn_raw(spark, source).where("src_file < 'landing/2017'")

    def land(df, mode="append"):
        df.write.mode(mode).parquet(os.path.join(scratch, "txn_raw.parquet"))

    return scratch, rows, land


def test_newly_landed_rows_count_in_the_same_session(spark, landing):
    folder, rows, land = landing
    land(rows.where("src_file < 'landing/2016'"))
    before = run.run_kpis(spark, folder).first()["orders"]
    land(rows.where("src_file >= 'landing/2016'"))
    assert run.run_kpis(spark, folder).first()["orders"] > before


def test_extra_columns_stay_and_a_missing_amount_is_derived(spark, landing):
    folder, rows, land = landing
    land(rows.drop("final_amount_inr", "brand").withColumn("note", F.lit("kept")))
    clean = run.run_clean_transactions(spark, folder)
    assert "brand" not in clean.columns
    assert clean.where("note = 'kept' and final_amount_inr is not null").count() == clean.count() > 0
    assert run.run_derive_amounts(spark, folder).where("final_amount_inr is null").count() == 0


def test_stored_rows_are_kept_while_files_are_added_and_dropped_when_one_is_replaced(spark, landing):
    folder, rows, land = landing
    land(rows.limit(5))
    first = growing_folder(spark, "job", folder, "txn_raw")
    land(rows.limit(7))
    assert growing_folder(spark, "job", folder, "txn_raw") == first
    land(rows.limit(9), "overwrite")
    assert growing_folder(spark, "job", folder, "txn_raw") != first


def test_six_thousand_aliases(spark):
    cities = AliasDictionary.from_rows("city", [(f"town {i:04d}", f"City {i:04d}", i) for i in range(6000)])
    df = spark.createDataFrame([("Town 5999",), ("old town 0042 east",), ("nowhere",), (None,)], "city string")
    value, changed = clean_city_value(F.col("city"), cities)
    assert [tuple(r) for r in df.select(value, changed).collect()] == [
        ("City 5999", True), ("City 0042", True), ("Nowhere", False), ("Unknown", False)]


def test_aliases_match_as_a_scan_of_the_whole_list_does(spark):
    # short made-up spellings, so that aliases overlap, nest and repeat
    random = Random(7)
    spell = lambda least, most: "".join(random.choices("abé ", k=random.randint(least, most)))
    aliases = AliasDictionary.from_rows("city", [(spell(2, 6), f"City {i}", random.randrange(50)) for i in range(300)])
    texts = [None, "", *(spell(0, 9) for _ in range(2000))]

    def scan(text):
        if text is None:
            return None, None
        exact = [(name, "exact") for alias, name in aliases.entries if alias == text]
        return (exact + [(name, "substring") for alias, name in aliases.entries if alias in text] + [(None, None)])[0]

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = df.select("text", *canonicalize(F.col("text"), aliases)).collect()
    assert [tuple(row) for row in rows] == [(text, *scan(text)) for text in texts]
    exact = df.select("text", *canonicalize(F.col("text"), aliases, substring=False)).collect()
    assert [tuple(row) for row in exact] == [(text, *(scan(text) if scan(text)[1] == "exact" else (None, None))) for text in texts]


def test_fifteen_hundred_categories(spark):
    # Category 0 sells in both years, each other one in a single year.
    clean = spark.range(1500).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("category"), F.lit("18-25").alias("age_group"),
        (F.lit(2020) + F.col("id") % 2).cast("int").alias("order_year"), F.lit(10.0).alias("final_amount_inr"))
    clean = clean.unionByName(clean.where("category = 'c0'").withColumn("order_year", F.lit(2021)))
    pairs = category_correlation(clean)
    assert pairs.count() == 1500 ** 2
    some = {(r[0], r[1]): r[2] for r in pairs.where("category_a in ('c0', 'c1') and category_b in ('c1', 'c2', 'c3')").collect()}
    assert some[("c0", "c1")] is None
    assert [some[("c1", other)] for other in ("c1", "c2", "c3")] == pytest.approx([1, -1, 1])
    assert age_category_mix(clean).count() == 1500


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('transaction_id,customer_id,product_name\nT1,C1,"two\nlines, ""quoted"""\nT2,C2,\n')
    (tmp_path / "b.csv").write_text("customer_id,note,transaction_id\nC3, padded ,T3\n")
    rows = read_raw_csv(spark, str(tmp_path)).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["customer_id"], r["product_name"], r["note"], r["src_row"]) for r in rows] == [
        ("T1", "C1", 'two\nlines, "quoted"', None, 1), ("T2", "C2", None, None, 2), ("T3", "C3", None, " padded ", 1)]
    assert [os.path.basename(r["src_file"]) for r in rows] == ["a.csv", "a.csv", "b.csv"]


def test_csv_records_are_numbered_where_they_are(spark, tmp_path):
    (tmp_path / "a.csv").write_text("transaction_id\nt1\nt2\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without size estimates, as for tables whose estimates are large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = read_raw_csv(spark, str(tmp_path))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r["transaction_id"], r["src_row"]) for r in rows.collect()) == [("t1", 1), ("t2", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
