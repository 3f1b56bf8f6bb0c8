"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor kept and works on all of
them. Between stages the documents are written as Parquet and read again, so a
lost executor never costs more than one stage. Rows of one doc_id with
different texts, and rows without doc_id, are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.bpe import encode_documents
from kirana.llm.leaks import leaked_items
from kirana.llm.quality import quality_rules
from kirana.llm.queries import tokenizer_path
from kirana.llm.simhash import simhash_groups
from kirana.llm.suffixes import remove_repeats
from kirana.llm.texts import read_documents
from kirana.session import stored_copy


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each row, and the numbers with the texts, as operators take them.

    The numbers stand in for doc_id, which may be null or repeated. They follow its order (up to
    2 ** 42; rows without doc_id come last) and end in 20 bits of the text's hash, which tell rows of
    one doc_id apart; rows equal in both are one document. The rows are kept whole in one column, so
    that no name among theirs matters.
    """
    text_hash = F.xxhash64("row.text")
    order = F.coalesce(F.col("row.doc_id").cast("long"), F.shiftrightunsigned(text_hash, 23) + F.lit(1 << 42))
    number = F.shiftleft(order, 20).bitwiseOR(text_hash.bitwiseAND(F.lit((1 << 20) - 1)))
    rows = docs.select(F.struct("*").alias("row")).select(number.alias("number"), "row")
    return rows, rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without words among them."""
    rows, texts = numbered(docs)
    kept = quality_rules(texts).where("kept").select(F.col("doc_id").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates. Those without words are one group."""
    rows, texts = numbered(docs)
    firsts = simhash_groups(texts).where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(firsts, "number", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in an earlier row, or earlier in the same one, out of the texts.

    Rows stay even if nothing is left of their text. A column n_chars follows the text; other columns,
    null texts and texts without such passages stay as they are.
    """
    rows, texts = numbered(docs)
    cut = remove_repeats(texts, characters=True).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("number"), F.col("kept").cast("string").alias("text")).dropDuplicates(["number"])
    changed = {"text": F.coalesce("text", "row.text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("text").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast(kind))
    return rows.join(cut, "number", "left").select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, texts = numbered(docs)
    leaks = leaked_items(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("number"))
    return rows.join(leaks.distinct(), "number", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return encode_documents(docs, tokenizer_path()).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality rules", keep_good),
    ("simhash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("bpe encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
