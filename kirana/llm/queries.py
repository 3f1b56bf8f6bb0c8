"""One job for each operator over the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns one row per document or page, or per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.bpe import encode_documents
from kirana.llm.leaks import leaked_items
from kirana.llm.lines import repeated_units
from kirana.llm.mixing import mix_sources, words_taken
from kirana.llm.phrases import collocations
from kirana.llm.quality import quality_rules
from kirana.llm.shards import kd_tree_shards
from kirana.llm.simhash import simhash_groups
from kirana.llm.suffix_tree import score_documents
from kirana.llm.suffixes import remove_repeats
from kirana.llm.texts import read_documents
from kirana.llm.toxicity import toxicity_scores
from kirana.llm.urls import filter_urls

#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]
TOXIC_FROM = 0.3
SHARDS = 16
#: Weights of the sources of a mix, in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group."""
    groups = simhash_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text under a suffix tree learnt from six sevenths of the documents."""
    return score_documents(read_documents(spark, folder), held_out=fold(7) == 2)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text repeats 100 bytes from earlier in the corpus, and a digest of the rest."""
    sizes = F.transform("spans", lambda span: span["end"] - span["start"])
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of lines to remove since they occur earlier in the corpus, with their places."""
    return repeated_units(read_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each text's token ids, and a digest of the text decoded from them."""
    encoded = encode_documents(read_documents(spark, folder), tokenizer_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, edited or not."""
    return leaked_items(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's probability of being toxic, learnt from three quarters of the labels."""
    scores = toxicity_scores(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"),
                             learn_from=fold(4) != 2)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; shards have near equal bytes."""
    return kd_tree_shards(read_documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each text, and whether it is kept."""
    return quality_rules(read_documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that belong together most, 2,000 for each language."""
    return collocations(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    mix = mix_sources(read_documents(spark, folder), SOURCE_WEIGHTS)
    return words_taken(mix).select("doc_id", "size", "source_size", "target", "taken")
