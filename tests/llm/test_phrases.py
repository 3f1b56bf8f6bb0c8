"""Collocations equal those counted phrase by phrase."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from kirana.llm.phrases import collocations
from kirana.llm.texts import read_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, most_words=3, least_count=10, top=2000):
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    often = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least_count}
    covered = set()
    for (lang, phrase), longer in often.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                if 100 * longer >= 50 * counts[lang, phrase[i:i + n]]:
                    covered.add((lang, phrase[i:i + n]))
    found = {lang: [] for lang in words_of}
    for (lang, phrase), a in often.items():
        if (lang, phrase) not in covered:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(phrase).encode(), parts[k]))
    return {(lang, rank, phrase.decode(), -a, *parts, words_of[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, parts) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_collocations_of_whole_tables(spark, data_root, table):
    docs = read_documents(spark, os.path.join(data_root, table))
    assert set(map(tuple, collocations(docs).collect())) == expected(docs.select("lang", "text").collect())


def test_odd_texts_and_longer_phrases(spark):
    rows = [("en", "New York City, new york city! NEW YORK"), ("en", None), ("en", ""), (None, "a b a b a b"),
            ("en", "x " * 5000), ("de", "Über den Wolken Über den Wolken"), ("en", ".;,"), ("en", "city of new york city hall"),
            *[("fr", "un deux trois quatre cinq")] * 3]
    docs = spark.createDataFrame([(lang, text, "clash", i) for i, (lang, text) in enumerate(rows)],
                                 "lang string, text string, phrase string, count int")
    for most_words in (2, 3, 4):
        got = collocations(docs, most_words, least_count=2, top=3).collect()
        assert set(map(tuple, got)) == expected(rows, most_words, 2, 3)
    assert collocations(docs.limit(0)).count() == 0
