"""The suffix tree holds every context that is seen often enough, with every word after it."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kirana.llm import suffix_tree


def scores_by_hand(texts: dict[int, str], held_out: set[int], depth: int) -> dict[int, float]:
    """The same model in plain Python, with the whole tree in one dictionary."""
    tokens = {i: (*text.lower().split(), "") for i, text in texts.items()}
    words = Counter(x for i, own in tokens.items() if i not in held_out for x in own)
    total, after = sum(words.values()), defaultdict(Counter)
    for i, own in tokens.items():
        for end in range(len(own)) if i not in held_out else ():
            for size in range(1, min(depth, end) + 1):
                after[own[end - size:end]][own[end]] += 1

    def probability(context: tuple, word: str) -> float:
        if not context:
            return (words[word] + 1) / (total + len(words) + 1)
        above, own = probability(context[1:], word), after[context]
        if not stays(context):
            return above
        return (own[word] + len(own) * above) / (own.total() + len(own))

    known = {(): True}

    def stays(context: tuple) -> bool:
        if context not in known:
            own = after[context]
            size = own.total()
            known[context] = size >= suffix_tree.SEEN and stays(context[1:]) and sum(
                n / size * math.log(n / size / probability(context[1:], word)) for word, n in own.items()
            ) - len(own) / (2 * size) >= suffix_tree.DIVERGENCE
        return known[context]

    return {i: sum(math.log10(probability(own[max(0, end - depth):end], own[end])) for end in range(len(own)))
            for i, own in tokens.items()}


@pytest.mark.parametrize("part_tokens", [suffix_tree.PART_TOKENS, 1000])
def test_scores_equal_those_of_the_whole_tree(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(suffix_tree, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(suffix_tree, "BLOCK_ROWS", 50)
    r = random.Random(3)
    # made-up words: a few are very frequent, and of 600 rare ones each has words of its own after it
    texts = {i: " ".join(x for _ in range(60) for n in [r.randrange(600)]
                         for x in (f"w{n}", f"W{n}x{r.randrange(3)}", r.choice(["the", "of"]))) for i in range(500)}
    held_out = {i for i in texts if i % 5 == 0}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in suffix_tree.score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    expected = scores_by_hand(texts, held_out, suffix_tree.DEPTH)
    assert found == pytest.approx(expected, rel=1e-6)
