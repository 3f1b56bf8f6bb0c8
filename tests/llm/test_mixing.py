"""A mix gives each source its target, from whole documents in turn."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kirana.llm.mixing import mix_sources, words_taken

WEIGHTS = [5, 2, 1]


def shared_out(sizes, weights, most):
    """Targets by the rule: share by weight, stop at the limit, share the excess again."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[source] for source in free)
        full = {source for source in free if most * sizes[source] < level * weight[source]}
        if not full:
            return target | {source: level * weight[source] for source in free}
        target |= {source: most * sizes[source] for source in full}
        left -= sum(target[source] for source in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big", "w " * (i % 7 * 40)) for i in range(300)]
    rows += [(1000 + i, "small", "one two three") for i in range(5)]
    rows += [(2000, None, "a long one " * 3000), (2001, None, None), (2002, "é", ""), (3000, "z", "x y"), (3000, "z", "x y"),
             (3001, "a", "w " * 100)]
    return spark.createDataFrame([(*row, 7, "clash") for row in rows],
                                 "doc_id long, source string, text string, block int, slot string")


def test_sources_get_their_targets(docs):
    mix = mix_sources(docs, WEIGHTS, block_words=16)
    rows = words_taken(mix).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    targets = shared_out(sizes, WEIGHTS, 3)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.5
    again = words_taken(mix_sources(docs.repartition(7), WEIGHTS, block_words=16))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_every_stretch_of_the_mix_is_mixed(docs):
    mix = mix_sources(docs, WEIGHTS, block_words=16)
    slots = defaultdict(int)
    source_of = {}
    for row in mix.schedule.collect():
        slots[row["slot"]] += row["words"]
        source_of[row["slot"]] = row["source_number"]
    assert max(slots.values()) == 16
    order = [source_of[slot] for slot in sorted(slots)]
    for source in set(order):
        share = order.count(source) / len(order)
        for n in range(50, len(order), 50):
            assert abs(order[:n].count(source) - share * n) <= 12


def test_no_documents_and_no_words(docs):
    assert words_taken(mix_sources(docs.limit(0), WEIGHTS)).count() == 0
    rows = words_taken(mix_sources(docs.where("text IS NULL OR text = ''"), WEIGHTS)).collect()
    assert rows and all(row["taken"] == row["size"] == 0 and row["target"] == 0 for row in rows)
