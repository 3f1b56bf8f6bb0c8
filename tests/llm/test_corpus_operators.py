"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from kirana.llm import bpe, leaks, queries, quality, shards, simhash, suffix_tree, suffixes, toxicity, urls
from kirana.llm.components import connected_components
from kirana.llm.lines import repeated_units

SCHEMA = "doc_id long, text string, part int, payload string, count long"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


def corpus() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, null, empty, blank and long texts."""
    base, passage = words(1, 400), words(2, 60)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, base), (6, base), (7, base.replace(" a", " b", 1)),
            (8, words(3, 80) + "\n" + passage + "\n" + words(4, 50)), (9, passage + "\n" + words(5, 40)),
            (10, words(6, 9000)), (11, "é" * 150), (12, "xé" * 90 + "é" * 120), (13, "a b c d e " * 30), (14, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, 7, "other", 5) for i, text in corpus()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts() -> dict[int, bytes]:
    return {i: (text or "").encode() for i, text in corpus()}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = Counter(row["component"] for row in found)
    assert sorted(groups.values()) == [1, 100, 101]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [64, 1])
def test_near_pairs_connect_all_within_two_bits(spark, crowd):
    r = random.Random(4)
    bits = [r.getrandbits(64) for _ in range(20)]
    bits += [x ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for x in bits for _ in range(6)]
    bits = sorted({x - (1 << 64) if x >> 63 else x for x in bits})
    pairs = simhash.near_pairs(spark.createDataFrame([(x,) for x in bits], "bits long"), crowd=crowd)
    groups = {row["node"]: row["component"] for row in connected_components(pairs).collect()}
    for a in bits:
        for b in bits:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert groups[a] == groups[b]


def test_simhash_groups(docs, no_docs):
    found = {row["doc_id"]: row for row in simhash.simhash_groups(docs).collect()}
    assert [found[i]["component_id"] for i in (1, 2, 3, 4, 14, 5, 6)] == [1, 1, 1, 4, 4, 5, 5]
    assert found[1]["bits"] == 0 and found[8]["component_id"] == 8
    assert simhash.simhash_groups(no_docs).count() == 0


def repeats(texts: dict[int, bytes]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i, data in sorted(texts.items()):
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        kept[i] = bytes(byte for at, byte in enumerate(data) if at not in gone)
    return kept


def test_removed_repeats_match_brute_force(docs, no_docs):
    found = {row["doc_id"]: bytes(row["kept"]) for row in suffixes.remove_repeats(docs).collect()}
    assert found == repeats(texts())
    for row in suffixes.remove_repeats(docs, characters=True).collect():
        bytes(row["kept"]).decode()
    assert suffixes.remove_repeats(no_docs).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    text = words(9, 100)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [bytes(row["kept"]).decode() for row in suffixes.remove_repeats(docs).collect()] == [text] * 3


def test_blind_trie_and_pieces_of_long_texts(monkeypatch):
    data = (words(1, 60) * 2 + words(2, 60) + words(1, 60)).encode()
    places = list(range(len(data) - 99))
    seen, expected = set(), []
    for at in places:
        if data[at:at + 100] in seen:
            expected.append(at)
        seen.add(data[at:at + 100])
    assert sorted(suffixes.trie_repeats(data, places)) == expected


def test_repeated_units_keep_the_first(docs, no_docs):
    found = repeated_units(docs).collect()
    assert {(row["doc_id"], row["first_doc_id"]) for row in found} == {(6, 5), (9, 8)}
    data = texts()
    for row in found:
        length = row["end"] - row["start"]
        assert data[row["doc_id"]][row["start"]:row["end"]] == data[row["first_doc_id"]][row["first_start"]:][:length]
    assert repeated_units(no_docs).count() == 0


def test_passages_of_short_lines_are_removed_and_lone_ones_stay(spark):
    lines = [words(seed, 8) for seed in range(20, 26)]
    passage = "\n\n".join(lines)
    rows = [(1, "Contents\n" + passage), (2, f"{words(30, 9)}\n{passage}\n{words(31, 9)}\nContents"),
            (3, f"{lines[0]}\n{words(32, 9)}\n{lines[1]}"), (4, passage), (4, passage)]
    found = repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(line) < 100 for line in lines)
    assert Counter(row["doc_id"] for row in found) == {2: 6, 4: 12}
    assert {rows[1][1][row["start"]:row["end"]] for row in found if row["doc_id"] == 2} == set(lines)
    # each half has too few bytes, also if its row comes twice
    half = [(1, lines[0]), (2, lines[0]), (2, lines[0])]
    assert repeated_units(spark.createDataFrame(half, "doc_id long, text string")).count() == 0


def test_longest_url_rule_wins(spark):
    rows = [(1, "http://a.Example.NET/en/x?q"), (2, "http://example.net/de/"), (3, "http://net"), (4, None), (5, "net/"),
            (6, "http://notexample.com/de/"), (7, "ftp://example.com/de/#x"), (8, "http://x.org/fr/1"), (8, "http://x.org/fr/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    found = sorted((row["page_id"], row["rule"], row["verdict"]) for row in urls.filter_urls(pages, rules).collect()
                   if row["rule"])
    assert found == [(1, "example.net/en/", "allow"), (2, "net/", "block"), (7, "example.com/de/", "block"),
                     (8, "org/fr/", "allow"), (8, "org/fr/", "allow")]
    assert urls.filter_urls(pages, rules).count() == 9
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_tokens_equal_those_of_the_tokenizers_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    library, own = Tokenizer.from_file(path), bpe.load(path)
    r = random.Random(2)
    odd = ["", "  a  b \n c ", "x<|endoftext|> y", " " * 3000, "a" * 5000, "it's 12é !!\t\t", "a " * 9]
    odd += ["".join(r.choice("aent his\n-1é") for _ in range(2500)) for _ in range(20)]
    odd += ["".join(r.choice("aenthis") for _ in range(9000)) for _ in range(5)]
    for text, ids in zip(odd, own.encode(odd)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(ids)) == text
    for row in bpe.encode_documents(docs, path).collect():
        assert row["decoded"].encode() == texts()[row["doc_id"]]
    assert bpe.encode_documents(no_docs, path).count() == 0


def test_leaks_are_found_despite_edits(spark, docs, no_docs):
    item = words(2, 60)[:250]
    edited = item[:50] + "zz" + item[60:120] + item[123:]
    benchmark = spark.createDataFrame([(1, edited), (2, words(77, 40)), (3, None), (4, ""), (5, "a b c")],
                                      "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["edits"] for row in leaks.leaked_items(docs, benchmark).collect()}
    assert set(found) == {(8, 1), (9, 1)} and 0 < found[8, 1] <= 15
    assert leaks.leaked_items(no_docs, benchmark).count() == 0
    assert leaks.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_up_to_a_fifth_of_edits(spark):
    r = random.Random(6)
    items = [words(seed, 15 + seed % 50) for seed in range(1000, 1150)]
    rows = []
    for i, item in enumerate(items):
        # typos made up for the test
        text = list(item)
        for _ in range(int((0.1, 0.15, 0.2)[i % 3] * len(item))):
            at = r.randrange(len(text))
            text[at:at + 1] = r.choice(["", "x", text[at] + "x"])
        rows.append((i, words(i, 60) + " " + "".join(text) + " " + words(i + 500, 60)))
    found = leaks.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(i, i) for i in range(len(items))}


def test_leaks_without_spaces_or_in_other_capitals_are_found(spark):
    items = ["水の沸点は標高が高くなるとどう変わりますか", "ΠΟΙΑ ΕΙΝΑΙ Η ΠΡΩΤΕΥΟΥΣΑ ΤΗΣ ΕΛΛΑΔΑΣ ΣΗΜΕΡΑ", "КАКАЯ РЕКА В ЕВРОПЕ САМАЯ ДЛИННАЯ"]
    rows = [(i, f"{words(i, 40)} {item} {words(i + 9, 40)}") for i, item in enumerate(items)]
    found = leaks.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"], row["edits"]) for row in found.collect()} == {(i, i, 0) for i in range(3)}


def test_best_fit_is_the_edit_distance():
    def slow(item: bytes, text: bytes) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
        return min(row)

    r = random.Random(3)
    for _ in range(200):
        item, text = (bytes(r.choice(b"abc") for _ in range(r.randint(1, 12))) for _ in range(2))
        assert leaks.best_fit(item, text)[0] == slow(item, text)


def test_toxic_words_are_learnt_with_misspellings(spark, no_docs):
    # insults made up for the test
    rows = [(i, words(i, 30) + (" grobnik" * 3 if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows += [(i, words(i, 30) + (" grobnikk" * 3 if i % 2 else "")) for i in range(1000, 1040)] + [(2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in toxicity.toxicity_scores(docs, labels).collect()}
    toxic, clean = (sum(found[i] for i in range(1000 + odd, 1040, 2)) / 20 for odd in (1, 0))
    assert toxic > 0.5 > 0.3 > clean and 0 <= found[2000] <= 1 and len(found) == len(rows)
    assert toxicity.toxicity_scores(no_docs, labels.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark, no_docs):
    rows = [(i, words(i if i % 3 else 0, 5 + i % 40), "en" if i % 2 else None) for i in range(600)] + [(600, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = shards.kd_tree_shards(docs, 4).collect()
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(found) == 601 and set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 4
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shards.kd_tree_shards(no_docs, 4).count() == 0
    few = shards.kd_tree_shards(docs.where("doc_id in (1, 2)"), 8).collect()
    assert len(few) == 2 and all(0 <= row["shard"] < 8 for row in few)


def test_quality_counts_match_brute_force(docs, no_docs):
    data = texts()
    for row in quality.quality_rules(docs).collect():
        text = data[row["doc_id"]].decode()
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        times = Counter(windows)
        covered = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))
        assert row["kept"] == (row["doc_id"] in (5, 6, 7, 8, 9, 10))
    assert quality.quality_rules(no_docs).count() == 0


def test_suffix_tree_beats_single_words_on_held_out_texts(spark, no_docs):
    r = random.Random(8)
    follow = {word: [f"{word}{i}" for i in range(3)] for word in ("red", "green", "blue")}
    rows = [(i, " ".join(x for word in r.choices(list(follow), k=40) for x in (word, r.choice(follow[word])))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None)], "doc_id long, text string")
    from pyspark.sql import functions as F
    found = suffix_tree.score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    own = [row for row in found if row["held_out"] and row["n_tokens"] > 1]
    assert len(found) == 301 and all(row["score"] > row["base_score"] for row in own)
    counts = Counter(x for i, text in rows if i % 5 for x in [*text.split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    row = next(row for row in own if row["doc_id"] == 5)
    expected = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in [*rows[5][1].split(), ""])
    assert row["train_tokens"] == total and math.isclose(row["base_score"], expected, rel_tol=1e-9)
    assert suffix_tree.score_documents(no_docs, F.lit(False)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    import corpus_pipeline

    clean = [(i, words(i, 120), "en", "web", 1) for i in range(20, 40)]
    other = [(50, clean[0][1], "en", "web", 1), (51, "a b", None, None, None), (52, None, "en", "web", 0),
             (53, words(99, 60) + " " + words(98, 60), "en", "web", 1)]
    spark.createDataFrame(clean + other, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words(98, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row["doc_id"]: row["text"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {row[0]: row[1] for row in clean}


def test_digests_of_the_queries(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = queries.token_digests(spark, folder).first()
    text = queries.read_documents(spark, folder).where(f"doc_id = {found['doc_id']}").first()["text"]
    assert found["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
