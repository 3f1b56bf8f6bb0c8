"""Repeated parts of lines equal those found one by one, also inside lines that differ elsewhere."""

from __future__ import annotations

import os
import re

from kirana.llm.lines import MIN_BYTES, repeated_units
from kirana.llm.texts import read_documents


def expected(rows):
    """(doc_id, start, end, first_doc_id, first_start) of each unit to remove; doc_ids are unique."""
    first, found = {}, set()
    for doc_id, text in sorted(rows):
        passage = []
        for unit in [*re.finditer(rb"([^\n.,;:!?]+)[.,;:!?]*", (text or "").encode()), None]:
            words = b" ".join(unit[1].lower().split()) if unit else b""
            if unit and not words:
                continue
            if unit and words in first:
                passage.append((len(words), (doc_id, unit.start(), unit.end(), *first[words])))
                continue
            if sum(size for size, _ in passage) >= MIN_BYTES:
                found.update(row for _, row in passage)
            passage = []
            if unit:
                first[words] = (doc_id, unit.start())
    return found


def test_whole_table(spark, data_root):
    docs = read_documents(spark, os.path.join(data_root, "odd"))
    rows = [(row["doc_id"], row["text"]) for row in docs.collect()]
    assert set(map(tuple, repeated_units(docs).collect())) == expected(rows)


def test_passage_inside_other_lines(spark):
    passage = "the first part of it is long enough, the second one adds to that; and a third one ends the whole repeated passage"
    rows = [(1, f"Some words before, {passage}. And more."), (2, f"Other words go first: {passage}! Nothing else is alike"),
            (3, None), (4, "And more.")]
    found = repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(map(tuple, found)) == expected(rows)
    removed = "".join(rows[1][1][row["start"]:row["end"]] for row in sorted(found))
    assert removed.strip() == f"{passage}!"
