"""Exact substring dedup by sorting suffixes, deep-shallow style.

A byte goes if some 100-byte string that covers it also starts earlier in the
corpus. To find these strings without shuffling every suffix:

1. Each 100-byte window has an anchor, its 32-byte substring of least hash.
   Equal windows have equal anchors at equal places, and neighbouring windows
   mostly share theirs. Such a run of windows is one record, known by the hash
   of its anchor and of its whole text.
2. Runs with equal text are settled by place alone: the first one stays.
3. Runs that share an anchor but differ elsewhere may still share windows. The
   suffixes at their windows are sorted: by 8-byte words down to a shallow
   depth, and groups that agree so far by blind tries. A suffix whose first
   100 bytes are in a trie already is a repeat, as they enter in corpus order.

Records are exchanged packed. Documents are divided by a hash of doc_id, and
runs by anchor, over the session's shuffle partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.packed import PACKED, map_packed, pack, part_count, unpack
from kirana.llm.texts import column_bytes
from kirana.session import stored_copy

LENGTH = 100
ANCHOR = 32
#: Bytes that suffixes are sorted by before the tries take over.
SHALLOW = 32

DOCS = pa.schema([("doc_id", pa.int64()), ("text", pa.binary())])
SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("anchor", pa.uint64())])
RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("last", pa.int32()), ("anchor", pa.uint64()),
                  ("text", pa.uint64())])
CONTEXTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])

_M1, _M2, _S = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)
_PLACE = np.uint64((1 << 20) - 1)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of pairs of hashes."""
    mixed = a * _M1
    mixed += b
    mixed ^= mixed >> _S
    mixed *= _M2
    return mixed


def words_at(data: bytes, count: int, order: str = "<") -> np.ndarray:
    """The 8-byte numbers that start at each of the first ``count`` bytes."""
    return np.ndarray((count,), f"{order}u8", data, strides=(1,))


def runs(data: bytes) -> tuple[np.ndarray, ...] | None:
    """Runs of windows with one anchor: first and last window, hashes of anchor and text."""
    if len(data) < LENGTH:
        return None
    if len(data) > int(_PLACE):
        # pieces that share 99 bytes have every window in one of them
        step = int(_PLACE) - LENGTH
        pieces = [(at, runs(data[at:at + step + LENGTH - 1])) for at in range(0, len(data) - LENGTH + 1, step)]
        return tuple(np.concatenate([found[i] + (at if i < 2 else 0) for at, found in pieces]) for i in range(4))
    hashes = mix(words_at(data, len(data) - 7), _M2)
    for size in (8, 16):
        hashes = mix(hashes[:-size], hashes[size:])
    double = mix(hashes[:-ANCHOR], hashes[ANCHOR:])
    # the place in the low bits makes the leftmost of equal hashes the least
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & _PLACE).astype(np.int64)
    new = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = np.concatenate(([0], new)), np.append(new, len(at)) - 1
    end, place = last + LENGTH, at[first]
    text = mix(mix(double[first], double[end - 64]), double[(first + end - 64) // 2])
    return first, last, hashes[place], mix(text, ((place - first) * 128 + last - first).astype(np.uint64))


def find_runs(batch: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The runs of a batch of documents, packed by anchor."""
    ids, found = [], []
    for doc_id, text in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1))):
        if (own := runs(text)) is not None:
            found.append(own)
            ids.append(np.full(len(own[0]), doc_id))
    if not found:
        return pack(RUNS.empty_table(), np.array([], np.int64))
    columns = [np.concatenate(ids), *(np.concatenate(column) for column in zip(*found))]
    table = pa.table([pa.array(column).cast(field.type) for column, field in zip(columns, RUNS)], schema=RUNS)
    return pack(table, (columns[3] % np.uint64(parts)).astype(np.int64))


def joined_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the same document that touch or overlap, joined."""
    order = np.lexsort((start, doc_id))
    doc_id, start, end = doc_id[order], start[order], end[order]
    if not len(order):
        return doc_id, start, end
    # offsets make the ends of one document larger than all of those before
    change = np.concatenate(([False], doc_id[1:] != doc_id[:-1]))
    shift = np.cumsum(change) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate(([True], (start + shift)[1:] > reach[:-1])) | change
    firsts = np.flatnonzero(new)
    return doc_id[firsts], start[firsts], (reach - shift)[np.append(firsts[1:], len(new)) - 1]


def span_table(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    anchors = pa.nulls(len(doc_id), pa.uint64()) if anchor is None else pa.array(anchor)
    return pa.table([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), anchors],
                    schema=SPANS)


def bucket(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that a doc_id belongs to."""
    return (mix(doc_id.astype(np.int64).view(np.uint64), _M1) >> np.uint64(33)).astype(np.int64) % parts


def settle_runs(packed: pa.Table, parts: int) -> pa.Table:
    """Spans of runs whose text starts earlier too, and the runs (with anchor) left to compare."""
    doc_id, start, last, anchor, text = (column.to_numpy() for column in unpack(packed, RUNS).columns)
    order = np.lexsort((start, doc_id, text, anchor))
    doc_id, start, last, anchor, text = (column[order] for column in (doc_id, start, last, anchor, text))
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new = new_anchor | np.concatenate(([True], text[1:] != text[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeat = (doc_id != doc_id[first]) | (start != start[first])
    texts = np.bincount(np.cumsum(new_anchor) - 1, new)
    unsettled = new & (texts[np.cumsum(new_anchor) - 1] > 1)
    removed = joined_spans(doc_id[repeat], start[repeat].astype(np.int64), last[repeat].astype(np.int64) + LENGTH)
    spans = pa.concat_tables([span_table(*removed), span_table(doc_id[unsettled], start[unsettled],
                                                               last[unsettled] + LENGTH, anchor[unsettled])])
    return pa.Table.from_batches([pack(spans, bucket(spans.column(0).to_numpy(), parts))])


def cut_contexts(docs: pa.Table, spans: pa.Table, parts: int) -> pa.Table:
    """The text of each run left to compare, packed by anchor."""
    docs, spans = unpack(docs, DOCS), unpack(spans, SPANS)
    spans = spans.filter(spans.column("anchor").is_valid())
    texts = dict(zip(docs.column(0).to_pylist(), docs.column(1)))
    ids, starts, ends = (spans.column(i).to_pylist() for i in range(3))
    order = sorted(range(len(ids)), key=ids.__getitem__)
    cut, own, data = [b""] * len(ids), None, b""
    for i in order:
        if ids[i] != own:
            own, data = ids[i], texts[ids[i]].as_py()
        cut[i] = data[starts[i]:ends[i]]
    table = pa.table([spans.column(0), spans.column(1), pa.array(cut, pa.binary())], schema=CONTEXTS)
    part = (spans.column("anchor").to_numpy() % np.uint64(parts)).astype(np.int64)
    return pa.Table.from_batches([pack(table, part)])


def trie_repeats(data: bytes, places: list[int]) -> list[int]:
    """Which of the suffixes at ``places`` agree in their first 100 bytes with one before.

    A blind trie: a node is [depth, {byte: child}] and a leaf the text itself.
    A search looks only at the bytes where the trie branches, then compares
    once with the leaf that it reaches.
    """
    root, repeats = data[places[0]:places[0] + LENGTH], []
    for place in places[1:]:
        text, node = data[place:place + LENGTH], root
        while type(node) is list:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node == text:
            repeats.append(place)
            continue
        common = next(i for i, (a, b) in enumerate(zip(node, text)) if a != b)
        other, parent, node = node[common], None, root
        while type(node) is list and node[0] < common:
            parent, node = node, node[1][text[node[0]]]
        if type(node) is list and node[0] == common:
            node[1][text[common]] = text
            continue
        branch = [common, {other: node, text[common]: text}]
        if parent is None:
            root = branch
        else:
            parent[1][text[parent[0]]] = branch
    return repeats


def repeated_windows(data: bytes, places: np.ndarray) -> np.ndarray:
    """Which suffixes at ``places`` of ``data`` agree in 100 bytes with one earlier in ``places``.

    Multikey sorting by 8-byte words: after each word, only suffixes that still
    agree with another stay. The sort is stable, so groups keep their order.
    """
    words = words_at(data, len(data) - 7, ">")
    group = np.zeros(len(places), np.int64)
    for depth in range(0, SHALLOW, 8):
        word = words[places + depth]
        order = np.lexsort((word, group))
        places, group, word = places[order], group[order], word[order]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group] > 1
        places, group = places[several], group[several]
        if not len(places):
            return places
    ends = np.flatnonzero(np.append(group[1:] != group[:-1], True)) + 1
    listed, start, repeats = places.tolist(), 0, []
    for end in ends.tolist():
        repeats += trie_repeats(data, listed[start:end])
        start = end
    return np.array(repeats, np.int64)


def compare_runs(packed: pa.Table, parts: int) -> pa.Table:
    """Spans of windows that repeat a window of an earlier run with the same anchor."""
    runs_ = unpack(packed, CONTEXTS).sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start = runs_.column(0).to_numpy(), runs_.column(1).to_numpy()
    texts = runs_.column(2).to_pylist()
    data = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    places = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    repeats = repeated_windows(data, places)
    run = np.searchsorted(begins, repeats, "right") - 1
    begin = start[run] + repeats - begins[run]
    spans = span_table(*joined_spans(doc_id[run], begin, begin + LENGTH))
    return pa.Table.from_batches([pack(spans, bucket(spans.column(0).to_numpy(), parts))])


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without parts of characters at its ends."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def cut_repeats(docs: pa.Table, spans: pa.Table, characters: bool) -> pa.Table:
    """Each document of a part with its removed spans and what is left of its text."""
    docs, spans = unpack(docs, DOCS), unpack(spans, SPANS)
    spans = spans.filter(spans.column("anchor").is_null())
    ids, starts, ends = joined_spans(*(spans.column(i).to_numpy() for i in range(3)))
    removed: dict[int, list[tuple[int, int]]] = {}
    for doc_id, start, end in zip(ids.tolist(), starts.tolist(), ends.tolist()):
        removed.setdefault(doc_id, []).append((start, end))
    rows = []
    for doc_id, text in zip(docs.column(0).to_pylist(), docs.column(1)):
        data = text.as_py()
        own = removed.get(doc_id, [])
        if characters:
            own = [span for span in (whole_characters(data, *span) for span in own) if span[0] < span[1]]
        edges = [0, *(edge for span in own for edge in span), len(data)]
        rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in own],
                     b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "kept": pa.binary()}
    return pa.table({name: pa.array(list(column), kind) for (name, kind), column in
                     zip(kinds.items(), zip(*rows) if rows else [()] * 4)})


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Cut from every document of ``docs`` (doc_id, text) what occurs earlier in the corpus.

    Removes each byte covered by a 100-byte string that also starts in a
    document of smaller doc_id, or earlier in the same one; strings are judged
    on the texts as they come. Returns doc_id, n_bytes, spans (start and end of
    each maximal removed run, in bytes) and kept, the remaining bytes. With
    ``characters``, a character is removed only as a whole. A null or empty
    text has no bytes. Rows that repeat a document count as one, and each comes
    back. Rows without doc_id have no rank in the corpus and come back whole.
    """
    parts = part_count(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranked = docs.where("doc_id is not null")
    spans = stored_copy(map_packed(ranked, lambda batch: find_runs(batch, parts)).groupBy("part")
                        .applyInArrow(lambda packed: settle_runs(packed, parts), PACKED), "settled")

    def pack_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(list(column_bytes(batch.column(1))), pa.binary())
        table = pa.table([batch.column(0), texts], schema=DOCS)
        return pack(table, bucket(batch.column(0).to_numpy(), parts), "zstd")

    texts = map_packed(ranked, pack_documents)
    contexts = (texts.groupBy("part").cogroup(spans.groupBy("part"))
                .applyInArrow(lambda own, found: cut_contexts(own, found, parts), PACKED))
    compared = stored_copy(contexts.groupBy("part").applyInArrow(lambda packed: compare_runs(packed, parts), PACKED),
                           "compared")
    result = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    cut = (texts.groupBy("part").cogroup(spans.union(compared).groupBy("part"))
           .applyInArrow(lambda own, found: cut_repeats(own, found, characters), result))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    unranked = docs.where("doc_id is null").select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"),
                                                   F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                                                   data.alias("kept"))
    return cut.union(unranked)
