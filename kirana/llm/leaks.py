"""Benchmark decontamination: documents that hold a benchmark item, edited or not.

1. An item is cut into seeds of 6 bytes, one from every third byte on. Each place
   where a document holds a seed tells where the item would start there.
2. Edits move these starts by no more than their number. A window is a candidate
   if as many seeds as typos leave whole agree on its start to that degree.
3. The exact edit distance between the item and the best-fitting part of the
   document decides.

Items are compared in blocks of bounded size, each of which is sent to every
task, with all documents; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.texts import column_bytes

SEED_BYTES, SEED_STEP = 6, 3
#: Bytes of the smaller pieces that a window is tried by before it is compared.
PIECE_BYTES = 3
#: Most edits in proportion to an item's bytes: a similarity of 0.8.
MOST_EDITS = 0.2
#: Items of fewer words and bytes are too short to tell a leak from chance. Bytes
#: count for languages that put no spaces between words.
MIN_WORDS, MIN_BYTES = 5, 30
#: Items that are compared at once, and bytes that one of them may have to share a block.
BLOCK_ITEMS = 5_000
#: Bytes of documents that are searched at once, and the same times the number of
#: seeds, which bounds the places found.
CHUNK, CHUNK_SEEDS = 4 << 20, 60_000_000_000

LEAKS = "doc_id long, item_id long, start long, end long, edits long"
_M1 = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(data: bytes) -> np.ndarray:
    """A hash of the seed from each byte on."""
    count = len(data) - SEED_BYTES + 1
    if count <= 0:
        return np.array([], np.uint64)
    # eight bytes are read at each place, and those behind the seed shifted out
    return (np.ndarray((count,), "<u8", data + bytes(8 - SEED_BYTES), strides=(1,)) << np.uint64(64 - 8 * SEED_BYTES)) * _M1


def piece_codes(data: bytes) -> np.ndarray:
    """A number below 2 ** 24 for the piece from each byte on; equal pieces have equal ones."""
    count = max(0, len(data) - PIECE_BYTES + 1)
    # four bytes are read at each place, and the last one is cut off
    return (np.ndarray((count,), "<u4", data + b"\0", strides=(1,)) & np.uint32((1 << 24) - 1)).astype(np.int32)


def least_seeds(size: int) -> int:
    """Seeds of an item that must be in a window: fewer than random typos in a fifth of its bytes leave whole."""
    return max(1, (size - 40) // 15)


class Items:
    """A block of items, prepared for the search."""

    def __init__(self, items: list[tuple[int, bytes]], most_edits: float) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.texts = [text for _, text in items]
        self.sizes = np.array(list(map(len, self.texts)))
        self.different = [{text[at:at + SEED_BYTES] for at in range(0, len(text) - SEED_BYTES + 1, SEED_STEP)}
                          for text in self.texts]
        self.pieces = [piece_codes(text) for text in self.texts]
        self.masks = [byte_masks(text) for text in self.texts]
        self.present = np.zeros(1 << 24, bool)
        self.slack = (most_edits * self.sizes).astype(np.int64)
        self.least = np.array([least_seeds(size) for size in self.sizes.tolist()])
        seeds = [(value, i, at) for i, text in enumerate(self.texts)
                 for at, value in zip(range(0, len(text), SEED_STEP), seed_hashes(text)[::SEED_STEP].tolist())]
        seeds.sort()
        self.seeds = np.array([value for value, _, _ in seeds], np.uint64)
        self.values, self.first, self.count = np.unique(self.seeds, return_index=True, return_counts=True)
        self.seed_item = np.array([i for _, i, _ in seeds])
        self.seed_at = np.array([at for _, _, at in seeds])
        self.chunk = min(CHUNK, CHUNK_SEEDS // max(1, len(seeds)))
        # a small table tells most places at once that they start no seed
        self.shift = np.uint64(64 - max(16, min(26, int(len(seeds) * 64).bit_length())))
        self.table = np.zeros(1 << (64 - int(self.shift)), bool)
        self.table[(self.seeds >> self.shift).astype(np.int64)] = True

    def candidates(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``data`` that may hold an item: start, which may be below 0, and item."""
        hashes = seed_hashes(data)
        place = np.flatnonzero(self.table[(hashes >> self.shift).astype(np.int64)])
        found = np.searchsorted(self.values, hashes[place])
        known = np.flatnonzero(self.values[np.minimum(found, len(self.values) - 1)] == hashes[place])
        place, low, count = place[known], self.first[found[known]], self.count[found[known]]
        seed = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        start, item = np.repeat(place, count) - self.seed_at[seed], self.seed_item[seed]
        # sorted by item and start; no start lies further below 0 than the longest item
        low, span = int(self.sizes.max()), len(data) + int(self.sizes.max())
        item, start = np.divmod(np.sort(item * span + start + low), span)
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        close = (item[last] == item[inside]) & (start[last] - start[inside] <= self.slack[item[inside]])
        kept = inside[close]
        return start[kept] - low, item[kept]

    def may_fit(self, item: int, text: bytes, pieces: np.ndarray) -> bool:
        """Whether ``text`` with its ``pieces`` holds enough pieces of an item for its edits, and different seeds."""
        own = self.pieces[item]
        self.present[pieces] = True
        shared = np.count_nonzero(self.present[own])
        self.present[pieces] = False
        # an edit changes as many pieces as a piece has bytes, at most
        if shared < len(own) - PIECE_BYTES * self.slack[item]:
            return False
        seeds = self.different[item]
        # a seed that repeats counts once, so an item of few different ones needs fewer
        return sum([seed in text for seed in seeds]) >= min(self.least[item], len(seeds) // 4 + 1)


def byte_masks(item: bytes) -> list[int]:
    """For each byte value, the places where ``item`` has it, as bits."""
    masks = [0] * 256
    for i, byte in enumerate(item):
        masks[byte] |= 1 << i
    return masks


def best_fit(item: bytes, text: bytes, anchored: bool = False, masks: list[int] | None = None) -> tuple[int, int]:
    """Fewest edits between ``item`` and a part of ``text``, and where that part ends.

    Bit-parallel dynamic programming over the item's ``byte_masks``, which may be given;
    with ``anchored`` the part starts where ``text`` does.
    """
    masks = masks or byte_masks(item)
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits = full, 0, len(item)
    fewest, stop = edits, 0
    for end, byte in enumerate(text, 1):
        match = masks[byte]
        down = match | minus
        across = (((match & plus) + plus) ^ plus) | match
        up, less = minus | ~(across | plus) & full, plus & across
        if up & high:
            edits += 1
        elif less & high:
            edits -= 1
            if edits < fewest:
                fewest, stop = edits, end
        up, less = (up << 1 | anchored) & full, less << 1 & full
        plus, minus = less | ~(down | up) & full, up & down
    return fewest, stop


def search(items: Items, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
    """The leaks of a batch: doc_id, item_id, start, end and edits."""
    texts = [text.lower() for text in column_bytes(batch.column(1))]
    ids = batch.column(0).to_pylist()
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < items.chunk):
            size += len(texts[end]) + 1
            end += 1
        chunk = b"\0".join(texts[start:end])
        begins = np.cumsum([0, *(len(text) + 1 for text in texts[start:end - 1])])
        windows, item = items.candidates(chunk)
        pieces = piece_codes(chunk)
        # the middle of a window lies in its document, even if an edit moved its ends
        doc = np.searchsorted(begins, windows + items.sizes[item] // 2, "right") - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: dict[tuple[int, int], int] = {}
        for i, which, window in sorted(zip(doc.tolist(), item.tolist(), (windows - begins[doc]).tolist())):
            text, wanted = texts[start + i], items.texts[which]
            slack = int(items.slack[which])
            # a window beside one that was compared lies in the same slack
            if window <= tried.get((i, which), -len(chunk)) or best.get((i, which), (1,))[0] == 0:
                continue
            tried[i, which] = window + slack // 2
            low = max(0, window - slack)
            part = text[low:window + len(wanted) + 2 * slack + slack // 2]
            place = begins[i] + low
            if not items.may_fit(which, part, pieces[place:place + len(part) - PIECE_BYTES + 1]):
                continue
            edits, stop = best_fit(wanted, part, masks=items.masks[which])
            if edits <= slack:
                _, length = best_fit(wanted[::-1], text[low:low + stop][::-1], anchored=True)
                best[i, which] = min(best.get((i, which), (edits + 1,)), (edits, low + stop - length, low + stop))
        for (i, which), (edits, low, high) in best.items():
            yield ids[start + i], items.ids[which], low, high, edits
        start = end


def leaked_items(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS,
                 min_words: int = MIN_WORDS, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Pairs of a document of ``docs`` (doc_id, text) and an item of ``benchmark`` (item_id, text) in it.

    An item is found if some part of the document is at most ``most_edits``
    edits per byte away from it, A-Z in lower case, and the edits leave enough
    seeds whole. Random typos nearly always do; evenly spaced ones may not. Returns doc_id, item_id,
    start and end of the closest part in bytes, and edits; one row for each
    pair, repeated if the document's row is. Null and empty texts, and items of
    fewer than ``min_words`` words and ``min_bytes`` bytes, are in no pair.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    names = [part.split(" ")[0] for part in LEAKS.split(", ")]
    usable = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    rows = ((row["item_id"], row["text"].encode().lower()) for row in usable.toLocalIterator())
    blocks, block = [], []
    for item in rows:
        if len(item[1].split()) >= min_words or len(item[1]) >= min_bytes:
            block.append(item)
        if len(block) == BLOCK_ITEMS:
            blocks.append(block)
            block = []
    blocks += [block] if block else []

    def found(block: list[tuple[int, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value, most_edits)
            for batch in batches:
                rows = zip(*search(items, batch))
                columns = [pa.array(column, pa.int64()) for column in rows] or [pa.array([], pa.int64())] * len(names)
                yield pa.RecordBatch.from_arrays(columns, names=names)

        return docs.mapInArrow(run, LEAKS)

    if not blocks:
        return docs.sparkSession.createDataFrame([], LEAKS)
    return reduce(DataFrame.union, map(found, blocks))
