"""Language-model scores from a probabilistic suffix tree.

Words follow a context of variable length: the longest suffix of what came
before that the tree holds. A context is a candidate if it was seen ``SEEN``
times, and stays if the words after it diverge enough from those after its own
suffix. Its distribution is smoothed towards that of the suffix, down to single
words. Every word, every such context and every word after it counts, so the
tree grows with the corpus. It is never in one place: its tables are spread by
context, and a block of documents asks them only for what it holds.

1. Some thousand documents become a block of numbered words.
2. Blocks send their distinct words, packed by hash, to be counted over the
   corpus, and get the counts back.
3. For each level of the tree, they send their distinct contexts with the word
   after each, packed by context, and get the counts back in the same order.
   The words after a very frequent context are spread over all parts, and only
   the sums of such a context are put together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kirana.llm.packed import part_count
from kirana.llm.texts import column_bytes
from kirana.session import stored_copy

DEPTH = 2
#: Least divergence from the suffix's distribution, in nats, for a context to stay.
DIVERGENCE = 0.02
#: Least occurrences of a context.
SEEN = 20
#: Texts in a block, and training tokens for each part of a level's tables.
BLOCK_ROWS, PART_TOKENS = 2048, 1 << 21

BLOCKS = "kind string, block long, part long, total long, payload binary"
_BLOCKS = pa.schema([("kind", pa.string()), ("block", pa.int64()), ("part", pa.int64()), ("total", pa.int64()),
                     ("payload", pa.binary())])
WORDS = pa.schema([("hash", pa.uint64()), ("number", pa.int32()), ("count", pa.int64())])
TEXTS = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.binary())])
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_buffer()).read_all()


def small(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def distinct_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, and for each key the number of its distinct one."""
    found, row = np.unique(keys, return_inverse=True)
    place = np.empty(len(found), np.int64)
    place[row] = np.arange(len(row))
    return place, row


def concatenated(tables: list[pa.Table]) -> list[np.ndarray]:
    """The columns of tables whose whole numbers may differ in size."""
    return [np.concatenate([table.column(i).to_numpy() for table in tables]) for i in range(tables[0].num_columns)]


def number_words(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Turn the documents (doc_id, text, held_out) into blocks: its texts as word numbers, its words by part.

    The end of a text is a word without letters.
    """
    slices = (batch.slice(start, BLOCK_ROWS) for batch in batches for start in range(0, len(batch), BLOCK_ROWS))
    for i, batch in enumerate(slices):
        block = TaskContext.get().partitionId() << 24 | i
        numbers = defaultdict(count().__next__)
        tokens = [np.fromiter(map(numbers.__getitem__, [*text.lower().split(), b""]), np.int32)
                  for text in column_bytes(batch.column(1))]
        held_out = batch.column(2).fill_null(False)
        learnt = [own for own, out in zip(tokens, held_out.to_pylist()) if not out]
        counts = np.bincount(np.concatenate([np.array([], np.int32), *learnt]), minlength=len(numbers))
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
        texts = pa.table([batch.column(0), held_out, pa.array([own.tobytes() for own in tokens], pa.binary())], schema=TEXTS)
        rows = [("texts", block, -1, int(counts.sum()), to_bytes(texts))]
        part = (hashes % np.uint64(parts)).astype(np.int64)
        for own in np.unique(part).tolist():
            chosen = np.flatnonzero(part == own)
            words = pa.table([pa.array(hashes[chosen]), pa.array(chosen.astype(np.int32)), pa.array(counts[chosen])],
                             schema=WORDS)
            rows.append(("words", block, own, 0, to_bytes(words)))
        yield pa.RecordBatch.from_arrays([pa.array(list(column), field.type) for column, field in
                                          zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)


def as_rows(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(list(column), field.type) for column, field in zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)


def count_words(packed: pa.Table, parts: int) -> pa.Table:
    """Count the words of one part over all blocks, and tell each block its words' counts and corpus-wide numbers.

    One row more tells how many words were seen in training (total).
    """
    tables = [from_bytes(payload) for payload in packed.column("payload")]
    hashes = np.concatenate([table.column(0).to_numpy() for table in tables])
    _, word = np.unique(hashes, return_inverse=True)
    totals = np.bincount(word, np.concatenate([table.column(2).to_numpy() for table in tables])).astype(np.int64)
    part = packed.column("part")[0].as_py()
    rows, start = [("words", -1, part, int((totals > 0).sum()), b"")], 0
    for block, table in zip(packed.column("block").to_pylist(), tables):
        own = word[start:start + len(table)]
        start += len(table)
        found = pa.table([small(table.column(1).to_numpy()), small(totals[own]), small(own * parts + part)],
                         names=["number", "count", "word"])
        rows.append(("counts", block, part, 0, to_bytes(found)))
    return as_rows(rows)


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each context with the word after it."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def next_kinds(size: np.ndarray, kinds: np.ndarray, divergence: np.ndarray) -> np.ndarray:
    """How many different words follow each context, or 0 if it does not differ enough from its suffix to stay."""
    return np.where(divergence - kinds / (2 * size) >= DIVERGENCE, kinds, 0).astype(np.int64)


def count_following(packed: pa.Table, frequent: int) -> pa.Table:
    """Count the words after the contexts of one part over all blocks, and tell each block what it asked for.

    That is, for each context and next word, how often it was seen in training and
    how many different words follow the context (0: it is not in the tree). Of a
    ``frequent`` context this part has only some next words; its sums go into a
    row of their own, to be added to those of the other parts.
    """
    tables = [from_bytes(payload) for payload in packed.column("payload")]
    context, word, size, times, above = concatenated(tables)
    first, entry = distinct_rows(joined(context, word))
    count = np.bincount(entry, times)
    context, size, above = context[first], size[first].astype(np.int64), above[first].astype(float)
    start, own = distinct_rows(context)
    share = np.maximum(count, 1) / size
    kinds = np.bincount(own, count > 0)
    divergence = np.bincount(own, np.where(count > 0, share * np.log(share / above), 0))
    often = np.flatnonzero(size[start] > frequent)
    part = packed.column("part")[0].as_py()
    sums = pa.table([context[start[often]].view(np.int64), size[start[often]], kinds[often], divergence[often]],
                    names=["context", "size", "kinds", "divergence"])
    kinds = next_kinds(size[start], kinds, divergence)
    rows, start = [("sums", -1, part, 0, to_bytes(sums))], 0
    for block, table in zip(packed.column("block").to_pylist(), tables):
        asked = entry[start:start + len(table)]
        start += len(table)
        found = pa.table([small(count[asked]), small(kinds[own[asked]])], names=["count", "kinds"])
        rows.append(("following", block, part, 0, to_bytes(found)))
    return as_rows(rows)


def add_sums(following: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent contexts, sorted, each with its number of different next words over all parts."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch.column(0):
                yield from from_bytes(payload).to_batches()

    found = (following.where("kind = 'sums'").select("payload")
             .mapInArrow(rows, "context long, size long, kinds double, divergence double")
             .groupBy("context", "size").agg(F.sum("kinds").alias("kinds"), F.sum("divergence").alias("divergence")).toPandas())
    contexts = found["context"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(contexts)
    return contexts[order], next_kinds(*(found[name].to_numpy(float) for name in ("size", "kinds", "divergence")))[order]


class Level:
    """How the tables of one level are spread, and the sums of its frequent contexts."""

    def __init__(self, parts: int, frequent: int) -> None:
        self.parts, self.frequent, self.sums = parts, frequent, None


class Block:
    """The tokens of some texts, each with its probability after the contexts known so far."""

    def __init__(self, texts: pa.Table, counts: list[pa.Table], total: int, distinct: int) -> None:
        self.texts = from_bytes(texts.column("payload")[0])
        tokens = [np.frombuffer(value.as_buffer(), np.int32) for value in self.texts.column("tokens")]
        self.lengths = np.array([len(own) for own in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        tokens, found = np.concatenate(tokens), concatenated(counts)
        known, word = np.zeros(len(found[0]), np.int64), np.zeros(len(found[0]), np.uint64)
        known[found[0]], word[found[0]] = found[1], found[2]
        self.word, self.known = word[tokens], known[tokens]
        self.base = (self.known + 1) / (total + distinct + 1)
        self.learnt = np.repeat(~self.texts.column("held_out").to_numpy(), self.lengths)
        # the longest context with its next word, how often it was seen, and whether the context is in the tree
        self.entry, self.times, self.inside = self.word, self.known, np.ones(len(tokens), bool)
        self.share = self.base.copy()

    def lengthen(self, level: Level) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Make contexts one word longer: the token before with its own context.

        Sets the tokens that have one (``where``) and the row of each in the
        distinct contexts and next words (``row``), which are returned by part.
        """
        size = np.concatenate(([0], self.times[:-1]))
        size[self.starts] = 0
        self.where = np.flatnonzero(self.inside & (size >= SEEN))
        context, word, size = self.entry[self.where - 1], self.word[self.where], size[self.where]
        self.entry = np.zeros(len(self.word), np.uint64)
        self.entry[self.where] = entry = joined(context, word)
        first, row = distinct_rows(entry)
        times = np.bincount(row, self.learnt[self.where], len(first))
        part = small(np.where(size > level.frequent, entry, context)[first] % np.uint64(level.parts))
        order = np.argsort(context[first])
        order = order[np.argsort(part[order], kind="stable")]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.row, first = place[row], first[order]
        above = self.share[self.where[first]]
        return part[order], pa.table([context[first], small(word[first]), small(size[first]), small(times[order]),
                                      above.astype(np.float32)], names=["context", "word", "size", "times", "above"])

    def learn(self, level: Level, following: list[pa.Table]) -> None:
        """Take in what the tables of a level tell about the block's contexts, part by part."""
        _, asked = self.lengthen(level)
        self.times, self.inside = np.zeros(len(self.word), np.int64), np.zeros(len(self.word), bool)
        if not len(asked):
            return
        count, kinds = concatenated(following)
        context, (contexts, all_kinds) = asked.column("context").to_numpy(), level.sums
        if len(contexts):
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            kinds = np.where(contexts[place] == context, all_kinds[place], kinds)
        # the more different words follow a context, the more weight its suffix's distribution gets
        count, kinds, size = count[self.row].astype(np.int64), kinds[self.row], asked.column("size").to_numpy()[self.row].astype(np.int64)
        above = self.share[self.where]
        self.share[self.where] = np.where(kinds > 0, (count + kinds * above) / (size + kinds), above)
        self.times[self.where], self.inside[self.where] = count, kinds > 0


def read_block(texts: pa.Table, found: pa.Table, total: int, distinct: int, levels: list[Level]) -> Block:
    """A block with all that was found for it: counts of its words (level 0) and of its contexts."""
    answers = [[] for _ in range(len(levels) + 1)]
    for row in found.select(["level", "part", "payload"]).sort_by([("level", "ascending"), ("part", "ascending")]).to_batches():
        for level, payload in zip(row.column(0).to_pylist(), row.column(2)):
            answers[level].append(from_bytes(payload))
    block = Block(texts, answers[0], total, distinct)
    for level, following in zip(levels, answers[1:]):
        block.learn(level, following)
    return block


def asking(total: int, distinct: int, levels: list[Level], level: Level) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Packs by part the distinct contexts and next words that a block has in a new level."""
    levels = list(levels)

    def ask(texts: pa.Table, found: pa.Table) -> pa.Table:
        part, asked = read_block(texts, found, total, distinct, levels).lengthen(level)
        starts, block = np.flatnonzero(np.diff(part, prepend=-1)).tolist(), texts.column("block")[0].as_py()
        rows = [("asked", block, int(part[start]), 0, to_bytes(asked.slice(start, end - start)))
                for start, end in zip(starts, [*starts[1:], len(part)])]
        return as_rows(rows) if rows else _BLOCKS.empty_table()

    return ask


def counting(frequent: int) -> Callable[[pa.Table], pa.Table]:
    return lambda packed: count_following(packed, frequent)


def score_texts(block: Block, total: int) -> pa.Table:
    sums = [np.add.reduceat(x, block.starts) for x in ((block.known > 0).astype(np.int64), np.log10(block.base), np.log10(block.share))]
    return pa.table([block.texts.column("doc_id"), block.texts.column("held_out"), block.lengths, sums[0],
                     np.full(len(block.lengths), total), *sums[1:]],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_documents(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text), learning from those not ``held_out``.

    Tokens are words, A-Z in lower case, and one end for each text; a null or
    empty text is an end only. Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (single words with one
    added to each count) and score (the tree), both as log10. A row with a null
    ``held_out`` is learnt from. Each row of ``docs`` counts and comes back.
    """
    spark = docs.sparkSession
    parts = part_count(spark)
    source = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    blocks = stored_copy(source.mapInArrow(lambda batches: number_words(batches, parts), BLOCKS), "blocks", "kind")
    texts = blocks.where("kind = 'texts'")
    total = texts.agg(F.sum("total")).first()[0] or 0
    counts = stored_copy(blocks.where("kind = 'words'").groupBy("part")
                         .applyInArrow(lambda packed: count_words(packed, parts), BLOCKS), "counts", "kind")
    distinct = counts.where("kind = 'words'").agg(F.sum("total")).first()[0] or 0
    found = counts.where("kind = 'counts'").withColumn("level", F.lit(0))
    spread = max(parts, total // PART_TOKENS)
    levels = []
    for number in range(1, depth + 1):
        level = Level(spread, total // spread)
        asked = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(asking(total, distinct, levels, level), BLOCKS)
        following = stored_copy(asked.groupBy("part").applyInArrow(counting(level.frequent), BLOCKS), "following", "kind")
        level.sums = add_sums(following)
        found = found.unionByName(following.where("kind = 'following'").withColumn("level", F.lit(number)))
        levels.append(level)
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        lambda texts, found: score_texts(read_block(texts, found, total, distinct, levels), total), SCORES)
