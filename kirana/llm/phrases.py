"""Mining collocations, phrases whose words occur together more often than apart.

1. Each text is cut into chunks where its own words say so (prefix-free parsing):
   after some runs of words, picked by their hash. Equal passages fall into equal
   chunks wherever they stand, so copies are counted as one chunk with its frequency.
   Neighbouring chunks share the words of the run between them, and a phrase counts in
   the chunk in which it ends behind the shared words, so once.
2. Phrases are counted inside the distinct chunks, weighted by frequency: first words, then
   two of them, and so on, but only where both parts that lack one word may be frequent.
   A table of bits, of fixed size, tells which may; it never denies a frequent one.
3. Spark joins the phrases with their parts to score them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.texts import column_bytes
from kirana.session import stored_copy

#: One word in so many starts a new chunk, on average.
CHUNK_WORDS = 64
#: Bytes of chunks that a task counts at once.
BLOCK_BYTES = 8 << 20
#: Bits of the table that tells which phrases may be frequent.
FILTER_BITS = 1 << 25
HASH_FACTOR = 1_000_003
#: Parts of a language that are ranked by themselves first.
RANK_PARTS = 64
#: A-Z in lower case, and all that ends a piece as a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
BREAK = b"."
UNKNOWN_LANGUAGE = "und"

PHRASES = "lang string, phrase string, words int, count long"


def text_chunks(text: bytes, shared: int) -> Iterator[bytes]:
    """The chunks of a text: its words and breaks, a space behind each, ``shared`` of them common to neighbours.

    The first chunk begins with as many breaks, so that phrases count from there on in every chunk.
    """
    words = [BREAK] * shared + text.translate(_FOLD).replace(BREAK, b" . ").split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    runs = np.zeros(len(words) - shared, np.uint64)
    for i in range(shared):
        runs = (runs + codes[i:len(words) - shared + i]) * np.uint64(0x9E3779B97F4A7C15)
    cuts = np.flatnonzero((runs >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0).tolist()
    starts = [0, *(cut for cut in cuts if cut > 0)]
    for start, end in zip(starts, [*(cut + shared for cut in starts[1:]), len(words)]):
        if end > start + shared:
            yield b" ".join([*words[start:end], b""])


def chunk_counts(docs: DataFrame, shared: int) -> DataFrame:
    """The distinct chunks of ``docs`` (lang, text) with their frequencies: lang, chunk, count."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1))):
                counts.update((lang, chunk) for chunk in text_chunks(text, shared))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in counts], pa.string()), pa.array([chunk for _, chunk in counts], pa.binary()),
                 pa.array(counts.values(), pa.int64())], names=["lang", "chunk", "count"])

    found = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)), "text").mapInArrow(
        run, "lang string, chunk binary, count long")
    return found.groupBy("lang", "chunk").agg(F.sum("count").alias("count"))


def word_hashes(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of phrases that go on with the words of the given ``codes``; see filter_bits."""
    return (before * HASH_FACTOR + codes) % FILTER_BITS


class Phrases:
    """Distinct phrases of one length in a block of chunks, and where they end.

    ``at`` has the phrase that ends at each word of the block, or -1. The distinct ones have a
    language, the numbers of their words (one array for each place) and a hash.
    """

    def __init__(self, at: np.ndarray, lang: np.ndarray, words: list[np.ndarray], hashes: np.ndarray) -> None:
        self.at, self.lang, self.words, self.hashes = at, lang, words, hashes

    def longer(self, word: np.ndarray, codes: np.ndarray, often: np.ndarray) -> Phrases:
        """The phrases with one ``word`` more of which both parts are among those ``often`` marks."""
        before = np.concatenate(([-1], self.at[:-1]))
        # the entry added at the end is for places where no phrase ends
        often = np.append(often, False)
        wanted = often[before] & often[self.at]
        found, different = pd.factorize(before[wanted] * len(codes) + word[wanted])
        at = np.full(len(word), -1)
        at[wanted] = found
        before, last = np.divmod(different, len(codes))
        return Phrases(at, self.lang[before], [own[before] for own in self.words] + [last],
                       word_hashes(self.hashes[before], codes[last]))


def count_phrases(chunks: DataFrame, lengths: Sequence[int], shared: int, frequent: Sequence[np.ndarray] = ()) -> DataFrame:
    """How often phrases of the given ``lengths`` occur, per lang: lang, phrase, words, count.

    The phrase of no words occurs at every word. ``frequent`` has the bits of the phrases
    of one word, of two, and so on; longer phrases with a part that is not among them are left out.
    """
    bits = chunks.sparkSession.sparkContext.broadcast(list(frequent))

    def count(block: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = block["chunk"].to_pylist()
        data = b"".join(texts)
        # each word goes up to the space behind it, so the words need no copy
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
        coded = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(data)]).dictionary_encode()
        word, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        codes = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
        sizes = np.diff(np.searchsorted(ends, np.cumsum([0, *map(len, texts)]), "right"))
        lang_codes, lang_names = pd.factorize(block["lang"].to_numpy())
        lang, weight = np.repeat(lang_codes, sizes), np.repeat(block["count"].to_numpy(), sizes)
        counted = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= shared
        is_word = word != names.index(BREAK + b" ")
        plain = pa.array([name[:-1] for name in names], pa.string())

        seeds = np.array([zlib.crc32(name.encode()) for name in lang_names])
        found = Phrases(np.where(is_word, lang, -1), np.arange(len(lang_names)), [], seeds)
        for length in range(max(lengths) + 1):
            if length == 1:
                at, different = pd.factorize(lang * len(names) + word)
                langs, words = np.divmod(different, len(names))
                found = Phrases(np.where(is_word, at, -1), langs, [words], word_hashes(seeds[langs], codes[words]))
            elif length > 1:
                often = bits.value[length - 2][found.hashes >> 3] >> (found.hashes & 7).astype(np.uint8) & 1 == 1
                found = found.longer(word, codes, often)
            if length in lengths:
                here = counted & (found.at >= 0)
                # sums of whole numbers, exact as doubles up to 2 ** 53
                total = np.bincount(found.at[here], weight[here], len(found.lang)).astype(np.int64)
                kept = np.flatnonzero(total)
                parts = [plain.take(pa.array(own[kept])) for own in found.words] or [pa.array([""] * len(kept), pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang_names[found.lang[kept]], pa.string()), pc.binary_join_element_wise(*parts, " "),
                     pa.array(np.full(len(kept), length, np.int32)), pa.array(total[kept])],
                    names=["lang", "phrase", "words", "count"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block += [batch] if batch.num_rows else []
            if sum(part.nbytes for part in block) >= BLOCK_BYTES:
                yield from count(pa.Table.from_batches(block))
                block = []
        if block:
            yield from count(pa.Table.from_batches(block))

    found = chunks.select("lang", "chunk", "count").mapInArrow(run, PHRASES)
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def filter_bits(phrases: DataFrame) -> np.ndarray:
    """A table with the bit of every phrase of ``phrases`` set; its size does not depend on theirs."""
    place = F.aggregate(F.split("phrase", " "), F.crc32(F.col("lang").cast("binary")), lambda before, word: (
        before * HASH_FACTOR + F.crc32(F.concat(word, F.lit(" ")).cast("binary"))) % FILTER_BITS)
    cells = (phrases.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 AS int))")).alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 32, "<u4")
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def frequent_phrases(docs: DataFrame, most_words: int, least_count: int) -> DataFrame:
    """Phrases of up to ``most_words`` words found ``least_count`` times or more in their lang.

    Returns lang, phrase, words and count, with the number of all words as the
    count of the phrase of no words.
    """
    shared = most_words - 1
    chunks = stored_copy(chunk_counts(docs, shared), "chunks")
    often = (F.col("count") >= least_count) | (F.col("words") == 0)
    found = stored_copy(count_phrases(chunks, [0, 1], shared).where(often), "phrases")
    longest, frequent = found.where("words = 1"), []
    for length in range(2, most_words + 1):
        frequent.append(filter_bits(longest))
        longest = stored_copy(count_phrases(chunks, [length], shared, frequent).where(often), "phrases")
        found = found.unionByName(longest)
    return found


def collocations(docs: DataFrame, most_words: int = 3, least_count: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each lang whose words belong together most, from ``docs`` (lang, text).

    Words lie between spaces, tabs and the marks ``.,;:!?`` or line ends, which no phrase
    crosses; A-Z count as lower case. A phrase of 2 to ``most_words`` words with
    count a >= ``least_count`` scores floor(1000000 a a / (l r)) where l and r count its parts at
    the cut that gives the lowest score (the first of equal ones). A phrase goes if a longer one
    that holds it has ``covered_percent`` of its count or more.

    Returns lang, rank (by score, count, then phrase), phrase, a, l, r, n (all words
    of the lang) and score. A null lang is ``und``; null and empty texts have no
    words; repeated rows count each time.
    """
    counts = frequent_phrases(docs, most_words, least_count)
    found = counts.where("words >= 2").withColumnRenamed("count", "a")
    cut = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = (cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
           .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {name: f"cast({name} AS decimal(19, 0))" for name in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
        start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    longer = (found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))

    # the best of each part of a language come first, so that no task sorts all its phrases
    order = F.desc("best.score"), F.desc("a"), F.col("phrase")
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    ranked = (kept.withColumn("part", F.crc32(F.col("phrase").cast("binary")) % RANK_PARTS)
              .withColumn("rank", in_part).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n",
                                              "best.score")
