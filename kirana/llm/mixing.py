"""Mixing the documents of several sources to target weights.

The mix is a row of slots, each of which takes a block of words from one source:

1. The words of the mix are shared among the sources by weight. No source gives
   more than a fixed number of times its size; what it can't give goes to the others.
2. The slots of all sources lie end to end on a line, as long for each source as
   its share. Van der Corput points, the bit-reversed slot times, hop over that line,
   so that every stretch of the mix holds all sources in near their shares.
3. The slots of a source are ranked by time, and the one of rank r takes block r of
   the source's shuffled documents, which start anew when all are used up.

Ranks and running sums are taken in two steps, inside parts of bounded size and over
the sums of the parts, so that a source with most of the rows still spans many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.stats import join_stats
from kirana.session import stored_copy

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
#: Rows or slots of a part, inside which one task sums or ranks them.
PART_ROWS = 1 << 16


@dataclass(frozen=True)
class Mix:
    """What a mix takes from where.

    ``documents`` has one row for each input row: doc_id, source, size and
    source_size in words, the source's target, and source_number and start, the
    place in the source's shuffled documents. ``schedule`` has one row for each part of
    a document in a slot: slot (its time in the mix), source_number, start, doc_id,
    first_word (from 0) and words.
    """

    documents: DataFrame
    schedule: DataFrame


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """The words that each source (source, source_size) gives to a mix as large as all of them.

    Sources in code point order, null last, have ``weights`` in turn. A target stops
    at ``most_repeats`` times the source's size; the others share the excess by
    weight. There is one row for each source, few enough for one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_number") % len(weights) + 1)
    everything = Window.partitionBy()
    # Sources by how soon they reach their limit. While those before are at theirs, the
    # rest have `level` words for each unit of weight; it is greatest where the limits end.
    soonest = Window.orderBy(F.col("most") / F.col("weight"), "source_number")
    given = F.coalesce(F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - given) / F.sum("weight").over(
        soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("source_number", number).withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * most_repeats).withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_number", "source_size", "target"))


def with_start(df: DataFrame, group: str, part: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of ``group`` that come before, by ``part`` and then ``order``."""
    earlier = (Window.unboundedPreceding, -1)
    parts = df.groupBy(group, part).agg(F.sum(value).alias("in_part"))
    before = F.sum("in_part").over(Window.partitionBy(group).orderBy(part).rowsBetween(*earlier))
    starts = parts.select(group, part, F.coalesce(before, F.lit(0)).alias("before_part"))
    inside = F.sum(value).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(*earlier))
    return (df.join(starts, [group, part]).withColumn(name, F.col("before_part") + F.coalesce(inside, F.lit(0)))
            .drop("before_part"))


def mix_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3,
                block_words: int = BLOCK_WORDS) -> Mix:
    """Mix ``docs`` (doc_id, source, text) by the ``weights`` of their sources.

    Each source gives its target, rounded to whole words, and no document is taken
    more than ``most_repeats`` times. Null and empty texts have no words and are
    never taken; a null source is a source. Rows that repeat a doc_id count each for
    themselves. The same documents always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored_copy(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    parts = sized.count() // PART_ROWS + 1
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    given = F.round("target").cast("long")
    slots = F.ceil(F.col("given") / block_words)
    sources = stored_copy(
        sources.withColumn("given", given).withColumn("slots", slots)
        .withColumn("first_slot", F.sum("slots").over(Window.orderBy("source_number")) - F.col("slots")), "sources")

    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    placed = join_stats(sized, sources, "source", "inner").withColumn("shuffled", shuffled)
    placed = with_start(placed.withColumn("part", F.pmod("shuffled", F.lit(parts))), "source_number", "part",
                        ["shuffled", "doc_id", "size"], F.col("size"), "start")
    documents = stored_copy(placed.select("doc_id", "source", "size", "source_size", "target", "source_number",
                                          "start", "given"), "shuffled-documents")

    # The r-th slot of a source in time takes its r-th block.
    timed = slot_times(sources, sources.agg(F.sum("slots")).first()[0] or 0)
    ranked = with_start(timed.withColumn("part", F.floor(F.col("slot") / PART_ROWS)), "source_number", "part",
                        ["slot"], F.lit(1), "block")

    last_pass = F.floor((F.col("given") - 1 - F.col("start")) / F.col("source_size"))
    begins = F.col("start") + F.col("round") * F.col("source_size")
    pieces = (documents.where("size > 0 and start < given")
              .withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
              .withColumn("begins", begins).withColumn("ends", F.least(F.col("begins") + F.col("size"), "given"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begins") / block_words),
                                                        F.floor((F.col("ends") - 1) / block_words)))))
    low = F.greatest("begins", F.col("block") * block_words)
    high = F.least("ends", (F.col("block") + 1) * block_words)
    schedule = pieces.join(ranked.select("source_number", "block", "slot"), ["source_number", "block"]).select(
        "slot", "source_number", "start", "doc_id", (low - F.col("begins")).alias("first_word"), (high - low).alias("words"))
    return Mix(documents.drop("given"), schedule)


def slot_times(sources: DataFrame, total: int) -> DataFrame:
    """The time of each slot on the line of ``total`` slots, with its source_number.

    The times are the van der Corput sequence in whole numbers: the slot's place
    with its bits reversed.
    """
    bits = max(1, (total - 1).bit_length())
    # Sources are cut into stretches first, which spreads the slots of a large one over tasks.
    stretches = sources.where("slots > 0").select(
        "source_number", "first_slot", "slots",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / PART_ROWS))).alias("stretch"))
    places = stretches.repartition("source_number", "stretch").select("source_number", F.explode(F.sequence(
        F.col("first_slot") + F.col("stretch") * PART_ROWS,
        F.col("first_slot") + F.least(F.col("slots"), (F.col("stretch") + 1) * PART_ROWS) - 1)).alias("place"))
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("place"), bits, "0")), 2, 10)
    return places.select("source_number", reversed_bits.cast("long").alias("slot"))


def words_taken(mix: Mix) -> DataFrame:
    """The documents of ``mix`` with ``taken``, the words that it takes of each, repeats counted."""
    taken = mix.schedule.groupBy("source_number", "start").agg(F.sum("words").alias("words"))
    joined = mix.documents.join(taken, ["source_number", "start"], "left")
    # a document without words shares its start with the next one
    return joined.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("words", F.lit(0).cast("long")))
                             .otherwise(0)).drop("words")
