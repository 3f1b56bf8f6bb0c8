"""SimHash near-duplicates, with Pigeonring filtering of candidates.

A fingerprint has 64 bits, cut into segments that form a ring. If two
fingerprints differ in at most ``distance`` bits, then from some segment on,
every run of l segments holds at most l / segments of these bits. The runs
that may hold no bit at all are a key for an equality join; the budgets of the
longer runs discard candidates before the full comparison.

Equal fingerprints are one node, however many documents share them. Where more
than ``CROWD`` fingerprints share a key, pairs are not listed. There each
fingerprint is filed under itself and under the 64 that differ from it in one
bit: two of them meet under some entry exactly if they differ in at most two
bits, and no entry can hold more than 65.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kirana.llm.components import connected_components
from kirana.llm.texts import map_texts
from kirana.session import stored_copy

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
SEGMENTS = 5
#: Fingerprints under one key that are compared pair by pair.
CROWD = 64
#: Shingles whose bits are counted at once.
BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed long; 0 without words.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats
    included. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    total = len(words) - n + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        block = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def segment_masks(segments: int) -> list[int]:
    """Masks of the ring's segments, as signed longs."""
    ends = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def chain_keys(bits: Column, segments: int, distance: int) -> Column:
    """For each start, the segments of the runs that may not differ at all."""
    masks = segment_masks(segments)
    exact = max(length for length in range(segments + 1) if length * distance < segments)
    keys = []
    for start in range(segments):
        mask = 0
        for i in range(exact):
            mask |= masks[(start + i) % segments]
        keys.append(F.struct(F.lit(start).alias("start"), bits.bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def within_budgets(start: Column, differing: Column, segments: int, distance: int) -> Column:
    """Whether each run from ``start`` on holds no more differing bits than its share."""
    masks = segment_masks(segments)
    cases = F.lit(False)
    for first in range(segments):
        mask, fits = 0, F.lit(True)
        for length in range(1, segments + 1):
            mask |= masks[(first + length - 1) % segments]
            fits &= F.bit_count(differing.bitwiseAND(F.lit(mask))) <= length * distance // segments
        cases = F.when(start == first, fits).otherwise(cases)
    return cases


def near_pairs(prints: DataFrame, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``bits`` that connect all within two bits."""
    keyed = prints.select("bits", F.explode(chain_keys(F.col("bits"), segments, DISTANCE)).alias("key"))
    keyed = keyed.select("bits", "key.start", "key.value")
    crowded = stored_copy(keyed.groupBy("start", "value").count().where(F.col("count") > crowd)
                          .select("start", "value"), "crowded")
    sparse = keyed.join(crowded, ["start", "value"], "left_anti")
    other = sparse.withColumnRenamed("bits", "other")
    differing = F.col("bits").bitwiseXOR(F.col("other"))
    pairs = (sparse.join(other, ["start", "value"])
             .where((F.col("bits") < F.col("other")) & within_budgets(F.col("start"), differing, segments, DISTANCE)
                    & (F.bit_count(differing) <= DISTANCE))
             .select(F.col("bits").alias("a"), F.col("other").alias("b")))

    dense = keyed.join(crowded, ["start", "value"], "left_semi").select("bits").distinct()
    entries = F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")
    met = (dense.select("bits", F.explode(entries).alias("entry")).groupBy("entry")
           .agg(F.collect_set("bits").alias("group")).where(F.size("group") > 1))
    stars = met.select(F.array_min("group").alias("a"), F.explode("group").alias("b")).where("a <> b")
    return pairs.union(stars)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by near equal fingerprints.

    Returns doc_id, bits (the fingerprint as a long) and component_id, the
    smallest doc_id that links of at most two differing bits lead to, its own
    included. A null or empty text has fingerprint 0 and is linked like any
    other. There is one row for each row of ``docs``; other columns are
    ignored.
    """
    def measure() -> Callable[[bytes], tuple]:
        return lambda text: (fingerprint(text, shingle_words),)

    found = stored_copy(map_texts(docs, measure, "bits long"), "fingerprints")
    prints = stored_copy(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "prints")
    linked = connected_components(near_pairs(prints)).withColumnRenamed("node", "bits")
    grouped = stored_copy(prints.join(linked, "bits", "left")
                          .withColumn("component", F.coalesce("component", "bits")), "linked")
    firsts = stored_copy(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "firsts")
    named = stored_copy(grouped.join(firsts, "component").select("bits", "component_id"), "named")
    return found.join(named, "bits").select("doc_id", "bits", "component_id")
