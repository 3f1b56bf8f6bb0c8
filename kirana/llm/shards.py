"""Sharding by a k-d tree: equal bytes in each shard, like documents together.

Documents are points whose coordinates are metadata: language, length and a
hash of the text, all of which copies have in common. Each node of the tree is
split at the weighted median of its widest dimension, the one with most
distinct values relative to the table's, until every leaf is one shard. All
nodes of a level are split at once.

A median is found by descent over the digits of a 192-bit order key:
coordinate, text hash and document. Each pass adds up the bytes by digit, so
the driver sees at most nodes x 4096 sums and no task holds a node's rows.
Texts that are equal follow each other in the order, whatever dimension is
cut. They stay together, except that a median splits a group that is too large
to go to one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import stored_copy

DIMENSIONS = ("lang", "n_chars", "text_hash")
DIGIT_BITS = 12
#: A group of equal texts up to this share of a shard is not split.
GROUP_SLACK = 0.02
#: Documents per shard that one task numbers.
SLICE_ROWS = 1_000_000


def ordered(value: Column, kind: str) -> Column:
    """A long that sorts numbers by size and any other value by its hash; null comes first."""
    number = value.cast("long") if kind in ("tinyint", "smallint", "int", "bigint") else F.xxhash64(value)
    return F.coalesce(number, F.lit(-(1 << 63)))


def digit(key: str, level: int) -> Column:
    """Digit ``level`` of a long, most significant first, in the order of signed numbers."""
    shift = max(0, 64 - DIGIT_BITS * (level + 1))
    bits = min(DIGIT_BITS, 64 - DIGIT_BITS * level)
    flipped = F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(flipped, shift).bitwiseAND(F.lit((1 << bits) - 1))


def widest(points: DataFrame, names: list[str], spread: dict[str, int]) -> dict[int, str]:
    """By node, the dimension that keeps the largest share of the table's distinct values."""
    rows = points.groupBy("node").agg(*(F.approx_count_distinct(name).alias(name) for name in names)).collect()
    return {row["node"]: max(names, key=lambda name: (row[name] > 1, row[name] / spread[name])) for row in rows}


def medians(points: DataFrame, shares: dict[int, float], slack: float) -> dict[int, tuple]:
    """By node, the key (k0, k1, k2) before which ``shares[node]`` of its bytes lie.

    Descends digit by digit. A node is done when a digit holds a single
    document or one group of equal texts of at most ``slack`` bytes.
    """
    fixed = {node: [] for node in shares}
    before: dict[int, float] = {}
    target: dict[int, float] = {}
    per_key = -(-64 // DIGIT_BITS)
    keys = ("k0", "k1", "k2")
    open_nodes = set(shares)
    for depth in range(per_key * len(keys)):
        inside = F.lit(False)
        for node in open_nodes:
            same = F.col("node") == node
            for level, value in enumerate(fixed[node]):
                same &= digit(keys[level // per_key], level % per_key) == value
            inside |= same
        sums = (points.where(inside).groupBy("node", digit(keys[depth // per_key], depth % per_key).alias("digit"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
        for node in list(open_nodes):
            own = sorted((row["digit"], row["size"], row["rows"]) for row in sums if row["node"] == node)
            if depth == 0:
                before[node], target[node] = 0, shares[node] * sum(size for _, size, _ in own)
            for value, size, rows in own:
                last = (value, size, rows) == own[-1]
                if before[node] + size > target[node] or last:
                    fixed[node].append(value)
                    if rows == 1 or (depth == 2 * per_key - 1 and size <= slack):
                        # it goes to the side that it leaves more even
                        if target[node] - before[node] > size / 2:
                            fixed[node][-1] += 1
                        open_nodes.discard(node)
                    break
                before[node] += size
        if not open_nodes:
            break
    return {node: tuple(values) for node, values in fixed.items()}


def before_cut(values: tuple) -> Column:
    """Whether a row's digits come before those of a cut."""
    per_key = -(-64 // DIGIT_BITS)
    result = F.lit(False)
    for level in reversed(range(len(values))):
        own = digit(("k0", "k1", "k2")[level // per_key], level % per_key)
        result = (own < values[level]) | ((own == values[level]) & result)
    return result


def kd_tree_shards(docs: DataFrame, n_shards: int = 16, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Put every document of ``docs`` into one of ``n_shards`` shards of near equal bytes.

    A document's size is its UTF-8 bytes plus one; a null text counts as
    empty. Returns doc_id, size, text_crc32 (that of an empty text for null),
    shard and slot, the document's gapless number within its shard. Metadata
    columns that ``docs`` lacks are left out; nulls in them sort first. Shards
    differ by about one document for each level of the tree, so with fewer
    documents than shards some shards stay empty.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    names = [name for name in dimensions if name in docs.columns or name == "text_hash"]
    coordinates = [(F.xxhash64(data) if name == "text_hash" else ordered(F.col(name), docs.schema[name].dataType.simpleString()))
                   .alias(f"d_{name}") for name in names]
    points = stored_copy(docs.select("doc_id", (F.octet_length(data).cast("long") + 1).alias("size"),
                                     F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("k1"),
                                     F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("k2"), *coordinates), "points")
    names = [f"d_{name}" for name in names]
    total = points.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"),
                       *(F.approx_count_distinct(name).alias(name) for name in names)).first()

    # a node covers the shards from its own number on
    shard, leaves = F.lit(0), {0: n_shards}
    while max(leaves.values()) > 1:
        nodes = points.withColumn("node", shard)
        axis = widest(nodes, names, {name: max(1, total[name]) for name in names})
        key = F.lit(0).cast("long")
        for node, name in axis.items():
            key = F.when(F.col("node") == node, F.col(name)).otherwise(key)
        halves = {node: n // 2 for node, n in leaves.items() if n > 1}
        # a node without documents needs no cut
        cuts = medians(nodes.withColumn("k0", key),
                       {node: half / leaves[node] for node, half in halves.items() if node in axis},
                       GROUP_SLACK * (total["bytes"] or 0) / n_shards)
        moved = F.lit(0)
        for node, cut in cuts.items():
            moved = F.when((F.col("node") == node) & ~before_cut(cut), halves[node]).otherwise(moved)
        points = stored_copy(nodes.withColumn("k0", key).withColumn("shard", F.col("node") + moved).drop("node", "k0"),
                             "nodes")
        shard = F.col("shard")
        leaves = {start: n for node, n in leaves.items() for start, n in
                  ([(node, halves[node]), (node + halves[node], n - halves[node])] if node in halves else [(node, n)])}
    if "shard" not in points.columns:
        points = points.withColumn("shard", shard)
    return numbered(points.select("doc_id", "size", "text_crc32", "shard", "k2"), total["rows"] // n_shards)


def numbered(docs: DataFrame, shard_rows: int) -> DataFrame:
    """Add the gapless slot of each document in its shard.

    A shard is numbered slice by slice; a slice starts where the rows of those
    before it end. There is one slice for each million documents of a shard.
    """
    n_slices = shard_rows // SLICE_ROWS + 1
    docs = docs.withColumn("slice", F.pmod("k2", F.lit(n_slices)))
    counts = docs.groupBy("shard", "slice").count()
    starts = counts.select("shard", "slice", (F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
                                              - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("k2", "doc_id", "text_crc32"))
    return (docs.withColumn("within", within).join(starts, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
