"""The prefix trie of conversations: which ones begin alike, and what that saves.

Conversations that share their first turns share nodes, so a model that keeps the
state of a node reads its turn once for all of them.

1. Each conversation becomes a path, the digests of its turns end to end. Equal paths
   are counted together, and the others sorted into shards by path, in which a
   node comes right before its subtree.
2. Each shard writes its part of the trie as balanced parentheses. The place where one
   closes, found over blocks of least excess, delimits a subtree; sums up to both of its
   ends give the conversations, leaves and savings in between.
3. Shards share only nodes on their spines, the paths of a shard's first and last
   conversation. What hangs off them is summed by shard, and the spines of all
   shards, two for each, merge into the nodes that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kirana.session import stored_copy

WORD = r"[^\x20\x09-\x0D]+"
#: Characters of a turn's digest in a path.
DIGEST = 32
#: Conversation ids that are joined into one text before a node's list is hashed.
ID_BLOCK = 4096
NO_ID = np.iinfo(np.int64).max

NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long")
#: A path with the words of its turns and, for each depth from 0 on, what a shard counted
#: there: conversations, the smallest conv_id, children, leaves and saved tokens.
SPINE = "spine struct<path: string, words: array<long>, counted: array<array<long>>>"


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """conv_id, path and words (for each turn) of every conversation of ``turns`` and ``ids``.

    ``turns`` has conv_id, turn, role and text. A null turn comes first, and turns of one
    number follow a fixed order of their contents; a null role or text is empty. ``ids`` (conv_id)
    adds conversations that may have no turns. Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.union(ids.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(F.col("conv_id").cast("long"), F.array_join("turns.digest", "").alias("path"),
                        F.col("turns.words").alias("words"))


def least_tree(values: np.ndarray, beyond: int) -> np.ndarray:
    """Blocks of ``values`` as a binary tree: block i holds the least of blocks 2i and 2i + 1."""
    size = 1 << len(values).bit_length()
    tree = np.full(2 * size, beyond)
    tree[size:size + len(values)] = values
    while size > 1:
        tree[size // 2:size] = np.minimum(tree[size:2 * size:2], tree[size + 1:2 * size:2])
        size //= 2
    return tree


def closing_places(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses at ``opens`` close: the next places with less excess than there."""
    tree = least_tree(excess, -1)
    size = len(tree) // 2
    goal, block = excess[opens] - 1, opens + 1 + size
    while len(on := np.flatnonzero(tree[block] > goal)):
        # go on with the next block, or with one twice as large if that starts there too
        following = block[on] + 1
        block[on] = np.where(following % 2 == 0, following // 2, following)
    while len(down := np.flatnonzero(block < size)):
        left = 2 * block[down]
        block[down] = np.where(tree[left] <= goal[down], left, left + 1)
    return block - size


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each pair of bounds."""
    tree = least_tree(values, NO_ID)
    low, high, least = low + len(tree) // 2, high + len(tree) // 2, np.full(len(low), NO_ID)
    while (low < high).any():
        for end, block in ((low, low), (high, high - 1)):
            odd = (low < high) & (end % 2 == 1)
            least[odd] = np.minimum(least[odd], tree[block[odd]])
        low, high = (low + 1) // 2, high // 2
    return least


class Trie:
    """The nodes on some sorted, different paths, in the order in which they open.

    ``counted`` has a row for each entry of ``owner`` and ``at``: what is known of the node at
    depth ``at`` on path ``owner`` besides what the paths show.
    """

    def __init__(self, paths: list[str], words: list[list[int]], owner: np.ndarray, at: np.ndarray,
                 counted: np.ndarray) -> None:
        depths = np.array([len(path) // DIGEST for path in paths])
        shared = np.array([-1] + [common_turns(a, b) for a, b in zip(paths, paths[1:])])
        opened = depths - shared
        self.last = np.cumsum(opened) - 1
        total = int(self.last[-1]) + 1
        path = np.repeat(np.arange(len(paths)), opened)
        self.depth = np.arange(total) - (self.last - depths)[path]
        self.by_depth = np.sort(self.depth * total + np.arange(total))
        self.parent = np.where(self.depth > 0, self.find(self.depth - 1, np.arange(total)), -1)
        self.name, turn_words = [], []
        for text, own, new, depth in zip(paths, words, opened.tolist(), depths.tolist()):
            digest = hashlib.md5()
            for d in range(depth + 1):
                digest.update(text[(d - 1) * DIGEST:d * DIGEST].encode() if d else b"")
                if d > depth - new:
                    self.name.append(digest.hexdigest())
                    turn_words.append(own[d - 1] if d else 0)
        self.words = np.array(turn_words)

        # parentheses: before a path opens its nodes, those that it does not share close
        open_at = np.arange(total) + (self.last - opened - shared)[path]
        sign = np.full(2 * total, -1)
        sign[open_at] = 1
        end = np.arange(total) + (closing_places(np.cumsum(sign), open_at) - open_at + 1) // 2

        def inside(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(values)))
            return sums[end] - sums[:total]

        known = np.zeros((5, total), np.int64)
        known[1] = NO_ID
        node = self.find(at, self.last[owner])
        for kind in (0, 2, 3, 4):
            np.add.at(known[kind], node, counted[:, kind])
        np.minimum.at(known[1], node, counted[:, 1])
        self.known = known
        convs = inside(known[0])
        children = np.bincount(self.parent[1:], minlength=total) + known[2]
        leaf = (sign[open_at + 1] < 0) & (known[2] == 0)
        self.totals = np.array([convs, least_between(known[1], np.arange(total), end), children,
                                inside(leaf + known[3]), inside((convs - 1) * self.words + known[4])])

    def find(self, depth: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The latest nodes of a depth that open no later than ``last``."""
        total = len(self.depth)
        return self.by_depth[np.searchsorted(self.by_depth, depth * total + last, "right") - 1] % total

    def rows(self, nodes: np.ndarray, open_ended: np.ndarray) -> list[pa.Array]:
        """The columns of NODES; the parent's conv_id is left out where that node is ``open_ended``."""
        parent = self.parent[nodes]
        names = np.array([*self.name, None], object)
        convs, conv_id, children, leaves, saved = self.totals[:, nodes]
        return [pa.array(names[nodes], pa.string()), pa.array(names[parent], pa.string()), pa.array(self.depth[nodes]),
                pa.array(conv_id), pa.array(self.totals[1][parent], mask=(parent < 0) | open_ended[parent]),
                pa.array(convs), pa.array(children), pa.array(leaves), pa.array(saved)]


def common_turns(a: str, b: str) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


def shard_nodes(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    """The nodes of a shard (path, words, n, conv_id; sorted) that no other can share, and its two spines."""
    paths, words = shard["path"].to_pylist(), shard["words"].to_pylist()
    every = np.arange(len(paths))
    counted = np.zeros((len(paths), 5), np.int64)
    counted[:, 0], counted[:, 1] = shard["n"].to_numpy(), shard["conv_id"].to_numpy()
    trie = Trie(paths, words, every, np.array([len(path) // DIGEST for path in paths]), counted)
    ends = sorted({0, len(paths) - 1})
    spines = [trie.find(np.arange(len(paths[i]) // DIGEST + 1), trie.last[i]) for i in ends]
    on_spine = np.zeros(len(trie.depth) + 1, bool)
    on_spine[np.concatenate(spines)] = True
    inner = np.flatnonzero(~on_spine[:-1])
    hanging = inner[on_spine[trie.parent[inner]]]
    known = trie.known.copy()
    for kind, value in ((0, trie.totals[0]), (2, np.ones_like(trie.depth)), (3, trie.totals[3]), (4, trie.totals[4])):
        np.add.at(known[kind], trie.parent[hanging], value[hanging])
    np.minimum.at(known[1], trie.parent[hanging], trie.totals[1][hanging])
    rows = []
    for i, spine in zip(ends, spines):
        rows.append({"path": paths[i], "words": words[i], "counted": known[:, spine].T.tolist()})
        # nodes on both spines count with the first
        known[:, spine] = np.array([[0], [NO_ID], [0], [0], [0]])
    columns = trie.rows(inner, on_spine)
    nodes = pa.Table.from_arrays([*columns, pa.nulls(len(inner), schema.field("spine").type)], schema=schema)
    return pa.concat_tables([nodes, pa.Table.from_pylist([{"spine": row} for row in rows], schema)])


def spine_nodes(spines: pa.Table, schema: pa.Schema) -> pa.Table:
    """The nodes on the spines of all shards."""
    rows = sorted(spines["spine"].to_pylist(), key=lambda row: row["path"])
    sizes = [len(row["counted"]) for row in rows]
    trie = Trie([row["path"] for row in rows], [row["words"] for row in rows], np.repeat(np.arange(len(rows)), sizes),
                np.concatenate([np.arange(size) for size in sizes]), np.concatenate([row["counted"] for row in rows]))
    every = np.arange(len(trie.depth))
    return pa.Table.from_arrays(trie.rows(every, np.zeros(len(every) + 1, bool)), schema=schema)


def map_whole(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to each partition of ``df`` that has rows, as one Arrow table."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            yield from function(pa.Table.from_batches(batches), arrow).to_batches()

    return df.mapInArrow(run, schema)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations in ``paths`` (conversation_paths).

    Returns node and parent (digests of their paths; the root has no parent), depth in turns, conv_id (the
    smallest of a conversation that begins so) and that of the parent, n_convs,
    n_children, n_leaves (nodes without children in the subtree, itself included) and saved_tokens: over the subtree,
    the words of each node's turn times the conversations that need not read it again.
    Without conversations there are no nodes. A path takes 32 bytes a turn and must fit into a row.
    """
    different = stored_copy(paths.groupBy("path").agg(F.first("words").alias("words"), F.count("*").alias("n"),
                                                      F.min("conv_id").alias("conv_id")), "paths")
    shards = different.repartitionByRange("path").sortWithinPartitions("path")
    found = stored_copy(map_whole(shards, shard_nodes, f"{NODES}, {SPINE}"), "trie")
    # two rows for each shard, however many conversations it has
    shared = stored_copy(map_whole(found.where("spine IS NOT NULL").select("spine").repartition(1), spine_nodes, NODES),
                         "spines")
    inner = found.where("spine IS NULL").drop("spine")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hanging = inner.where("parent_conv_id IS NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return shared.unionByName(inner.where("parent_conv_id IS NOT NULL")).unionByName(hanging.select(inner.columns))


def member_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    The ids are joined in blocks first, so that a node where very many conversations
    end takes few rows, which are hashed one after the other.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = (paths.groupBy(F.md5(F.col("path").cast("binary")).alias("node"), block.alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for following, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if following == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = following, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())],
                                             names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])],
                                             names=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        run, "node string, ends_sha256 string")
