"""Connected components of a graph of any size, by randomised contraction.

In each round every node joins the neighbour (or itself) that comes first in a
random order, and the graph of the joined nodes is what is left to do. About
half of the nodes go in each round, whatever the shape of the graph: a star, a
long chain or one component that holds a third of all nodes. Each round's
tables are written to shared storage, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import stored_copy


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (a, b: long).

    Nodes of one component share a number, which is that of one of them. Loops
    and repeated edges do no harm; edges with a null are left out.
    """
    edges = stored_copy(edges.select("a", "b").dropna().distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(rounds))), F.col("b"))
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a"))
        both = both.union(edges.select("b", "b")).toDF("a", "b")
        joined = stored_copy(both.groupBy("a").agg(F.min_by("b", order).alias("to")).withColumnRenamed("a", "node"),
                             "joined")
        rounds.append(joined)
        left, right = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        edges = stored_copy(edges.join(left, "a").join(right, "b").where("to_a <> to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .distinct(), "edges")
    if not rounds:
        return edges.toDF("node", "component")
    found = rounds.pop().toDF("node", "component")
    while rounds:
        found = stored_copy(rounds.pop().join(found.toDF("to", "component"), "to", "left")
                            .select("node", F.coalesce("component", "to").alias("component")), "components")
    return found
