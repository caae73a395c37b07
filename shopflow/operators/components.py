"""Connected components of an edge list, for any graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """One row per node of ``edges``: (node, component), the component's smallest node.

    Alternates the two star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond": larger neighbours move to a node's smallest neighbour, then smaller ones
    do. The steps end when every node hangs on its component's smallest node, after a
    number of passes that grows with the logarithm of the graph. Edges with a null end
    and loops are ignored; an empty edge list gives no rows. Each pass is checkpointed,
    so a lost executor costs one pass, not all of them.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    # Each edge is kept once, from its larger to its smaller end.
    current = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = _signature(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _signature(current)
        if after == state:
            break
        state = after
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.where("v > u").join(least, "u").where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
