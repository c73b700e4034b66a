"""Graph traversal to arbitrary depth in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory, so query plans stay small and a lost
executor costs at most one iteration. Resolved parts of the graph drop out of later iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.storage.scratch import materialize


def resolve_chains(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Resolve chains of `node` -> `next` edges to their terminal nodes by pointer jumping.

    Each node may have at most one outgoing edge per group of `keys`. Adds `last`, the terminal
    node, and `hops`, the number of edges traversed. Both are null for a chain that enters a cycle.
    Each iteration doubles the distance covered.
    """
    pending = materialize(
        edges.withColumns(
            {
                "last": F.col("next"),
                "hops": F.lit(1).cast("long"),
                "ended": F.lit(False),
            }
        )
    )
    resolved: list[DataFrame] = []
    while True:
        successors = union_all([*resolved, pending]).select(
            *keys,
            F.col("node").alias("last"),
            F.struct("last", "hops", "ended").alias("onward")
        )
        updated = null_safe_join(
            pending, successors, [*keys, "last"], "left"
        ).withColumns(
            {
                "last": F.coalesce("onward.last", "last"),
                "hops": F.col("hops") + F.zeroifnull("onward.hops"),
                "ended": F.coalesce("onward.ended", F.lit(True)),
            }
        )
        updated = materialize(updated.drop("onward"))
        resolved.append(updated.filter("ended"))
        pending = updated.filter("NOT ended")
        # A terminating chain has suffixes of every shorter length, so if an iteration resolves
        # nothing, all remaining chains lead into cycles.
        if resolved[-1].isEmpty() or pending.isEmpty():
            return union_all([*resolved, pending.drop("last", "hops")]).drop("ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a` - `b` with its `component` representative.

    Nodes that have only self-loops are excluded. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): every node is merged into the
    neighbour with the smallest hash, using a new seed in each iteration, which shrinks any graph
    by a constant factor on average.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_simplify_edges(edges))
    while not mappings or not edges.isEmpty():
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        edges = materialize(
            _simplify_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: itself or a neighbour, whichever has the smallest hash."""
    hashes = (
        F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("end"))
        for side in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashes).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges."""
    df = edges.filter(F.col("a") != F.col("b"))
    return df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = null_safe_join(df, lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
