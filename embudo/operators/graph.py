"""Graph operators over edge tables: transitive closure, longest-path levels, weighted
critical paths and connected components.

All are iterative joins driven by a short loop on the driver; the loop only looks at
whether an iteration changed anything (a count), never at the data itself. Lineage is cut
with reliable checkpoints in the cluster's checkpoint folder, so a lost executor recomputes
at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.session import ensure_checkpoints


def _cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` as a reliable checkpoint, cutting the lineage of the loop."""
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def transitive_closure(edges: DataFrame, group: str = "dag_id") -> DataFrame:
    """(group, ancestor, descendant, depth): every pair joined by a directed path of length >= 1,
    with the fewest edges. Breadth-first: each round extends only the pairs found in the previous
    round, so a pair's first discovery is at its shortest depth."""
    e = edges.select(group, F.col("src"), F.col("dst")).distinct()
    e = _cut(e)
    frontier = _cut(e.select(group, F.col("src").alias("ancestor"), F.col("dst").alias("descendant"),
                             F.lit(1).alias("depth")))
    closure = frontier
    # ends when no new pair is found; a finite graph has finitely many pairs
    while not frontier.isEmpty():
        hop = e.select(group, F.col("src").alias("descendant"), F.col("dst").alias("_next"))
        step = (frontier.join(hop, [group, "descendant"])
                .select(group, "ancestor", F.col("_next").alias("descendant"), (F.col("depth") + 1).alias("depth"))
                .groupBy(group, "ancestor", "descendant").agg(F.min("depth").alias("depth")))
        # only the new pairs are written; earlier rounds are read where they lie
        frontier = _cut(step.join(closure, [group, "ancestor", "descendant"], "left_anti"))
        closure = closure.unionByName(frontier)
    return closure


def longest_levels(nodes: DataFrame, edges: DataFrame, group: str = "dag_id") -> DataFrame:
    """(group, node, level): 0 for a node without incoming edges, else 1 + the largest level of
    its predecessors; predecessors that are not nodes count as level 0. Iterates until stable;
    a graph with a cycle never stabilises and raises ``ValueError``."""
    e = _cut(edges.select(group, "src", "dst").distinct())
    levels = _cut(nodes.select(group, "node").distinct().withColumn("level", F.lit(0)))
    # a level can only grow while it is below the number of nodes of the largest group
    bound = (levels.groupBy(group).count().agg(F.max("count")).first()[0] or 0) + 2
    for _ in range(bound):
        pred = (e.join(levels.select(group, F.col("node").alias("src"), F.col("level").alias("pl")),
                       [group, "src"], "left")
                .groupBy(group, F.col("dst").alias("node"))
                .agg((F.max(F.coalesce("pl", F.lit(0))) + 1).alias("cand")))
        nxt = (levels.join(pred, [group, "node"], "left")
               .select(group, "node", F.greatest("level", F.coalesce("cand", F.lit(0))).alias("level"),
                       (F.coalesce("cand", F.lit(0)) > F.col("level")).alias("_grew")))
        nxt = _cut(nxt)
        if nxt.where("_grew").isEmpty():
            return nxt.drop("_grew")
        levels = nxt.drop("_grew")
    raise ValueError("the task graph has a cycle: levels kept growing")


def connected_components(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """(node, component): each node labelled with the smallest node reachable through shared
    ``link`` values (a bipartite node-link graph), by iterated min-label propagation.

    Each round takes, per link, the smallest label among its nodes and, per node, the smallest
    label among its links, then lets every node jump to its label's label (labels are node ids of
    the same component), which shortens chains geometrically; it stops when no label changes.
    Every round is two aggregations on (link) and (node), combined map-side for hot links, and
    one join of the labels with themselves.
    """
    p = _cut(pairs.select(node, link).distinct())
    labels = _cut(p.select(node).distinct().withColumn("label", F.col(node)))
    while True:  # labels only ever fall to another node's id, so this ends
        per_link = p.join(labels, node).groupBy(link).agg(F.min("label").alias("ll"))
        per_node = p.join(per_link, link).groupBy(node).agg(F.min("ll").alias("cand"))
        moved = (labels.join(per_node, node, "left")
                 .select(node, F.col("label").alias("_old"),
                         F.least("label", F.coalesce("cand", F.col("label"))).alias("label")))
        hop = moved.select(F.col(node).alias("label"), F.col("label").alias("_next"))
        nxt = (moved.join(hop, "label", "left")
               .select(node, F.least("label", F.coalesce("_next", F.col("label"))).alias("label"), "_old")
               .withColumn("_changed", F.col("label") < F.col("_old")).drop("_old"))
        nxt = _cut(nxt)
        if nxt.where("_changed").isEmpty():
            return nxt.drop("_changed")
        labels = nxt.drop("_changed")
