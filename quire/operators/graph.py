"""Connected components of a large edge list by iterative min-label propagation.

Each round, nodes whose label changed offer it to their neighbours, and every
node takes the smallest: one join of the edges with the changed labels and one
aggregate, both balanced under hot nodes (the join splits skewed keys, the
aggregate is partial per task). Labels are checkpointed to the shared checkpoint
folder every round, so the lineage stays short and a lost executor recomputes one
round at most. Rounds go on until no label changes, however many that takes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, initial: DataFrame, label_node=None) -> DataFrame:
    """Smallest reachable label per node.

    ``edges`` has columns ``src`` and ``dst`` (undirected; both directions
    are added). ``initial`` has ``node`` and ``label`` (null for nodes that
    carry no label of their own). Returns ``node`` and ``label``.

    When labels name nodes (``label_node`` maps a label column to its node
    id), each round also jumps: a node passes a smaller label on to the node
    that its old label names, and takes its label's own label. That shortens
    chains geometrically instead of one hop per round.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    nodes = both.select(F.col("src").alias("node")).distinct()
    labels = nodes.join(initial, "node", "left").select(
        "node", "label", F.col("label").isNotNull().alias("_changed")).checkpoint(eager=True)
    rounds = 0
    while not labels.where("_changed").isEmpty():
        rounds += 1
        sent = labels.where("_changed").select(F.col("node").alias("src"), "label")
        offered = (both.join(sent, "src").groupBy(F.col("dst").alias("node"))
                   .agg(F.min("label").alias("_offered")))
        if label_node is not None:
            better = labels.join(offered, "node").where(F.col("_offered") < F.col("label"))
            passed_on = better.select(label_node(F.col("label")).alias("node"), "_offered")
            offered = offered.unionByName(passed_on).groupBy("node").agg(F.min("_offered").alias("_offered"))
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", "_offered").alias("label"),
            (F.col("_offered").isNotNull()
             & (F.col("label").isNull() | (F.col("_offered") < F.col("label")))).alias("_changed"))
        if label_node is not None:
            target = updated.select(F.col("node").alias("_target"), F.col("label").alias("_jump"))
            jumped = updated.join(target, label_node(F.col("label")) == F.col("_target"), "left")
            updated = jumped.select("node", F.least("label", "_jump").alias("label"),
                                    (F.col("_changed") | F.coalesce(F.col("_jump") < F.col("label"), F.lit(False)))
                                    .alias("_changed"))
        labels = updated.checkpoint(eager=True)
    log.info("connected components settled after %d rounds", rounds)
    return labels.select("node", "label")
