"""Connected components of an undirected graph held as an edge DataFrame.

Labels start as the node ids and repeatedly take the least label among a
node's neighbours, then jump to the label of their label (pointer jumping),
until no label changes. Each round is a join and an aggregation; labels are
checkpointed every round so the lineage stays short, and the loop only reads
one count per round on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a partition of the checkpointed tables, so that small graphs don't leave many tiny files.
PARTITION_ROWS = 200_000


def _kept(df: DataFrame, rows: int) -> DataFrame:
    return df.coalesce(max(1, -(-rows // PARTITION_ROWS))).checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the least node id in its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough).
    """
    edges = edges.where("src != dst").select("src", "dst").checkpoint(eager=True)
    n_edges = edges.count()
    both = edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    both = _kept(both.select("e.*").distinct(), 2 * n_edges)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).checkpoint(eager=True)
    n_nodes = labels.count()
    labels = labels.coalesce(max(1, -(-n_nodes // PARTITION_ROWS)))
    while n_edges:
        offered = both.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).alias("old")
        )
        # each node's own row carries its old label along
        spread = labels.select("node", "label", F.col("label").alias("old")).unionByName(offered).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old")
        )
        hop = spread.join(spread.select(F.col("node").alias("_via"), F.col("label").alias("_far")), F.col("label") == F.col("_via"), "left")
        label = F.least("label", F.coalesce("_far", "label"))
        labels = _kept(hop.select("node", label.alias("label"), (label != F.col("old")).alias("changed")), n_nodes)
        if labels.where("changed").isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
