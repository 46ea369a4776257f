"""Linking user names that share contact details into identity groups.

Links are never expanded into all pairs: every name sharing a detail value
is linked to the smallest name holding that value (a star), which keeps the
edge list linear in the input.  Groups are the connected components of the
links (see ``label_components``).  Each round is written to the shared
checkpoint folder, so lineage stays short and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import write_once


def detail_links(rows: DataFrame, node: str, details: dict[str, Column]) -> DataFrame:
    """Star edges (src, dst) between nodes that share a non-null detail value."""
    parts = [rows.select(F.col(node).alias("node"), F.lit(name).alias("kind"),
                         expr.alias("val"))
             for name, expr in details.items()]
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    pairs = pairs.where(F.col("node").isNotNull() & F.col("val").isNotNull()).distinct()
    hub = pairs.groupBy("kind", "val").agg(F.min("node").alias("hub"))
    edges = pairs.join(hub, ["kind", "val"]).where(F.col("node") != F.col("hub"))
    return edges.select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()


def label_components(edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id of the component of every id in ``edges`` (s, d: long).

    In each round a node sees the smallest label among its neighbours.  It takes
    that label and also offers it to the node its old label names, so whole
    groups merge at once.  Then every node jumps to its label's label.  Rounds
    grow with the logarithm of a chain's length.  Labels only decrease, so a
    round that leaves their sum unchanged changed nothing, and the loop ends
    exactly then.
    """
    pairs = edges.where("s <> d").select("s", "d")
    both = write_once(pairs.unionAll(pairs.select("d", "s")).distinct(), "components")
    labels = write_once(both.groupBy(F.col("s").alias("id")).agg(F.min("d").alias("label"))
                        .select("id", F.least("id", "label").alias("label")), "components")
    total = _sum_of_labels(labels)
    while True:
        near = (both.join(labels.withColumnRenamed("id", "d"), "d")
                .groupBy(F.col("s").alias("id")).agg(F.min("label").alias("near")))
        lowest = F.least("label", "near")
        offers = labels.join(near, "id").select(F.explode(F.array(
            F.struct("id", lowest.alias("label")),
            F.struct(F.col("label").alias("id"), lowest.alias("label")))).alias("o"))
        spread = offers.groupBy("o.id").agg(F.min("o.label").alias("label"))
        jump = spread.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = write_once(spread.join(jump, "label").select("id", F.col("next").alias("label")),
                            "components")
        before, total = total, _sum_of_labels(labels)
        if total == before:
            return labels


def _sum_of_labels(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Nodes
    get ids in sorted order (a range-partitioned sort, then ids that grow with
    partition and position), so the smallest id is the smallest node.
    """
    ids = write_once(nodes.select("node").distinct().orderBy("node")
                     .withColumn("id", F.monotonically_increasing_id()), "components")
    src = ids.select(F.col("node").alias("src"), F.col("id").alias("s"))
    dst = ids.select(F.col("node").alias("dst"), F.col("id").alias("d"))
    labels = label_components(edges.join(src, "src").join(dst, "dst").select("s", "d"))
    names = ids.select(F.col("id").alias("label"), F.col("node").alias("label_node"))
    return (ids.join(labels, "id", "left")
            .select("node", F.coalesce("label", "id").alias("label"))
            .join(names, "label").select("node", F.col("label_node").alias("label")))


def identity_groups(labels: DataFrame, node_name: str) -> DataFrame:
    """(node, group_id, group_size) from component labels."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node_name), F.col("label").alias("group_id"), "group_size")
