"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.session import materialize


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``(a, b)`` and the smallest node that they connect it with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    labels = np.arange(len(nodes))
    while True:
        before = labels.copy()
        for one, other in ((a, b), (b, a)):
            # The node that stands for an end follows the other end, and all behind it follow too.
            np.minimum.at(labels, before[one], before[other])
        labels = labels[labels]
        if (labels == before).all():
            return nodes, nodes[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links ``(a, b)``, named by its smallest node.

    Every round a node takes the smallest label among its own and its
    neighbours', then the label which that node had; it ends when a round
    changes nothing.  Labels are materialized each round, so a lost executor
    costs one round.  A node with very many links is no single task's work:
    labels are minima, partly computed before the shuffle, and the joins are
    ones that adaptive execution can split.  Links with a null end are ignored.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    both = materialize(both.where("node IS NOT NULL AND other IS NOT NULL").distinct())
    labels = materialize(
        both.groupBy("node")
        .agg(F.min("other").alias("other"))
        .select("node", F.least("node", "other").alias("component"))
    )
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select(
            "node", F.least("component", "heard").alias("nearer"), F.col("component").alias("before")
        )
        hop = labels.select(F.col("node").alias("nearer"), F.col("component").alias("further"))
        rounded = materialize(
            nearer.join(hop, "nearer").select(
                "node", F.least("nearer", "further").alias("component"), "before"
            )
        )
        labels = rounded.select("node", "component")
        if rounded.where(F.col("component") != F.col("before")).isEmpty():
            return labels
