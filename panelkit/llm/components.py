"""Connected components of a link table that may be far larger than one machine.

The links are rewired by alternating star operations: every node links its
larger neighbours, then its smaller ones, to the smallest node it can see.
Components keep their nodes throughout, and after a few rounds each one is a
star around its smallest node.  Each round is made of aggregations that combine
before the shuffle and joins that Spark can split, so a node with very many
links never lands whole in one task.  The links of a round are saved as a table,
which cuts the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.workspace import Workspace


def _link_to_least(links: DataFrame, *, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each ``node`` to the least node around it."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = links.join(least, "node")
    if larger:
        return joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    moved = joined.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return moved.where("node > other")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame, workspace: Workspace, name: str = "links") -> DataFrame:
    """(doc_id, component) for every node of ``links`` (two bigint columns), component being the least node reachable.

    Self-links are ignored; nodes without any other link are absent from the result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    start = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links = workspace.save(start, f"{name}-0")
    before = _fingerprint(links)
    for step in count(1):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars = _link_to_least(_link_to_least(both, larger=True).distinct(), larger=False).distinct()
        after = workspace.save(stars, f"{name}-{step}")
        workspace.remove(f"{name}-{step - 1}")
        links, state = after, _fingerprint(after)
        if state == before:
            break
        before = state
    members = links.select(F.col("node").alias("doc_id"), F.col("other").alias("component"))
    roots = links.select(F.col("other").alias("doc_id")).distinct()
    return members.unionByName(roots.withColumn("component", F.col("doc_id")))
