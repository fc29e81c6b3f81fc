"""Connected components: inside one task on arrays, and over a whole edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.session import materialized


def roots_of(parent: np.ndarray) -> np.ndarray:
    """Every position's root, following ``parent`` to the end."""
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the sets of a[i] and b[i] for every i; the smallest position is a set's root."""
    parent = roots_of(parent)
    while a.size:
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        parent = roots_of(parent)
    return parent


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both are a
    minimum per node joined back to the edges, so a node with very many edges
    is a skewed join that adaptive execution splits, never one task's group.
    Each round is written to the shared folder, which cuts the lineage.
    Null ends and loops are ignored; no edges give an empty table.
    """
    a, b = F.col(src).cast("long"), F.col(dst).cast("long")
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    mark = None
    while True:
        links = materialized(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        ways = links.union(links.select("v", "u")).toDF("u", "v")
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        wide = ways.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            wide.join(least, "u").where("v > m").select("v", "m")
            .union(least).toDF("u", "v").distinct()
        )
    return links.select("u", "v").union(links.select("v", "v").distinct()).toDF("node", "component")
