"""Groups of linked items: connected components, and pair work split into bounded tiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the links, component being its smallest node.

    Alternates two steps until nothing changes: each node hangs its larger neighbours under its
    smallest neighbour, then its smaller ones.  Only minima are gathered per node, so a node with
    very many links needs no task of its own size; no links at all give an empty table.
    """
    arcs = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(),
                  "components")
    before = None
    while True:
        both = arcs.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(arcs.select("lo", "hi"))
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        hung = (both.where("near > node").join(smallest, "node")
                .select(F.col("near").alias("hi"), F.col("root").alias("lo")).distinct())
        lowest = hung.groupBy("hi").agg(F.min("lo").alias("root"))
        moved = hung.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi <> lo")
        arcs = stored(moved.union(lowest).distinct(), "components")
        now = arcs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = arcs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return arcs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def tile_groups(rows: DataFrame, keys: list[str], spread: Column, limit: int) -> DataFrame:
    """Cut groups of over ``limit`` rows into slices, so that all pairs of a group can be compared
    in tasks of at most about two slices.

    Adds ``tile_a <= tile_b``, the two slices that meet in a tile, and ``slice``, the row's own.
    Every pair of rows of a group shares at least one tile; two rows of one slice count only in the
    tile where both numbers are theirs.  Ordinary groups have the one tile (0, 0).
    """
    large = (rows.groupBy(*keys).count().where(F.col("count") > limit)
             .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("slices")))
    own = F.col("slice")
    return (rows.join(large, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
            .withColumn("slice", F.pmod(spread, F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("tile_a", F.least(own, "other")).withColumn("tile_b", F.greatest(own, "other"))
            .drop("slices", "other"))


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]`` for all i; ``parent`` holds each item's root, the
    smallest index of its set, before and after."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up
    return parent
