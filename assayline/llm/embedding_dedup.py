"""Near-duplicate embeddings found through spherical-cap filters.

A filter is a direction; a vector passes those inside the spherical cap around itself.  The directions form a
random product code: every pair of a unit vector for the first half of the components and one for the
second half.  So a vector's list of passed filters comes from two short lists of inner products
instead of one product per direction.  Vectors that pass a common filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import whole_groups
from assayline.llm.graph import connected_components, join_roots, tile_groups
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

MIN_COSINE = 0.93
MISSED = 0.01               # share of pairs exactly at the limit that pass no common filter
MOST_PASSED = 48            # filters that a vector passes; codes stop growing there
MOST_CODES = 4_096          # unit vectors for each half
TRIALS = 400                # random pairs by which the size of the caps is measured
SLICE_ROWS = 1_000
PAIRS = 1 << 15             # pairs looked at together


def code_size(vectors: int) -> int:
    """Unit vectors for each half, so that the number of filters, their square, keeps pace with the number of vectors."""
    size = 4
    while size < MOST_CODES and 2 * size * size <= vectors:
        size *= 2
    return size


def nearest_filters(first: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the filters with the largest sums of one product from each half, the largest first."""
    i, j = np.argsort(-first, kind="stable")[:count], np.argsort(-second, kind="stable")[:count]
    total = (first[i, None] + second[j]).ravel()
    best = np.argsort(-total, kind="stable")[:count]
    return i[best // len(j)] * len(second) + j[best % len(j)]


@lru_cache(maxsize=16)
def product_code(width: int, most: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Random unit vectors for the two halves of vectors with ``width`` components, and how many filters a vector passes.

    The cap around a vector holds its nearest directions: as few as random pairs at ``min_cosine`` need to share one,
    whatever the width.  Narrow vectors need more, so their codes stay smaller.
    """
    random = np.random.default_rng(width)

    def unit(rows: int, size: int) -> np.ndarray:
        drawn = random.normal(size=(rows, size))
        return drawn / np.maximum(np.linalg.norm(drawn, axis=1, keepdims=True), 1e-30)

    half = width // 2
    codes = unit(most, half), unit(most, width - half)
    u, aside = unit(TRIALS, width), random.normal(size=(TRIALS, width))
    aside -= (aside * u).sum(axis=1, keepdims=True) * u
    v = min_cosine * u + np.sqrt(1 - min_cosine ** 2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-30)
    products = [x @ code.T for x in (u, v) for x, code in ((x[:, :half], codes[0]), (x[:, half:], codes[1]))]
    chosen, size = None, 4
    while size <= most:
        needed = []
        for a, b, c, d in zip(*(p[:, :size] for p in products)):
            _, here, there = np.intersect1d(nearest_filters(a, b, MOST_PASSED), nearest_filters(c, d, MOST_PASSED), return_indices=True)
            needed.append(np.maximum(here, there).min(initial=MOST_PASSED) + 1)
        count = int(np.quantile(needed, 1 - MISSED, method="higher"))
        if chosen and count > MOST_PASSED:
            break
        chosen, size = (codes[0][:size], codes[1][:size], count), size * 2
    return chosen


def passed_filters(unit: np.ndarray, most: int, min_cosine: float = MIN_COSINE) -> np.ndarray:
    """Sorted numbers of the filters that a unit vector passes."""
    first, second, count = product_code(len(unit), most, min_cosine)
    half = len(unit) // 2
    return np.sort(nearest_filters(first @ unit[:half], second @ unit[half:], count)).astype(np.int32)


def _place(most: int, min_cosine: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            unit = [np.asarray(v, np.float64) for v in rows["embedding"]]
            unit = [v / np.abs(v).max() for v in unit]
            unit = [v / np.linalg.norm(v) for v in unit]
            passed = [passed_filters(v, most, min_cosine) for v in unit]
            yield pd.DataFrame({"node": rows["node"], "label": rows["label"], "size": [len(v) for v in unit],
                                "copies": rows["copies"], "embedding": [v.tobytes() for v in unit], "filters": passed})

    return run


def _first_shared(a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """Whether ``here`` is the smallest filter that rows of a and b share; rows are padded, a's and
    b's padding differing."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return a[np.arange(len(a)), shared.argmax(axis=1)] == here


def _links_in_caps(min_cosine: float):
    keys = ["label", "size", "filter", "tile_a", "tile_b"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys, 8_000):
            group = rows.groupby(keys, sort=False).ngroup().to_numpy()
            starts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)]
            node, copies, filters = (rows[c].to_numpy() for c in ("node", "copies", "filters"))
            own, tile_a, tile_b, here = (rows[c].to_numpy() for c in ("slice", "tile_a", "tile_b", "filter"))
            links, parent = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for start, end in zip(starts, starts[1:]):
                if end - start < 2:
                    continue
                at = np.arange(start, end)
                one, two = at[own[at] == tile_a[start]], at[own[at] == tile_b[start]]
                x = np.stack([np.frombuffer(v) for v in rows["embedding"].iloc[start:end]])
                near = x[one - start] @ x[two - start].T >= min_cosine
                if tile_a[start] == tile_b[start]:
                    near = np.triu(near, 1)
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                i, j = one[i], two[j]
                parent = join_roots(parent, i, j)
                width = max(map(len, filters[start:end]))
                padded = [np.stack([np.pad(f, (0, width - len(f)), constant_values=v) for f in filters[start:end]])
                          for v in (-1, -2)]
                for k in range(0, len(i), PAIRS):
                    p, q = i[k:k + PAIRS], j[k:k + PAIRS]
                    new = _first_shared(padded[0][p - start], padded[1][q - start], here[start])
                    np.add.at(links, p[new], copies[q[new]])
                    np.add.at(links, q[new], copies[p[new]])
            told = (links > 0) | (parent != np.arange(len(rows)))
            yield pd.DataFrame({"node": node[told], "near": node[parent[told]], "links": links[told]})

    return search


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and group what is linked.

    One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``; others are ignored):
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id of the
    group) and ``kept`` (whether it is this one).  Vectors of different length never link.  Vectors
    that are null, empty, zero or hold null or non-finite components, and those without a label, link
    with nothing.  Equal vectors link with each other and are compared with others once for all.  The
    filters miss about one in a hundred links right at the limit and fewer above it; none is ever wrong.
    """
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    distinct = stored(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id")), "distinct-vectors")
    placed = (distinct.select("node", "label", "embedding", "copies").mapInPandas(
        _place(code_size(distinct.count()), min_cosine), "node long, label long, size int, copies long, embedding binary, filters array<int>")
        .withColumn("filter", F.explode("filters")))
    keys = ["label", "size", "filter", "tile_a", "tile_b"]
    tiles = tile_groups(placed, keys[:3], F.xxhash64("node"), SLICE_ROWS)
    near = stored(tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        _links_in_caps(min_cosine), "node long, near long, links long"), "near-vectors")
    groups = connected_components(near, "node", "near")
    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    first = distinct.select("node", "first_id", "copies")
    heads = groups.join(first, "node").groupBy("component").agg(F.min("first_id").alias("head"))
    facts = (first.join(links, "node", "left").join(groups.join(heads, "component").select("node", "head"), "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("head", "first_id").alias("head")))
    component = F.coalesce("head", "vec_id")
    return rows.select("vec_id", "node").join(facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings under ``root``."""
    return embedding_groups(scan_table(spark, root, "embeddings"))
