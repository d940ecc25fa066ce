"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A BK-tree files each fingerprint under the first one of its shard, its children keyed by their
Hamming distance to their parent; a search within radius r at distance d from a node follows only
the edges d-r to d+r.  Shards need no search of every tree: of ``max_distance + 2`` blocks of bits,
two fingerprints within the distance agree on at least two, so a fingerprint belongs to one shard
per pair of blocks and meets there all that it can link with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames, whole_groups
from assayline.llm.graph import connected_components, join_roots, tile_groups
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_ROWS = 20_000       # fingerprints of one shard in a tree
PIECE = 1 << 19           # pairs of probe and node looked at together
BITS = 64


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit is set if it is set
    in over half of the shingles' XXH64 values (seed 42); repeats count.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    ones, n = np.zeros(BITS, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


class BKTrees:
    """One BK-tree per group of fingerprints, built level by level for all groups at once."""

    def __init__(self, values: np.ndarray, group: np.ndarray):
        """``values``: distinct within a group; ``group``: sorted group number of each value."""
        self.values = values
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
        self.root_of_group = starts
        at = np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        rest = np.flatnonzero(at != np.arange(len(group)))
        at, edges, children = at[rest], [], []
        while len(rest):
            edge = at * (BITS + 1) + np.bitwise_count(values[rest] ^ values[at])
            keys, first, member = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(keys)
            children.append(rest[first])
            deeper = np.ones(len(rest), bool)
            deeper[first] = False
            at, rest = rest[first][member][deeper], rest[deeper]
        keys = np.concatenate([*edges, np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(keys)
        self.edges = keys[order]
        self.children = np.concatenate([*children, np.zeros(0, np.int64)]).astype(np.int64)[order]

    def within(self, probes: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (probe number, node) at most ``radius`` bits apart, each probe searching the tree
        under its root; in pieces, as a probe may have very many."""
        todo = [(np.arange(len(probes)), roots)]
        while todo:
            probe, node = todo.pop()
            if len(probe) > PIECE:
                todo.append((probe[PIECE:], node[PIECE:]))
                probe, node = probe[:PIECE], node[:PIECE]
            apart = np.bitwise_count(probes[probe] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            if near.any():
                yield probe[near], node[near]
            for step in range(-radius, radius + 1):
                along = apart + step
                edge = node * (BITS + 1) + along
                found = np.searchsorted(self.edges, edge)
                ok = (along > 0) & (along <= BITS) & (found < len(self.edges))
                ok[ok] = self.edges[found[ok]] == edge[ok]
                if ok.any():
                    todo.append((probe[ok], self.children[found[ok]]))


def shard_masks(max_distance: int) -> list[int]:
    """Bit masks, one per pair of blocks, as signed integers."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def _links_in_shards(max_distance: int):
    keys = ["shard", "part", "tile_a", "tile_b"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            group = rows.groupby(keys, sort=False).ngroup().to_numpy()
            many = np.bincount(group)[group] > 1
            rows, group = rows[many], np.unique(group[many], return_inverse=True)[1]
            if not len(rows):
                continue
            values = rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
            own, a, b = (rows[c].to_numpy() for c in ("slice", "tile_a", "tile_b"))
            tree, probe = np.flatnonzero(own == a), np.flatnonzero(own == b)
            trees = BKTrees(values[tree], group[tree])
            root_of = np.full(group.max() + 1, -1, np.int64)
            root_of[group[tree][trees.root_of_group]] = trees.root_of_group
            probe = probe[root_of[group[probe]] >= 0]
            parent = np.arange(len(values))
            for p, node in trees.within(values[probe], root_of[group[probe]], max_distance):
                parent = join_roots(parent, probe[p], tree[node])
            linked = parent != np.arange(len(values))
            yield pd.DataFrame({"a": values[linked].view(np.int64), "b": values[parent[linked]].view(np.int64)})

    return search


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of column ``fingerprint`` at most
    ``max_distance`` bits apart: enough of them to join each linked group, not all its pairs."""
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                       for i, m in enumerate(shard_masks(max_distance))))
    placed = prints.select("fingerprint", F.explode(shards).alias("s")).select("fingerprint", "s.shard", "s.part")
    tiles = tile_groups(placed, ["shard", "part"], F.xxhash64("fingerprint"), SLICE_ROWS)
    keys = ["shard", "part", "tile_a", "tile_b"]
    return (tiles.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(_links_in_shards(max_distance), "a long, b long").distinct())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document; text_hash tells apart texts that
    share an id."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["fingerprint"] = np.array([fingerprint(t, shingle_words) for t in rows.pop("text")], np.int64)
            yield rows

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return map_frames(texts, scan, "doc_id long, text_hash long, fingerprint long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints chain together in steps of at most ``max_distance`` bits.

    One row per input row: ``doc_id, text_hash, fingerprint`` (long), ``component_id`` (smallest
    doc_id of the group) and ``keeper_hash`` (text_hash of the document that stands for the group).
    Null and blank texts have fingerprint 0 and group with each other.  Repeated rows appear as often as they
    come in.  A null doc_id never names a group unless all its ids are null.  Further columns of
    ``docs`` are ignored; an empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "simhash-distinct")
    groups = connected_components(near_fingerprints(distinct, max_distance), "a", "b")
    linked = distinct.join(groups, distinct["fingerprint"] == groups["node"])
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    regrouped = groups.join(heads, "component").select(F.col("node").alias("fingerprint"), "head")
    named = (distinct.join(regrouped, "fingerprint", "left")
             .select("fingerprint", F.coalesce("head", "first").alias("head")))
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("head.doc_id").alias("component_id"),
        F.col("head.text_hash").alias("keeper_hash"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, all columns unchanged, less all but one of each SimHash group.

    The one with the smallest doc_id stays (null ids last); of repeated rows, one.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    keepers = groups.select(F.struct(F.col("component_id").alias("id"), F.col("keeper_hash").alias("hash"))
                            .alias("__keeper")).distinct()
    keyed = docs.withColumn("__document", F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash")))
    kept = keyed.join(keepers, keyed["__document"] == keepers["__keeper"], "left_semi")
    return kept.dropDuplicates(["__document"]).drop("__document")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``root``."""
    groups = simhash_groups(scan_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
