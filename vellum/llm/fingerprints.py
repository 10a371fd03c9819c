"""Groups of near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits: each tells whether that bit is set in over half of the hashes of a
text's three-word shingles.  Documents whose fingerprints differ in at most two bits are linked,
and linked documents form a group, directly or through others.

A vantage-point tree divides fingerprints by their distance from a chosen one: less than a radius,
or not.  By the triangle inequality, two close fingerprints on different sides both lie near that
radius.  So the side beyond it also receives, as visitors, the few fingerprints just within it, and
every close pair meets in a leaf.  A tree over a bounded sample divides all fingerprints into
shards; each shard is then divided further by trees of its own.

Equal fingerprints are one node, and a leaf gives each of its nodes at most one link, to the first
of its group, so large groups never become all their pairs.

Defined results: a text without words has the fingerprint zero and is linked like any other.  A
row without ``doc_id`` gets a fingerprint but no group.  Rows that share a ``doc_id`` but not a
text are different nodes of one document and tie their groups together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.tables import written

SHINGLE_WORDS = 3
HASH_SEED = 42
DIFFERENT_BITS = 2

#: The tree over all fingerprints is built from about so many of them, whatever their number.
SAMPLE = 2**17
#: Fingerprints a shard should hold, until there are too many shards for the sample.
SHARD_SIZE = 2**15
MOST_SHARDS = SAMPLE // 32
#: Sets that are compared directly, and vantage points tried for each division.
LEAF = 512
CANDIDATES = 3
#: Hashes counted, and fingerprints compared with all others, at once.
BLOCK = 2**14
COMPARED = 256

Split = tuple[np.uint64, int]


def fingerprint(text: str | None) -> int:
    """The SimHash fingerprint of a text, as a signed number."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
                          for start, end in zip(starts[:count].tolist(), ends[width - 1:].tolist())), "<u8", count)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, count, BLOCK):
        octets = hashes[first:first + BLOCK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as a 64-bit number."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text) for text in texts], dtype="int64")

    return of_texts(text)


def best_split(prints: np.ndarray) -> Split:
    """The vantage point and radius whose larger side is smallest, visitors included."""
    splits = []
    for vantage in prints[::max(1, len(prints) // CANDIDATES)][:CANDIDATES]:
        within = np.cumsum(np.bincount(np.bitwise_count(prints ^ vantage), minlength=65))  # within[d]: at most d away
        radii = np.arange(DIFFERENT_BITS + 1, 65)
        larger = np.maximum(within[radii - 1], len(prints) - within[radii - 1 - DIFFERENT_BITS])
        splits.append((int(larger.min()), (vantage, int(radii[larger.argmin()]))))
    return min(splits, key=lambda split: split[0])[1]


def sides(prints: np.ndarray, visits: np.ndarray, split: Split) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the side within the radius and the one beyond: who goes there, and who of them only visits."""
    vantage, radius = split
    distance = np.bitwise_count(prints ^ vantage).astype(np.int64)
    inner = np.flatnonzero((distance < radius) | visits & (distance < radius + DIFFERENT_BITS))
    outer = np.flatnonzero(distance >= radius - DIFFERENT_BITS)
    return [(inner, visits[inner]), (outer, visits[outer] | (distance[outer] < radius))]


def build_tree(sample: np.ndarray, depth: int) -> list[Split]:
    """Splits of a tree with ``2**depth`` leaves; those of node ``i`` are at ``2 i + 1`` and ``2 i + 2``."""
    splits: list[Split] = []
    nodes = [sample]
    for node in range(2**depth - 1):
        prints = nodes[node] if len(nodes[node]) else sample
        vantage, radius = best_split(prints)
        splits.append((vantage, radius))
        inside = np.bitwise_count(nodes[node] ^ vantage) < radius
        nodes += [nodes[node][inside], nodes[node][~inside]]
    return splits


def shards_of(prints: np.ndarray, tree: list[Split]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf of a tree its number, the places of its fingerprints, and which of them only visit."""
    waiting = [(0, np.arange(len(prints)), np.zeros(len(prints), bool))]
    while waiting:
        node, places, visits = waiting.pop()
        if node >= len(tree):
            yield node - len(tree), places, visits
        else:
            waiting += [(2 * node + 1 + side, places[chosen], visiting)
                        for side, (chosen, visiting) in enumerate(sides(prints[places], visits, tree[node])) if len(chosen)]


def leaf_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The groups of close fingerprints in a leaf: the place of the first, and those of the others."""
    rest = np.arange(len(prints))
    if len(prints) <= LEAF:
        near = np.bitwise_count(prints[:, None] ^ prints) <= DIFFERENT_BITS
        rest = np.flatnonzero(near.sum(axis=1) > 1)
    while len(rest):
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            block, reached = reached[:COMPARED], reached[COMPARED:]
            near = np.zeros(len(rest), bool)
            for start in range(0, len(rest), BLOCK):
                part = slice(start, start + BLOCK)
                near[part] = (np.bitwise_count(prints[block][:, None] ^ prints[rest[part]]) <= DIFFERENT_BITS).any(axis=0)
            if near.any():
                yield int(first), rest[near]
                reached, rest = np.concatenate([reached, rest[near]]), rest[~near]


def close_links(prints: np.ndarray, visits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all close fingerprints of a shard, found by vantage-point trees."""
    waiting = [(np.arange(len(prints)), visits)]
    while waiting:
        places, visiting = waiting.pop()
        if visiting.all():
            continue  # visitors meet each other where they are at home
        if len(places) > LEAF:
            divided = sides(prints[places], visiting, best_split(prints[places]))
            if max(len(chosen) for chosen, _ in divided) < 0.9 * len(places):
                waiting += [(places[chosen], visits_there) for chosen, visits_there in divided]
                continue
        for first, others in leaf_links(prints[places]):
            yield int(places[first]), places[others]


def spanning_links(prints: np.ndarray, visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same links with each node linked once, to one node of its group: (places, places)."""
    parent = list(range(len(prints)))

    def root(place: int) -> int:
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    for first, others in close_links(prints, visits):
        top = root(first)
        for place in others.tolist():
            parent[root(place)] = top
    roots = np.array([root(place) for place in range(len(prints))], np.int64)
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return linked, roots[linked]


def shard_tree(nodes: DataFrame) -> list[Split]:
    """A tree over a bounded sample of the fingerprints, chosen by their hashes."""
    number = nodes.count()
    depth = max(0, math.ceil(math.log2(min(max(1, number / SHARD_SIZE), MOST_SHARDS))))
    if not depth:
        return []
    share = int(min(1, SAMPLE / number) * 2**31)
    chosen = nodes.where(F.xxhash64("fingerprint").bitwiseAND(F.lit(2**31 - 1)) < share).limit(2 * SAMPLE)
    return build_tree(chosen.select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), depth)


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (one, other) between the nodes of close fingerprints; ``nodes`` has ``node`` and ``fingerprint``."""
    tree = shard_tree(nodes)

    def sharded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, places, visits in shards_of(prints, tree):
                yield batch.iloc[places].assign(shard=shard, visits=visits)

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        one, other = spanning_links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["visits"].to_numpy(bool))
        ids = shard["node"].to_numpy()
        return pd.DataFrame({"one": ids[one], "other": ids[other]})

    return (nodes.mapInPandas(sharded, "node long, fingerprint long, shard long, visits boolean")
            .groupBy("shard").applyInPandas(linked, "one long, other long"))


def group_by_fingerprint(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of its group, for every row.

    ``documents`` needs the columns ``doc_id`` and ``text``; others are not used.
    """
    rows = written(documents.select(F.col("doc_id").cast("long"), fingerprints(F.col("text")).alias("fingerprint")))
    named = rows.where("doc_id IS NOT NULL")
    nodes = written(named.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))

    # Rows that share an id but not a fingerprint tie the groups of their texts together.
    repeated = (named.groupBy("doc_id").agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
                .where("first < last").select("doc_id"))
    same_id = (named.join(repeated, "doc_id", "left_semi").join(nodes, "fingerprint")
               .select(F.col("doc_id").alias("one"), F.col("node").alias("other")).where("one != other"))

    components = connected_components(fingerprint_links(nodes).union(same_id))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (rows.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
