"""Hard negatives for training embeddings, mined exactly with R-trees.

For an anchor and each of its positives (the rows of its label most similar to it), hard negatives
are the most similar rows of other labels whose score lies within a window below the positive's.
A score is the inner product of two vectors of whole numbers.

Rows are dealt into shards by their ids.  A task packs the rows of each label in a shard into an
R-tree by sort-tile-recursive packing: sorted by one coordinate and cut into slabs, each slab by the
next, down to leaves.  Every node knows the least and greatest value of each coordinate, which gives
bounds of its rows' scores.  A search takes the node with the highest bound first, and skips nodes
outside all score windows or strictly below the worst row kept.  The best rows of all shards are
then merged.  The anchors are split into blocks, so that a task holds one shard and one block.

Defined results: rows without id, label or vector, and those with a component that is null or not
finite take no part.  Of rows that share an id, the one with the least label, then vector, counts.
Shorter vectors are filled up with zeros.  Scores are exact below 2**53.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.tables import written

#: Vector components are multiplied by this and rounded down.
SCALE = 256
SHARD_ROWS = 2**15
BLOCK_ANCHORS = 2**13
LEAF_ROWS = 1024
#: Slabs a node is cut into, each along another coordinate.
SLABS = 4


@dataclass
class Node:
    """Rows ``start`` to ``end`` of a tree's order, and their bounds in each coordinate."""

    start: int
    end: int
    least: np.ndarray
    greatest: np.ndarray
    children: list[Node]


class Tree:
    """An R-tree over whole-number vectors, packed by sort-tile-recursive."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        # Coordinates that differ most come first, as they divide rows best.
        self.coordinates = np.argsort(-vectors.var(axis=0), kind="stable")
        self.root = self._pack(vectors, 0, len(ids), 0)
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _pack(self, vectors: np.ndarray, start: int, end: int, level: int) -> Node:
        children = []
        if end - start > LEAF_ROWS and len(self.coordinates):
            coordinate = self.coordinates[level % len(self.coordinates)]
            rows = self.order[start:end]
            self.order[start:end] = rows[np.argsort(vectors[rows, coordinate], kind="stable")]
            cuts = np.linspace(start, end, SLABS + 1).astype(int)
            children = [self._pack(vectors, *cut, level + 1) for cut in zip(cuts[:-1], cuts[1:])]
        rows = vectors[self.order[start:end]]
        return Node(start, end, rows.min(axis=0), rows.max(axis=0), children)


def score_bounds(nodes: list[Node], vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that rows of each node can have."""
    ends = np.stack([[node.least for node in nodes], [node.greatest for node in nodes]]) * vector
    return ends.min(axis=0).sum(axis=1), ends.max(axis=0).sum(axis=1)


def search(trees: list[Tree], vector: np.ndarray, count: int, lowest: np.ndarray, highest: np.ndarray,
           without: int | None = None) -> list[list[tuple[float, int]]]:
    """For each window from ``lowest`` to ``highest``, the ``count`` best rows: (score, id), best first.

    Equal scores are ordered by id; ``without`` names an id to leave out.
    """
    best: list[list[tuple[float, int]]] = [[] for _ in lowest]  # (score, -id), a heap with the worst first
    floors = lowest.astype(float)
    waiting: list[tuple[float, float, int, int, Node]] = []

    def add(nodes: list[Node], tree: int) -> None:
        for node, low, high in zip(nodes, *score_bounds(nodes, vector)):
            heapq.heappush(waiting, (-high, low, tree, node.start, node))

    for number, tree in enumerate(trees):
        add([tree.root], number)
    while waiting:
        high, low, number, _, node = heapq.heappop(waiting)
        if not ((floors <= -high) & (highest >= low)).any():
            continue
        if node.children:
            add(node.children, number)
            continue
        tree = trees[number]
        scores = tree.vectors[node.start:node.end] @ vector
        ids = tree.ids[node.start:node.end]
        inside = (scores >= floors[:, None]) & (scores <= highest[:, None]) & (ids != without)
        for window in np.flatnonzero(inside.any(axis=1)).tolist():
            found, kept = np.flatnonzero(inside[window]), best[window]
            if len(found) > count:
                found = found[scores[found] >= np.partition(scores[found], -count)[-count]]
            for place in found[np.lexsort((ids[found], -scores[found]))][:count].tolist():
                row = (float(scores[place]), -int(ids[place]))
                if len(kept) < count:
                    heapq.heappush(kept, row)
                elif row > kept[0]:
                    heapq.heapreplace(kept, row)
            if len(kept) == count:
                floors[window] = kept[0][0]
    return [[(score, -row) for score, row in sorted(kept, reverse=True)] for kept in best]


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Rows that take part, one for each id, with their vectors packed as bytes of whole numbers."""
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    one = (rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable)
           .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield vectors.map(lambda vector: np.floor(SCALE * np.asarray(vector, np.float64)).tobytes())

    return one.select("vec_id", "row.label", packed("row.vector").alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Packed vectors as rows of ``width`` numbers."""
    return np.frombuffer(b"".join(vector.ljust(8 * width, b"\0") for vector in vectors), np.float64).reshape(-1, width)


def search_shards(anchors: DataFrame, rows: DataFrame, task, result: str) -> DataFrame:
    """Run ``task(anchors, trees by label, width)`` on every block of anchors and every shard of rows."""
    sizes = rows.agg(F.count("vec_id"), F.max(F.octet_length("vector"))).first()
    shards, width = math.ceil(max(1, sizes[0]) / SHARD_ROWS), max(8, sizes[1] or 0) // 8
    blocks = math.ceil(max(1, anchors.count()) / BLOCK_ANCHORS)
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def run(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        trees = {label: Tree(part["vec_id"].to_numpy(), matrix(part["vector"], width))
                 for label, part in shard.groupby("label")} if len(block) else {}
        return pd.DataFrame(task(block, trees, width), columns=[field.split()[0] for field in result.split(", ")])

    queries = anchors.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
    data = rows.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    queries = queries.toDF(*queries.columns)  # anchors are rows too; this tells their columns apart
    return queries.groupBy("block", "shard").cogroup(data.groupBy("block", "shard")).applyInPandas(run, result)


def best_of(found: DataFrame, keys: list[str], row: str, count: int) -> DataFrame:
    """The ``count`` best rows of all shards for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{row}_score"), f"{row}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a condition on ``vec_id``.  A
    negative's score is from ``least_percent`` to ``most_percent`` of the positive's.
    """
    rows = written(whole_vectors(rows))
    anchors = rows.where(is_anchor)

    def find_positives(block: pd.DataFrame, trees: dict[int, Tree], width: int) -> Iterator[tuple]:
        anywhere = np.array([-math.inf]), np.array([math.inf])
        for anchor, label, vector in zip(block["vec_id"], block["label"], matrix(block["vector"], width)):
            if label in trees:
                for score, row in search([trees[label]], vector, positives, *anywhere, without=anchor)[0]:
                    yield anchor, row, int(score)

    found = search_shards(anchors, rows, find_positives, "anchor_id long, positive_id long, positive_score long")
    best = written(best_of(found, ["anchor_id"], "positive", positives).drop("rank"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("scores"))

    def find_negatives(block: pd.DataFrame, trees: dict[int, Tree], width: int) -> Iterator[tuple]:
        for anchor, label, vector, ids, scores in zip(block["vec_id"], block["label"], matrix(block["vector"], width),
                                                      block["positive_ids"], block["scores"]):
            others = [tree for other, tree in trees.items() if other != label]
            lowest, highest = -(-least_percent * scores // 100), most_percent * scores // 100
            for positive, score, kept in zip(ids, scores, search(others, vector, negatives, lowest, highest)):
                for negative_score, row in kept:
                    yield anchor, positive, score, row, int(negative_score)

    found = search_shards(anchors.join(windows, "vec_id"), rows, find_negatives,
                          "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best_of(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
