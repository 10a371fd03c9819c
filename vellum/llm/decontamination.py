"""Find documents that hold benchmark items, also with their passages reordered.

A document and an item that share a run of five words are compared by greedy string tiling: the
longest run of words they have in common is marked in both, then the longest among what is still
unmarked, and so on.  Runs are found from rolling hashes of five-word windows, after Karp and
Rabin.  The share of the item's words that ends up marked is its coverage; order does not matter,
so a reshuffled item is caught as well.

Defined results: missing and empty texts match nothing, and items of fewer than five words are
never reported, as chance would match them.  Repeated rows give repeated pairs only once.
Documents without an id are compared like others; what they hold is reported without an id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from vellum.llm.tables import mark_possible, rows_among, written

SHORTEST_RUN = 5
#: Share of an item's words that a document must hold to count as a leak: half an item is
#: enough to give away the rest.
LEAK_COVERAGE = 0.5
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def windows(text: str | None) -> np.ndarray:
    """Rolling hash of every window of five words, in order.

    Words are split at ASCII white space and compared without regard to the case of A to Z or to
    punctuation at their ends.
    """
    words = [word for token in (text or "").encode().lower().split() if (word := token.strip(b".,;:!?\"'()[]"))]
    if len(words) < SHORTEST_RUN:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = np.zeros(len(words) - SHORTEST_RUN + 1, np.uint64)
    for place in range(SHORTEST_RUN):
        rolled = rolled * HASH_BASE + hashes[place:place + len(rolled)]
    return rolled


def run_edges(item: np.ndarray, text: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where common runs start (``step`` -1) or end (1), as places in the item and in the text.

    Both are given as numbers of their windows.  An edge is a pair of equal windows whose
    neighbours differ.  Item windows are sorted by themselves and their neighbours, so those with
    the same neighbour lie side by side and are passed over; runs are never listed window by window.
    """
    beside = lambda codes, edge: np.append(codes[1:], edge) if step > 0 else np.append(edge, codes[:-1])
    width = item.max() + 4  # neighbours are -1 for other windows of the text, -2 and -3 beyond the edges
    item_keys = item * width + beside(item, -2) + 3
    order = np.argsort(item_keys, kind="stable")
    item_keys = item_keys[order]
    places = np.flatnonzero(text >= 0)
    keys = text[places] * width
    same = keys + beside(text, -3)[places] + 3
    bounds = [np.searchsorted(item_keys, *bound) for bound in ((keys,), (same,), (same, "right"), (keys + width,))]
    first, counts = np.concatenate(bounds[::2]), np.concatenate([bounds[1] - bounds[0], bounds[3] - bounds[2]])
    rows = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    in_item, in_text = order[rows], np.repeat(np.concatenate([places, places]), counts)
    along = np.lexsort((in_item, in_text - in_item))
    return in_item[along], in_text[along]


def common_runs(item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal common runs as (length in words, start in the item, start in the text)."""
    known, item_codes = np.unique(item, return_inverse=True)
    if not len(known):
        return []
    nearest = np.minimum(np.searchsorted(known, text), len(known) - 1)
    text_codes = np.where(known[nearest] == text, nearest, -1)
    # Sorted along diagonals, the runs' starts and ends are in the same order.
    (starts, in_text), (ends, _) = (run_edges(item_codes, text_codes, step) for step in (-1, 1))
    return list(zip((ends - starts + SHORTEST_RUN).tolist(), starts.tolist(), in_text.tolist()))


def coverage(item: np.ndarray, text: np.ndarray) -> float:
    """Share of an item's words that greedy string tiling finds in a text; both given as windows."""
    item_marked = np.zeros(len(item) + SHORTEST_RUN - 1, bool)
    text_marked = np.zeros(len(text) + SHORTEST_RUN - 1, bool)
    waiting = [(-length, i, t) for length, i, t in common_runs(item, text)]
    heapq.heapify(waiting)
    while waiting and not item_marked.all():
        length, i, t = heapq.heappop(waiting)
        length = -length
        taken = np.flatnonzero(item_marked[i:i + length] | text_marked[t:t + length])
        if not len(taken):
            item_marked[i:i + length] = text_marked[t:t + length] = True
            continue
        edges = np.concatenate([[-1], taken, [length]])  # what a longer tile has left of this run
        for before, after in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if after - before - 1 >= SHORTEST_RUN:
                heapq.heappush(waiting, (before + 1 - after, i + before + 1, t + before + 1))
    return float(item_marked.mean())


@F.pandas_udf(ArrayType(LongType()))
def distinct_windows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: np.unique(windows(text)).view(np.int64))


@F.pandas_udf(DoubleType())
def tiled_share(items: pd.Series, texts: pd.Series) -> pd.Series:
    return pd.Series([coverage(windows(item), windows(text)) for item, text in zip(items, texts)], dtype="float64")


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAK_COVERAGE) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``coverage`` of every document that holds an item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  A Bloom
    filter of the benchmark's windows holds back all others before the join, so the documents'
    windows are never shuffled as a whole.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    items = benchmark.select("item_id", F.col("text").alias("item_text"))
    seeds = written(items.select("item_id", F.explode(distinct_windows("item_text")).alias("seed")).distinct())
    shared = mark_possible(documents.select("row", F.explode(distinct_windows("text")).alias("seed")), "seed", seeds)
    pairs = written(shared.where("__possible").join(seeds, "seed").select("row", "item_id").distinct())
    texts = rows_among(documents, "row", pairs.select("row"))
    compared = pairs.join(items, "item_id").join(texts, "row").select(
        "doc_id", "item_id", tiled_share("item_text", "text").alias("coverage"))
    return compared.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")).where(F.col("coverage") >= least_coverage)
