"""Groups of near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75; linked documents form a group, directly or through others.

Each distinct set gets a signature of 64 MinHash values.  Two signatures that differ in at most
31 places have, cut into 16 chunks of four values, a chunk with at most one difference
(pigeonhole).  So each chunk is indexed four times, each time without one of its values, and
every such pair meets under at least one key.  A pair that is similar enough exceeds 31
differences about once in 100,000 times at a similarity of exactly 0.75, and far more rarely
above it.  Sets that meet are compared by one bit of each value, of which a similar pair differs
in more than 20 about as rarely, and by the parity of their shingles in 768 cells.  Only shingles
that one of two sets lacks can change a parity, so this rules out no similar pair, and hardly
lets others pass unless the texts are long.  Every link is confirmed on the full sets.

Large groups never become all their pairs.  Equal sets are one node from the start.  A first
pass compares each node only with a few hubs of its keys and joins most of a group; a second
pass compares what still lies in different groups, and only there emits pairs.

Defined results: a text without words has no shingles and is linked with nothing.  A row
without ``doc_id`` is linked with nothing and has no group.  Rows that share a ``doc_id`` count
as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.tables import rows_among, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

VALUES = 64
CHUNK = 4
#: Bits in which the sketches of a similar pair may differ, of one for each value.
MAX_DIFFERENT_BITS = 20
#: 64-bit words of a sketch that hold the parities of a set.
PARITY_WORDS = 12
#: Orders in which hubs are picked, one for each chunk, so that a node is compared with several of them.
HUB_ORDERS = VALUES // CHUNK

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)
ORDER_SEEDS = [int(seed) for seed in _random.integers(0, 2**40, HUB_ORDERS)]


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums and products of hashes are hashes again."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of a text's five-word shingles, sorted.

    Only A to Z are lower-cased and only ASCII white space separates words.  A text with fewer
    words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, width, np.uint64)
    for place in range(width):
        rolled = scramble(rolled + hashes[place:place + count])
    return np.unique(rolled)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each of 64 permutations of 32-bit numbers."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):  # blocks that stay in the processor's cache
        block = short[start:start + 1024]
        np.minimum(least, (block * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def index_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk of a signature without one of its values, for every value of it."""
    chunks = values.reshape(-1, CHUNK).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(len(chunks), dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
        for place in range(CHUNK):
            if place != left_out:
                key = scramble(key + chunks[:, place])
        keys.append(key)
    return np.stack(keys, axis=1).ravel()


def sketch(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What sets are compared by: their size, a mixed bit of each MinHash value, and their parities.

    A parity tells whether a cell holds an odd number of the set's hashes.
    """
    cells = PARITY_WORDS * 64
    odd = np.bincount((hashes % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    bits = (values * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.concatenate([[len(hashes)], np.packbits(np.concatenate([bits, odd]).astype(np.uint8)).view(np.int64)])


def describe_sets(documents: DataFrame) -> DataFrame:
    """Each document's set size, a digest of its set, its sketch and its index keys."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingles(text)
                if len(hashes):
                    values = minhash(hashes)
                    rows.append((doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()),
                                 sketch(hashes, values), index_keys(values).view(np.int64)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            columns = ["doc_id", "n_shingles", "digest", "sketch", "keys"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        described, "doc_id long, n_shingles long, digest binary, sketch array<long>, keys array<long>")


def close(one: Column, other: Column) -> Column:
    """Whether two sketches may belong to similar sets.

    Sets of A and B shingles whose similarity is at least 3/4 differ in at most (A + B) / 7.
    """
    bits, *parities = (F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(1, PARITY_WORDS + 2))
    changed = reduce(Column.__add__, parities) * (100 + SIMILARITY_PERCENT)
    return (bits <= MAX_DIFFERENT_BITS) & (changed <= (one[0] + other[0]) * (100 - SIMILARITY_PERCENT))


def meeting_nodes(nodes: DataFrame) -> DataFrame:
    """The index rows (node, sketch, place, key) of all keys that more than one node has."""
    index = nodes.select("node", "sketch", F.posexplode("keys").alias("place", "key"))
    shared = written(index.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                     .where("first < last").select("key"))
    return written(rows_among(index, "key", shared))


def hub_pairs(meeting: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of a node and the hub of one of its keys, if their sketches are close, each pair once.

    A key's hub is its first node in one of several orders of the ids (each an exclusive or with
    a seed, which can be undone), so keys with the same nodes share a few hubs.
    """
    seeds = F.array(*map(F.lit, ORDER_SEEDS))
    seeded = meeting.withColumn("seed", F.get(seeds, F.floor(F.col("place") / CHUNK).cast("int") % HUB_ORDERS))
    hubs = (seeded.groupBy("key", "seed").agg(F.min(F.col("node").bitwiseXOR(F.col("seed"))).alias("first"))
            .select("key", F.col("first").bitwiseXOR(F.col("seed")).alias("hub")))
    hubs = written(hubs.join(sketches.toDF("hub", "hub_sketch"), "hub"))
    return (meeting.join(hubs, (meeting["key"] == hubs["key"]) & (F.col("node") != F.col("hub"))
                         & close(F.col("sketch"), F.col("hub_sketch")))
            .select(F.col("node").alias("one"), F.col("hub").alias("other")).distinct())


def pairs_apart(meeting: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs with close sketches that share a key but lie in different components.

    A pair is made under the first key it shares only: each row knows its node's earlier keys,
    shortened to 32 bits.
    """
    labelled = (meeting.join(components, "node", "left")
                .select("node", "sketch", "place", "key", F.coalesce("component", "node").alias("component")))
    mixed = written(labelled.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"))
                    .where("first < last").select("key"))
    short_keys = nodes.select("node", F.transform("keys", lambda key: key.bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("short"))
    rows = written(rows_among(labelled, "key", mixed).join(short_keys, "node")
                   .withColumn("earlier", F.slice("short", 1, F.col("place"))).drop("short", "place"))
    one, other = rows.alias("one"), rows.alias("other")
    return (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.node") < F.col("other.node"))
                     & (F.col("one.component") != F.col("other.component"))
                     & close(F.col("one.sketch"), F.col("other.sketch"))
                     & ~F.arrays_overlap("one.earlier", "other.earlier"))
            .select(F.col("one.node").alias("one"), F.col("other.node").alias("other")).distinct())


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (one, other) of document ids that are similar enough on their full shingle sets."""
    pairs = written(pairs)
    needed = written(pairs.select(F.col("one").alias("doc_id")).union(pairs.select("other")).distinct())

    @F.pandas_udf("array<long>")
    def shingle_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: shingles(text).view(np.int64))

    sets = written(rows_among(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", needed)
                   .select("doc_id", shingle_sets("text").alias("shingles")))
    common = F.size(F.array_intersect("one_set", "other_set"))
    either = F.size("one_set") + F.size("other_set") - F.col("common")
    return (pairs.join(sets.toDF("one", "one_set"), "one").join(sets.toDF("other", "other_set"), "other")
            .withColumn("common", common).where(100 * F.col("common") >= SIMILARITY_PERCENT * either)
            .select("one", "other").distinct())


def joined_components(nodes: DataFrame, components: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every node after further links; only components that these join are looked at again."""
    known = written(nodes.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
    between = (links.join(known.toDF("one", "one_component"), "one").join(known.toDF("other", "other_component"), "other")
               .select(F.col("one_component").alias("one"), F.col("other_component").alias("other")).distinct())
    joined = connected_components(between).toDF("component", "joined")
    return known.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id of the group, and ``kept`` marks the document that has it.
    ``documents`` needs the columns ``doc_id`` and ``text``; others are not used.
    """
    described = written(describe_sets(documents))
    sets = described.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    owners = written(sets.groupBy("digest").agg(F.min("doc_id").alias("node")))
    nodes = written(sets.withColumn("node", F.col("doc_id")).join(owners, ["digest", "node"], "left_semi")
                    .dropDuplicates(["digest", "node"]).select("node", "sketch", "keys"))
    sketches = nodes.select("node", "sketch").distinct()

    # Rows that share an id but not their text tie the groups of their texts together.
    owned = sets.select("doc_id", "digest").join(owners, "digest")
    repeated = owned.groupBy("doc_id").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    same_id = (owned.join(repeated.select("doc_id"), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("one"), F.col("node").alias("other")).where("one != other"))

    meeting = meeting_nodes(nodes)
    links = written(confirmed(hub_pairs(meeting, sketches), documents).union(same_id))
    components = connected_components(links)
    further = confirmed(pairs_apart(meeting, nodes, components), documents)
    components = joined_components(nodes.select("node").union(links.select("one")).distinct(), components, further)

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (described.select("doc_id", "n_shingles", "digest").join(owners, "digest", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
