"""Exact top-k search by BM25 over an inverted index in shards, with block-max WAND.

Document frequencies, the number of documents and their mean length are counted over the whole
collection, so scores from different shards compare and the merged best results are exact.
Within a shard, postings are cut into blocks that know their highest score.  A block's documents
are only scored when these could lift one of them into the best results so far.  Long queries find a
match in nearly every block; they are then no longer tested, and whole shards are scored.

A query is a document, and all its distinct words are searched.  Every query has to meet every
document, so neither side is shuffled: queries are broadcast, a block of them at a time, and each
task reads its documents where they lie, one shard after another.  A task keeps only the best
results of each query, and the score to beat carries over from shard to shard.  So memory is
bounded by a shard and a block, and what is written grows with the input.

Defined results: missing and empty texts match nothing, and a query without words that the
collection knows has no results.  Rows that share an id are ranked one by one.  Equal scores are
ranked by id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from vellum.llm.tables import mark_possible, written

#: Saturation of repeated words and weight of a document's length.
K1, B = 1.2, 0.75
#: A shard is full when it has so many documents, or so many distinct words of documents.
SHARD_DOCUMENTS, SHARD_WORDS = 20_000, 3000000
#: Queries that are broadcast at a time, and those that are searched in a shard at once.
BLOCK_QUERIES, TOGETHER = 10_000, 256
BLOCK = 512
#: A term's postings are padded to whole lines, which are copied much faster than single ones.
LINE = 16
POSTING = np.dtype([("place", np.int32), ("score", np.float32)])
#: Terms in more than this share of all documents are kept as a row of scores for a whole shard.
FREQUENT = 1 / 16
#: Tasks for each core. Every task has its own best results, so their number is not left to grow with the documents.
TASKS_PER_CORE = 2

WORD = re.compile(r"\w+")
TERMS_TYPE = StructType().add("term", ArrayType(LongType())).add("times", ArrayType(IntegerType()))


@F.pandas_udf(TERMS_TYPE)
def term_counts(texts: pd.Series) -> pd.DataFrame:
    """Hashes and frequencies of the distinct words of each text, without regard to case."""
    counted = [Counter(WORD.findall((text or "").lower())) for text in texts]
    return pd.DataFrame({
        "term": [np.fromiter((xxhash.xxh3_64_intdigest(word.encode()) for word in words), np.uint64, len(words)).view(np.int64)
                 for words in counted],
        "times": [np.fromiter(words.values(), np.int32, len(words)) for words in counted]}, dtype=object)


@dataclass(frozen=True)
class Queries:
    """A block of queries and its vocabulary.

    ``terms`` are sorted hashes, each held by ``holders`` documents of the collection.  Query ``i``
    asks for ``numbers[starts[i]:starts[i + 1]]``, sorted places in ``terms``.
    """

    ids: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray
    terms: np.ndarray
    holders: np.ndarray


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Postings:
    """All terms' documents in a shard, by term and place, with their scores and each block's highest.

    Terms are numbers.  ``frequent`` tells for each whether it has a row of scores, one for every
    place, instead of postings.  ``held`` and ``exact`` are the terms and scores of each document, in
    the order of terms; all other scores are rounded to 32 bits.
    """

    def __init__(self, terms: np.ndarray, places: np.ndarray, scores: np.ndarray, frequent: np.ndarray, n_places: int):
        by_place = np.argsort(places.astype(np.uint16 if n_places < 2**16 else np.int32), kind="stable")
        self.held, self.exact = terms[by_place], scores[by_place]
        self.held_starts = np.append(0, np.cumsum(np.bincount(places, minlength=n_places)))
        self.n_blocks = -(-n_places // BLOCK)
        self.frequent = frequent
        self.rows = np.zeros((frequent.sum(), self.n_blocks * BLOCK), np.float32)
        in_rows = frequent[terms]
        self.row_of = np.cumsum(frequent) - 1
        self.rows[self.row_of[terms[in_rows]], places[in_rows]] = scores[in_rows]
        terms, places, scores = terms[~in_rows], places[~in_rows], scores[~in_rows]
        self.counts = np.bincount(terms, minlength=len(frequent))
        self.line_counts = -(-self.counts // LINE)
        self.line_starts = np.cumsum(self.line_counts) - self.line_counts
        self.lines = np.zeros((self.line_counts.sum(), LINE), POSTING)  # the padding adds nothing to place 0
        at = ranges(LINE * self.line_starts, self.counts)
        flat = self.lines.reshape(-1)
        flat["place"][at], flat["score"][at] = places, scores

    @cached_property
    def entries(self) -> Entries:
        """Where each term's postings lie in blocks."""
        at = ranges(LINE * self.line_starts, self.counts)
        terms, postings = np.repeat(np.arange(len(self.counts)), self.counts), self.lines.reshape(-1)[at]
        blocks = postings["place"] // BLOCK
        first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        best = np.maximum.reduceat(postings["score"], first) if len(first) else postings["score"]
        return Entries(np.searchsorted(terms[first], np.arange(len(self.counts) + 1)), blocks[first], best, at[first],
                       np.diff(first, append=len(terms)))

    def exact_scores(self, terms: np.ndarray, places: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """The scores of documents for one query.  ``asked`` is false for every term, before and after.

        They are summed in the order of terms, so equal documents have equal scores in all shards.
        """
        if not len(places):
            return np.zeros(0)
        starts, ends = self.held_starts[places], self.held_starts[places + 1]
        read = np.cumsum(ends - starts)
        asked[terms] = True
        matching = np.flatnonzero(asked.take(np.concatenate([self.held[start:end] for start, end in zip(starts, ends)])))
        asked[terms] = False
        document = np.searchsorted(read, matching, side="right")
        rows = matching + (ends - read)[document]
        frequent = self.frequent[self.held[rows]]
        return sum(np.bincount(document[part], self.exact[rows[part]], len(places)) for part in (frequent, ~frequent))


@dataclass(frozen=True)
class Entries:
    """A term's postings in one block are an entry; term ``t`` has those from ``starts[t]`` to ``starts[t + 1]``.

    A block is a fixed range of :data:`BLOCK` places in the shard, the same for all terms.  Each entry
    has its block, its highest score, and the first and number of its postings.
    """

    starts: np.ndarray
    blocks: np.ndarray
    best: np.ndarray
    first: np.ndarray
    sizes: np.ndarray


def search_shard(postings: Postings, queries: list[np.ndarray], least: np.ndarray, bounded: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates for the k best documents of a few queries, as (query, place, score), by block-max WAND.

    A query is its sorted terms.  ``least`` is the score that a document must reach for each query, 0
    if there is none yet.  ``bounded`` tells which queries are worth a test of their blocks, and is
    updated: a query stays so while most blocks are ruled out.

    Frequent terms are summed for all places at once, as a product of matrices.  The highest of
    these sums in a block and the other terms' highest scores there bound what its documents can
    reach, and only blocks whose bound reaches the least score count.  Where these are most blocks,
    reading all postings in a row is faster.  Documents that may be among the best are scored again
    exactly; until then, scores are widened by what rounding can have taken from them.
    """
    lengths = [len(terms) for terms in queries]
    query, terms = np.repeat(np.arange(len(queries)), lengths), np.concatenate(queries)
    frequent = postings.frequent[terms]
    chosen = np.zeros((len(queries), len(postings.rows)), np.float32)
    chosen[query[frequent], postings.row_of[terms[frequent]]] = 1
    summed = chosen @ postings.rows
    rare = np.split(terms[~frequent], np.cumsum(np.bincount(query[~frequent], minlength=len(queries)))[:-1])

    asked = np.zeros(len(postings.frequent), bool)
    found, scores = [], []
    for number, terms in enumerate(rare):
        slack = (2 + lengths[number]) * 2.0**-22
        totals, reached = summed[number], least[number] * (1 - slack)
        if reached and bounded[number]:
            entries = postings.entries
            inside = ranges(entries.starts[terms], entries.starts[terms + 1] - entries.starts[terms])
            highest = totals.reshape(-1, BLOCK).max(axis=1)
            visited = highest + np.bincount(entries.blocks[inside], entries.best[inside], postings.n_blocks) >= reached
            bounded[number] = 2 * visited.sum() <= len(visited)
        if reached and bounded[number]:
            inside = inside[visited[entries.blocks[inside]]]
            read = postings.lines.reshape(-1)[ranges(entries.first[inside], entries.sizes[inside])]
        else:
            read = postings.lines.take(ranges(postings.line_starts[terms], postings.line_counts[terms]), axis=0).reshape(-1)
        totals = totals + np.bincount(read["place"], read["score"], len(totals))
        if not reached and len(totals) > k:
            reached = np.partition(totals, -k)[-k] * (1 - 2 * slack)
        found.append(np.flatnonzero(totals >= reached if reached else totals))
        scores.append(postings.exact_scores(queries[number], found[-1], asked))
    return np.repeat(np.arange(len(queries)), [len(places) for places in found]), np.concatenate(found), np.concatenate(scores)


def count_terms(documents: DataFrame) -> DataFrame:
    """Each document that has an id, as ``doc_id``, ``terms`` and ``length``, its number of words."""
    counted = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), term_counts("text").alias("terms"))
    return counted.withColumn("length", F.aggregate("terms.times", F.lit(0), lambda total, times: total + times))


def asked_terms(queries: DataFrame, counted: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """What each block of queries asks for: its queries and its vocabulary.

    The queries have ``block``, ``query_id`` and their distinct ``terms``.  The vocabulary has
    ``block``, ``term`` and ``n_documents``, for the terms that the collection has.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    terms = F.array_distinct(F.flatten(F.collect_list("terms.term"))).alias("terms")
    asked = written(count_terms(queries).groupBy("doc_id").agg(terms).select(block, F.col("doc_id").alias("query_id"), "terms"))
    wanted = written(asked.select("block", F.explode("terms").alias("term")).distinct())
    held = mark_possible(counted.select(F.explode("terms.term").alias("term")), "term", wanted.select("term"))
    frequencies = held.where("__possible").groupBy("term").agg(F.count("*").cast("int").alias("n_documents"))
    return asked, written(wanted.join(frequencies, "term"))


def read_block(asked: DataFrame, vocabulary: DataFrame) -> Queries:
    """The queries of one block, with their terms as numbers."""
    words, rows = vocabulary.select("term", "n_documents").toArrow(), asked.select("query_id", "terms").toArrow()
    terms, holders = words["term"].to_numpy(), words["n_documents"].to_numpy()
    order = np.argsort(terms)
    terms, holders = terms[order], holders[order]
    lists = rows["terms"].combine_chunks()
    hashes, query = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    numbers = np.searchsorted(terms, hashes)
    known = np.append(terms, 0)[numbers] == hashes if len(terms) else np.zeros(len(hashes), bool)
    known &= numbers < len(terms)
    query, numbers = query[known], numbers[known]
    numbers = numbers[np.lexsort((numbers, query))].astype(np.int32)
    return Queries(rows["query_id"].to_numpy(), np.searchsorted(query, np.arange(len(rows) + 1)), numbers, terms, holders)


def index_shard(held: list[np.ndarray], times: list[np.ndarray], lengths: np.ndarray, queries: Queries, total: int,
                mean_length: float) -> Postings:
    """The postings of a block's terms in some documents, given each one's terms, their frequencies and its length.

    ``total`` is the number of documents in the collection.
    """
    places = np.repeat(np.arange(len(held), dtype=np.int32), [len(terms) for terms in held])
    held, times = np.concatenate(held), np.concatenate(times)
    order = np.argsort(held, kind="stable")  # sorted terms are looked up far faster
    held, places, times = held[order], places[order], times[order]
    numbers = np.minimum(np.searchsorted(queries.terms, held), len(queries.terms) - 1)
    asked = queries.terms[numbers] == held
    numbers, places, times = numbers[asked].astype(np.int32), places[asked], times[asked]
    rarity = np.log(1 + (total - queries.holders + 0.5) / (queries.holders + 0.5))
    scores = rarity[numbers] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[places] / mean_length))
    return Postings(numbers, places, scores, queries.holders > FREQUENT * total, len(lengths))


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same documents in shards, which their number and their words bound."""
    waiting, documents, words = [], 0, 0
    for batch in batches:
        sizes = batch["term"].map(len).to_numpy()
        start = 0
        for end in range(1, len(batch) + 1):
            documents, words = documents + 1, words + sizes[end - 1]
            if documents >= SHARD_DOCUMENTS or words >= SHARD_WORDS:
                yield pd.concat([*waiting, batch.iloc[start:end]], ignore_index=True)
                waiting, documents, words, start = [], 0, 0, end
        if start < len(batch):
            waiting.append(batch.iloc[start:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def search_documents(documents: Iterator[pd.DataFrame], queries: Queries, total: int, mean_length: float, k: int) -> pd.DataFrame:
    """The k best of some documents for each query of a block."""
    count = len(queries.ids)
    best, best_ids = np.zeros((count, k)), np.zeros((count, k), np.int64)
    bounded = np.ones(count, bool)
    for shard in shards(documents):
        ids = shard["doc_id"].to_numpy()
        postings = index_shard(shard["term"].to_list(), shard["times"].to_list(), shard["length"].to_numpy(), queries, total, mean_length)
        for start in range(0, count, TOGETHER):
            end = min(start + TOGETHER, count)
            terms = [queries.numbers[queries.starts[i]:queries.starts[i + 1]] for i in range(start, end)]
            query, place, scores = search_shard(postings, terms, best[start:end, -1], bounded[start:end], k)
            # Earlier results come along, and rows without one have the score 0.
            query = np.concatenate([np.repeat(np.arange(end - start), k), query])
            scores = np.concatenate([best[start:end].ravel(), scores])
            found = np.concatenate([best_ids[start:end].ravel(), ids[place]])
            order = np.lexsort((found, -scores, query))
            first = np.searchsorted(query[order], np.arange(end - start))
            kept = order[first[:, None] + np.arange(k)]
            best[start:end], best_ids[start:end] = scores[kept], found[kept]
    query, rank = np.nonzero(best)
    return pd.DataFrame({"query_id": queries.ids[query], "doc_id": best_ids[query, rank], "score": best[query, rank]})


def search_similar(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that best match all words of each query document, itself among them.

    Both tables have ``doc_id`` and ``text``.  Returns ``query_id``, ``rank``, ``doc_id`` and
    ``score``.
    """
    context = documents.sparkSession.sparkContext
    counted = written(count_terms(documents))
    total, n_words = counted.agg(F.count("*"), F.sum("length")).first()
    mean_length = (n_words or 1) / max(total, 1)
    blocks = max(1, -(-queries.where("doc_id IS NOT NULL").count() // BLOCK_QUERIES))
    asked, vocabulary = asked_terms(queries, counted, blocks)
    held = counted.select("doc_id", "length", "terms.*").coalesce(TASKS_PER_CORE * context.defaultParallelism)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")

    def search_block(block: int) -> DataFrame:
        sent = context.broadcast(read_block(asked.where(F.col("block") == block), vocabulary.where(F.col("block") == block)))

        def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if len(sent.value.terms):
                yield search_documents(batches, sent.value, total, mean_length, k)

        best = held.mapInPandas(best_of_task, "query_id long, doc_id long, score double")
        best = written(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                       .select("query_id", "rank", "doc_id", "score"))
        sent.unpersist()
        return best

    return reduce(DataFrame.unionByName, map(search_block, range(blocks)))
