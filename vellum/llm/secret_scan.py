"""Find secrets in text: known forms by pattern, unknown ones by how random they read.

Two character models, each a table of how often one character follows another, are trained on
the corpus itself.  Values that stand in a known form of secret show what random strings look
like; long plain words and identifiers show the ordinary case.  A long unbroken string is a
secret when the logarithm of the ratio of its two likelihoods is high enough.

Everything is built from DataFrame functions, so texts never leave the JVM.  A missing text
counts as an empty one and has no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.spans import match_spans

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_VALUE = r"""^[A-Za-z_]+?["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
UNBROKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z]+(?:[_-][A-Za-z]+)*(?![A-Za-z0-9+/_=-])"
ORDINARY_LENGTH = 10

#: A string is random when it is this many times likelier, per character pair, under the random
#: model (in natural logarithms).
RANDOM_MARGIN = 0.5

CODES = 128
#: Pairs that the overall frequency of characters counts for beside those seen.
BACKING = 20


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of secrets in a known form, by kind."""
    value = lambda match: F.regexp_extract(match, "(?s)" + ASSIGNMENT, 1)
    return {
        "assign": match_spans(text, ASSIGNMENT, "assign", lambda match: F.char_length(value(match)) >= 8),
        "access": match_spans(text, ACCESS_KEY, "access"),
        "hex": match_spans(text, HEX_STRING, "hex"),
    }


def pair_codes(value: Column) -> Column:
    """Each pair of neighbouring characters as one number; characters beyond ASCII count as 0."""
    codes = F.transform(F.split(value, ""), lambda c: F.when(F.ascii(c) < CODES, F.ascii(c)).otherwise(0))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                      lambda first, second: first * CODES + second)


def train_pair_scores(documents: DataFrame) -> list[float]:
    """Logarithm of the likelihood ratio, random to ordinary, for every pair of characters.

    Counts cover all texts of ``documents``.  What reaches the driver is one row for each pair of
    ASCII characters at the most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(1))
    random = F.concat(F.filter(assigned, lambda value: F.char_length(value) >= 16),
                      F.regexp_extract_all(text, F.lit(ACCESS_KEY), F.lit(0)))
    ordinary = F.filter(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0)),
                        lambda value: F.char_length(value) >= ORDINARY_LENGTH)
    samples = (documents.select(F.explode(F.concat(
        F.transform(random, lambda value: F.struct(value.alias("value"), F.lit(1).alias("random"))),
        F.transform(ordinary, lambda value: F.struct(value.alias("value"), F.lit(0).alias("random"))))).alias("sample"))
        .groupBy("sample").count())
    counts = (samples.select(F.explode(pair_codes(F.col("sample.value"))).alias("pair"), "sample.random", "count")
              .groupBy("pair").agg(F.sum(F.col("count") * F.col("random")).alias("random"),
                                   F.sum(F.col("count") * (1 - F.col("random"))).alias("ordinary"))
              .collect())
    return log_ratios({row["pair"]: (row["random"], row["ordinary"]) for row in counts})


def log_ratios(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Scores of all pairs from their (random, ordinary) counts.

    Each model gives how likely the second character is after the first. After a rare first
    character it leans on how common the second one is at all.
    """
    models = [pair_likelihoods({pair: both[i] for pair, both in counts.items()}) for i in (0, 1)]
    return [math.log(random) - math.log(ordinary) for random, ordinary in zip(*models)]


def pair_likelihoods(counts: dict[int, int]) -> list[float]:
    """Likelihood of each pair's second character after its first."""
    firsts, seconds = [0] * CODES, [1] * CODES  # every character may follow
    for pair, count in counts.items():
        firsts[pair // CODES] += count
        seconds[pair % CODES] += count
    total = sum(seconds)
    return [(counts.get(pair, 0) + BACKING * seconds[pair % CODES] / total) / (firsts[pair // CODES] + BACKING)
            for pair in range(CODES * CODES)]


def randomness(value: Column, scores: list[float]) -> Column:
    """Mean score of a string's character pairs; above 0, it reads as random."""
    table = F.split(F.lit(",".join(f"{score:.3f}" for score in scores)), ",").cast("array<float>")
    pairs = pair_codes(value)
    total = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return total / F.greatest(F.size(pairs), F.lit(1))


def find_secrets(documents: DataFrame, scores: list[float], margin: float = RANDOM_MARGIN) -> DataFrame:
    """Add ``secrets`` to each row: an array of (start, end, kind, value) in order of position.

    A random string inside a secret of a known form is not listed a second time.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = known_spans(text)
    unbroken = match_spans(text, UNBROKEN, "random", lambda value: randomness(value, scores) >= margin)
    found = documents.withColumns({"__known": F.concat(*known.values()), "__random": unbroken})
    new = F.filter("__random", lambda span: ~F.exists(
        F.col("__known"), lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"])))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    ordered = F.transform(F.concat("__known", new), lambda span: F.struct(
        span["start"].alias("start"), rank(span["kind"]).alias("rank"), span["end"].alias("end"),
        span["kind"].alias("kind"), span["value"].alias("value")))
    return (found.withColumn("secrets", F.transform(F.array_sort(ordered), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), span["value"].alias("value"))))
        .drop("__known", "__random"))
