"""Periodic runs of words: stretches where a text says the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal), at least four periods and six words long, that no neighbouring word extends.

Runs are found with string synchronising sets.  For every scale ``s = 4, 8, 16, ...`` a set of
positions is selected by the hashes of the ``s`` words that start there: a position is in it when
it or the one ``s`` words on has the least hash of all between.  Whether a position is selected
depends only on the ``2 s`` words from it on, so equal passages have their selected positions at
equal places, and every stretch of ``s`` words has one.  Two neighbouring selected positions
followed by the same ``2 s`` words therefore lie one period apart, for each run of a period from
``s`` up to ``2 s``.  They propose that period; comparing words gives the run's exact ends.

Stretches with a period of a quarter of the scale or less have no selected positions, as these
would be many.  Their periods are known by then: those below four words come from comparing each
word with its neighbours, the others from smaller scales.

Defined results: a text that is null, empty or blank has no runs and collapses to an empty text.
A text's memory grows with its length; short texts are handled together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
FIRST_SCALE = 4
#: Texts are handled together until they have this many words.
WORDS_AT_ONCE = 2**18

NOT_SELECTED = np.uint64(2**64 - 1)


def scramble(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``2 * width`` words from those of ``width`` words."""
    return scramble(hashes[:-width] * np.uint64(3) + hashes[width:])


def run_around(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``words[start:start + period]`` with that period."""
    end, step = start + period, 16
    while len(block := words[end:end + step]):
        different = np.flatnonzero(block != words[end - period:end - period + len(block)])
        end += int(different[0]) if len(different) else len(block)
        if len(different):
            break
        step *= 2
    step = 16
    while len(block := words[max(0, start - step):start]):
        different = np.flatnonzero(block != words[start - len(block) + period:start + period])
        start -= len(block) - 1 - int(different[-1]) if len(different) else len(block)
        if len(different):
            break
        step *= 2
    return start, end


def neighbour_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Runs of a small period, by comparing all words with those one period on."""
    equal = np.zeros(max(0, len(words) - period) + 2, np.int8)
    equal[1:-1] = words[period:] == words[:-period] if len(words) > period else 0
    turns = np.flatnonzero(np.diff(equal))
    starts, ends = turns[::2], turns[1::2] + period
    long = ends - starts >= LEAST_PERIODS * period
    return zip(starts[long].tolist(), ends[long].tolist())


def selected_positions(hashes: np.ndarray, scale: int, known: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising set of a scale; ``hashes`` are those of ``scale`` words."""
    periodic = np.zeros(len(hashes) + 1, np.int32)
    for (start, end), period in known.items():
        if period * LEAST_PERIODS <= scale <= end - start and start < len(hashes):
            periodic[start] += 1
            periodic[min(end - scale + 1, len(hashes))] -= 1
    keys = np.where(np.cumsum(periodic[:-1]) > 0, NOT_SELECTED, hashes)
    least, width = keys, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], keys[scale:])
    return np.flatnonzero((least != NOT_SELECTED) & ((least == keys[:-scale]) | (least == keys[scale:])))


def proposed_periods(positions: np.ndarray, contexts: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """(period, position) of neighbouring positions with equal contexts, sorted."""
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    periods = np.diff(positions)
    near = (contexts[1:] == contexts[:-1]) & (periods >= scale) & (periods < 2 * scale)
    return sorted(zip(periods[near].tolist(), positions[:-1][near].tolist()))


def all_runs(words: np.ndarray, reach: dict[int, int]) -> dict[tuple[int, int], int]:
    """The smallest period of each run, by its start and end.

    ``reach`` tells for each scale how many words come from texts long enough for it; these are first.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, FIRST_SCALE):
        for run in neighbour_runs(words, period):
            found.setdefault(run, period)
    hashes, width = scramble(words.astype(np.uint64) + np.uint64(1)), 1
    for scale, length in reach.items():
        hashes = hashes[:length]
        while width < scale:
            hashes = doubled(hashes, width)
            width *= 2
        positions = selected_positions(hashes, scale, found)
        positions = positions[positions < len(hashes) - scale]
        contexts = scramble(hashes[positions] * np.uint64(3) + hashes[positions + scale])
        last_period = last_end = 0
        for period, position in proposed_periods(positions, contexts, scale):
            if period == last_period and position + period <= last_end:
                continue
            start, last_end = run_around(words, position, period)
            last_period = period
            if last_end - start >= LEAST_PERIODS * period:
                found.setdefault((start, last_end), period)
    return found


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as words, by start, then period."""
    order = sorted(range(len(texts)), key=lambda place: -len(texts[place]))
    numbers: defaultdict[bytes | int, int] = defaultdict(count().__next__)
    # A number of its own after each text keeps runs from crossing into the next.
    joined = np.fromiter((numbers[word] for place in order for word in (*texts[place], place)), np.int64)
    lengths = np.array([len(texts[place]) + 1 for place in order])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    reach, scale = {}, FIRST_SCALE
    while covered := int(starts[np.count_nonzero(lengths > LEAST_PERIODS * scale)]):
        reach[scale] = covered
        scale *= 2
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in all_runs(joined, reach).items():
        if end - start >= LEAST_WORDS:
            text = int(np.searchsorted(starts, start, side="right")) - 1
            runs[order[text]].append((start - int(starts[text]), end - start, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = list(compress(words, keep))
    return b" ".join(words).decode(errors="replace")


def blocks_of_texts(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Texts as lists of words, a bounded number of words at once (or one longer text)."""
    block, size = [], 0
    for text in texts:
        words = text.encode(errors="replace").split() if text else []
        if block and size + len(words) > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def repetition(text: Column) -> Column:
    """A struct of a text's periodic ``runs`` (start, length and period in words, from 0) and the
    text ``collapsed``: without the words of each run after its first period."""

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [([dict(zip(("start", "length", "period"), run)) for run in runs], collapsed(words, runs))
                    for block in blocks_of_texts(texts) for words, runs in zip(block, runs_of_texts(block))]
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)
