"""Exact token counts by byte-pair merging, without producing token ids.

A piece of text starts as one symbol for each byte.  The adjacent pair with the lowest merge
rank is joined again and again; every join removes one symbol, so the token count is the number
of bytes minus the number of joins.  The pairs wait in a heap and the symbols form a linked
list, so a piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

#: Splits texts by the tokenizer library's own tables of letters, at a quarter of the pattern's speed.
LIBRARY = ByteLevel(add_prefix_space=False)

#: Counts of short pieces are remembered, up to so many at a time.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_LENGTH = 40


def library_pieces(text: str) -> list[str]:
    return [text[start:end] for _, (start, end) in LIBRARY.pre_tokenize_str(text)]


@lru_cache(maxsize=2**16)
def known_alike(char: str) -> bool:
    """Whether the pattern and the library take a character for the same: letter, number, space or other.

    They follow different versions of Unicode, so one may know letters that the other does not.
    """
    probe = f"a{char}1{char}'s"
    return PIECES.findall(probe) == library_pieces(probe)


def pieces(text: str) -> list[str]:
    """The pieces of a text within which bytes are merged."""
    return PIECES.findall(text) if text.isascii() or all(map(known_alike, set(text))) else library_pieces(text)


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Merges:
    """The merges of a vocabulary, with symbols as numbers: a byte is its value.

    ``ranks`` maps a pair of symbols, packed by :func:`pair`, to its merge's rank, and
    ``made[rank]`` is the symbol that the merge makes.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        symbols = {bytes([byte]): byte for byte in range(256)}
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, (first, second) in enumerate(merges):
            self.ranks[pair(symbols[first], symbols[second])] = rank
            self.made.append(symbols.setdefault(first + second, len(symbols)))


def pair(first: int, second: int) -> int:
    return first << 24 | second


def merged_length(piece: bytes, merges: Merges) -> int:
    """Number of symbols left of a piece when no adjacent pair can be merged any more."""
    ranks, made, size = merges.ranks, merges.made, len(piece)
    symbols = [*piece, -1]
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    heap = [ranks[key] << 32 | i for i in range(size - 1) if (key := piece[i] << 24 | piece[i + 1]) in ranks]
    heapq.heapify(heap)
    left = size
    while heap:
        lowest = heapq.heappop(heap)
        rank, i = lowest >> 32, lowest & 0xFFFFFFFF
        j = after[i]
        if symbols[i] < 0 or symbols[j] < 0 or ranks.get(symbols[i] << 24 | symbols[j]) != rank:
            continue  # one of the two has been merged with another neighbour meanwhile
        symbols[i], symbols[j] = made[rank], -1
        after[i] = k = after[j]
        before[k] = i
        left -= 1
        if symbols[k] >= 0 and (next_rank := ranks.get(symbols[i] << 24 | symbols[k])) is not None:
            heapq.heappush(heap, next_rank << 32 | i)
        h = before[i]
        if h >= 0 and (next_rank := ranks.get(symbols[h] << 24 | symbols[i])) is not None:
            heapq.heappush(heap, next_rank << 32 | h)
    return left


class PieceCounts(dict):
    """Token count of each piece of text, worked out when it is first asked for."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        count = merged_length(piece.encode(), self.merges)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count


@lru_cache(maxsize=2)
def load_counter(vocabulary_file: str) -> tuple[PieceCounts, regex.Pattern | None]:
    """Piece counts and the pattern of whole-token strings of a byte-level vocabulary (JSON)."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    letters = byte_letters()
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in vocabulary["model"]["merges"])
    merges = Merges([(bytes(map(letters.get, first)), bytes(map(letters.get, second))) for first, second in pairs])
    whole = [regex.escape(token["content"]) for token in vocabulary["added_tokens"]]
    return PieceCounts(merges), regex.compile("|".join(whole)) if whole else None


def count_text(text: str, counts: PieceCounts, whole: regex.Pattern | None) -> int:
    """Tokens of one text; each string the vocabulary adds as a whole token counts as one."""
    parts = whole.split(text) if whole else [text]
    return len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(part))) for part in parts)


def count_tokens(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of each whole text; a missing or empty text has none."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts, whole = load_counter(vocabulary_file)
        for texts in batches:
            yield texts.map(lambda text: count_text(text or "", counts, whole)).astype("int64")

    return tokens(text)
