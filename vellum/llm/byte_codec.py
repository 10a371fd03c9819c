"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file.

Token ids are kept as packed little-endian unsigned 32-bit integers, the form in which token
shards are stored: four bytes an id, no per-row array overhead.  A missing text counts as an
empty one and encodes to no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long texts are encoded in blocks of about this many characters, which bounds the memory of
#: one call.
BLOCK_CHARS = 50_000
#: No match of the split pattern runs from a visible character into white space, so a text may
#: be cut there without changing its tokens.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a text at safe places into blocks of at least ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pack_ids(text: str | None, encoding: tiktoken.Encoding) -> bytes:
    """A whole text's token ids, encoded block by block."""
    return b"".join(np.array(encoding.encode_ordinary(block), dtype="<u4").tobytes() for block in blocks(text or ""))


def unpack_text(ids: bytes | None, encoding: tiktoken.Encoding) -> bytes:
    """The bytes that packed ids stand for."""
    return encoding.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist())


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def packed_ids(texts: pd.Series) -> pd.Series:
        encoding = load_encoding(rank_file)
        return texts.map(lambda text: pack_ids(text, encoding))

    return packed_ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; these need not be valid UTF-8 on their own."""

    @F.pandas_udf("binary")
    def raw_bytes(packed: pd.Series) -> pd.Series:
        encoding = load_encoding(rank_file)
        return packed.map(lambda ids: unpack_text(ids, encoding))

    return raw_bytes(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """Ids of each whole text and the bytes they decode to, as a struct (ids, decoded).

    Does both in one Python worker, which takes half the memory of ``decode(encode(text))``.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        encoding = load_encoding(rank_file)
        ids = [pack_ids(text, encoding) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [unpack_text(packed, encoding) for packed in ids]}, dtype=object)

    return there_and_back(text)
