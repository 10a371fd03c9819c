"""Token ids and counts against the libraries that define them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vellum.llm import byte_codec, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    None, "", " ", "  \n\n  x  ", "It's here; we'll see 123 things.", "Größe, élève, año, 漢字 and 😀",
    "<|endoftext|>one<|endoftext|><|endoftext|>", "a\x1cb \x85 c\xa0d", "no spaces " + "ab" * 3000, " " * 500 + "end",
    "word " * 5000,
]


def test_round_trip_keeps_every_text(spark):
    rows = spark.createDataFrame([(i, text, "other") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")
    coded = rows.select("doc_id", "text", byte_codec.round_trip(F.col("text"), RANKS).alias("coded")).collect()
    encoding = byte_codec.load_encoding(RANKS)
    for row in coded:
        assert bytes(row.coded.decoded).decode() == (row.text or "")
        assert np.frombuffer(row.coded.ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")


def test_encode_and_decode_are_inverse(spark):
    rows = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    back = rows.select("text", byte_codec.decode(byte_codec.encode(F.col("text"), RANKS), RANKS).cast("string").alias("back"))
    assert all(row.back == (row.text or "") for row in back.collect())


@pytest.mark.parametrize("size", [1, 7, 100])
def test_blocks_do_not_change_tokens(size):
    encoding = byte_codec.load_encoding(RANKS)
    for text in filter(None, TEXTS):
        pieces = list(byte_codec.blocks(text, size))
        assert "".join(pieces) == text
        assert [token for piece in pieces for token in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)


def test_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    for row in rows.select("text", token_counts.count_tokens(F.col("text"), VOCABULARY).alias("n")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def test_every_character_splits_as_in_the_tokenizer():
    split = Tokenizer.from_file(VOCABULARY).pre_tokenizer.pre_tokenize_str
    for start in [*range(0, 0xD800, 256), *range(0xE000, 0x33500, 256), *range(0xE0000, 0xE0200, 256)]:
        text = "".join(f"{chr(code)}'s 1{chr(code)}" for code in range(start, start + 256))
        assert token_counts.pieces(text) == [text[first:last] for _, (first, last) in split(text)]


def test_counts_beside_letters_the_tokenizer_does_not_know():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    counts, whole = token_counts.load_counter(VOCABULARY)
    for text in ["\u0558's", "a\u0558b 1\u0558's, then plain words", "\U00031350's"]:
        assert token_counts.count_text(text, counts, whole) == len(tokenizer.encode(text, add_special_tokens=False).ids)
