"""Positions of matches against Python's. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from vellum.llm.spans import match_spans


def test_positions_equal_those_of_a_plain_scan(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab1é😀 ", k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "1" * 50, " ".join(f"{rng.getrandbits(128):032x}" for _ in range(20_000))]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    for pattern, keep in (("[a1]+", None), ("[0-9a-f]+", 3)):
        condition = (lambda value: F.char_length(value) >= keep) if keep else None
        found = table.select("text", match_spans(F.coalesce("text", F.lit("")), pattern, "k", condition).alias("spans")).collect()
        for row in found:
            assert [tuple(span) for span in row.spans] == [
                (match.start(), match.end(), "k", match[0]) for match in re.finditer(pattern, row.text or "") if len(match[0]) >= (keep or 0)]
