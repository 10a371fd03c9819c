"""Find and replace personal data, including words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  Replacing them
is not always enough: a rare name that the corpus keeps mentioning beside one phone number still
points to it.  How much a word reveals about such an entity is measured over the whole corpus, as
the pointwise mutual information of the two divided by the information content of the entity:
1 if the word never appears without the entity, 0 if it tells nothing.  Words beside an entity
that exceed a threshold count as personal data too, wherever they stand in any text.

Positions count code points from 0, the end exclusive.  A missing text counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from vellum.llm.tables import mark_possible, rows_among, written

#: Words on each side of an entity that are looked at.
CONTEXT_WORDS = 5
CONTEXT_CHARS = 120
#: Share of an entity's information that a word may reveal.
DISCLOSURE = 0.9
#: Documents that must show a word beside an entity before the two count as related.
LEAST_DOCUMENTS = 3

# A match starts where a run of its first characters starts, or where the last match ended;
# trying every later place of the run would make long runs take quadratic time.  A pattern that can
# begin with the character itself and look back from there skips all other text much faster.
PATTERNS = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A text without these characters has no match of a kind.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT_WORD = re.compile(r"[^\W\d_]{3,}")

Span = tuple[int, int, str]
SPAN_TYPE = StructType().add("start", IntegerType()).add("end", IntegerType()).add("kind", StringType())
CONTEXT_TYPE = StructType().add("entity", LongType()).add("word", LongType())


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))]
    return sum(digit - 9 if digit > 9 else digit for digit in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    """Whether a match of a kind's pattern is personal data."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits(value)) <= 19 and passes_luhn(digits(value))
    if kind == "phone":
        return 9 <= len(digits(value)) <= 15
    return True


def entity_spans(text: str) -> list[Span]:
    """Personal data found by form, by kind and then position."""
    return [(match.start(), match.end(), kind) for kind, pattern in PATTERNS.items()
            if SIGNS.get(kind, "") in text for match in pattern.finditer(text) if holds(kind, match[0])]


def word_hash(word: str) -> int:
    """A signed 64-bit hash of a word, without regard to case."""
    return xxhash.xxh3_64_intdigest(word.lower().encode()) - 2**63


def apart(word: re.Match, spans: list[Span]) -> bool:
    """Whether a word lies outside all entities."""
    return not any(start < word.end() and word.start() < end for start, end, _ in spans)


def context(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Words beside each entity as (entity, word), both hashed."""
    found = []
    for start, end, kind in spans:
        entity = word_hash(text[start:end] if kind == "email" else digits(text[start:end]))
        before = [*CONTEXT_WORD.finditer(text, max(0, start - CONTEXT_CHARS), start)][-CONTEXT_WORDS:]
        after = [*CONTEXT_WORD.finditer(text, end, end + CONTEXT_CHARS)][:CONTEXT_WORDS]
        found += [(entity, word_hash(word[0])) for word in before + after if apart(word, spans)]
    return found


@F.pandas_udf(ArrayType(CONTEXT_TYPE))
def contexts(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("entity", "word"), row))
                                   for row in context(text or "", entity_spans(text or ""))])


@F.pandas_udf(ArrayType(LongType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.array([*map(word_hash, {word.lower() for word in CONTEXT_WORD.findall(text or "")})], np.int64))


def entity_contexts(documents: DataFrame) -> DataFrame:
    """The words beside each entity of a row: ``(row, entity, word)``, see :func:`row_key`.

    They are exploded where they are found: from a column of their own, Spark would first find them
    in a second Python worker to drop the empty ones.
    """
    return documents.select(row_key().alias("row"), F.explode(contexts("text")).alias("c")).select("row", "c.*")


def revealing_words(documents: DataFrame, disclosure: float = DISCLOSURE, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The hashes, as ``word``, of all words that reveal too much of an entity they stand beside.

    All counts are numbers of documents, over all of them.
    """
    beside = written(entity_contexts(documents))
    entities = beside.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    related = written(beside.groupBy("entity", "word").agg(F.countDistinct("row").alias("n_both")).where(F.col("n_both") >= least))
    words = mark_possible(documents.select(F.explode(distinct_words("text")).alias("word")), "word", related.select("word"))
    frequency = words.where("__possible").groupBy("word").agg(F.count("*").alias("n_word"))
    total = documents.count()
    information = -F.log(F.col("n_entity") / (total + 1))
    mutual = F.log(F.col("n_both") / F.col("n_word")) + information
    return written(related.join(entities, "entity").join(frequency, "word")
                   .where(mutual >= disclosure * information).select("word").distinct())


def rows_with_words(documents: DataFrame, words: DataFrame) -> DataFrame:
    """The rows that have any of some hashed words, as ``row`` (see :func:`row_key`) and ``words``."""
    held = documents.select(row_key().alias("row"), F.explode(distinct_words("text")).alias("word"))
    return rows_among(held, "word", words).groupBy("row").agg(F.collect_set("word").alias("words"))


def row_key() -> Column:
    """Tells rows apart; rows with equal id and text get equal results."""
    return F.xxhash64("doc_id", "text")


def beside_revealing_words(documents: DataFrame) -> DataFrame:
    """Add ``__words``, the hashed revealing words that a row has, null without any."""
    words = written(rows_with_words(documents, revealing_words(documents)).toDF("__row", "__words"))
    marked = mark_possible(documents.withColumn("__row", row_key()), "__row", words.select("__row"))
    none = F.lit(None).cast(words.schema["__words"].dataType)
    return (marked.where("__possible").join(words, "__row", "left")
            .unionByName(marked.where("NOT __possible").withColumn("__words", none)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal``, an array of (start, end, kind), to every row.

    Entities come first, by kind and position, then revealing words (kind ``term``).
    """
    return (beside_revealing_words(documents).withColumn("personal", all_spans("text", "__words"))
            .select(*dict.fromkeys([*documents.columns, "personal"])))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace what :func:`find_personal_data` finds in every ``text``: see :func:`redact`.

    Finds and replaces in one Python worker for each task; a function for each would keep two.
    """
    return beside_revealing_words(documents).withColumn("text", found_and_redacted("text", "__words")).select(*documents.columns)


def personal_spans(text: str | None, revealing: Iterable[int] | None) -> list[Span]:
    """Entities by kind and position, then the words of a text whose hashes are among ``revealing``."""
    text, hashes = text or "", frozenset(revealing if revealing is not None else ())
    spans = entity_spans(text)
    return spans + [(word.start(), word.end(), "term") for word in CONTEXT_WORD.finditer(text)
                    if word_hash(word[0]) in hashes and apart(word, spans)] if hashes else spans


@F.pandas_udf(ArrayType(SPAN_TYPE))
def all_spans(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("start", "end", "kind"), span)) for span in personal_spans(text, revealing)]
                      for text, revealing in zip(texts, words)], dtype=object)


@F.pandas_udf(StringType())
def found_and_redacted(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([redact(text, personal_spans(text, revealing)) for text, revealing in zip(texts, words)], dtype=object)


@F.pandas_udf(StringType())
def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with the spans that :func:`find_personal_data` gave replaced: see :func:`redact`."""
    return pd.Series([redact(text, [(s["start"], s["end"], s["kind"]) for s in found]) for text, found in zip(texts, spans)], dtype=object)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """A text with its entities replaced by their kind in brackets and revealing words removed.

    Of overlapping spans, the first and then the longest is replaced.
    """
    parts, done = [], 0
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= done:
            parts += [text[done:start], "" if kind == "term" else f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text
