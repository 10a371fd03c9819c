"""Toxicity scores from gradient-boosted trees over a few dense features.

The features describe how a text abuses rather than what it is about: how dense the words of a
lexicon of abuse are and how close they stand to a second person, and the rates of capitals,
punctuation and obfuscated words.  The lexicon is learned from the labelled texts as word
beginnings, so it covers inflected forms and every language that has labels.  An isotonic
regression on rows the trees have not seen turns their output into probabilities.

Missing and empty texts get the score that texts without words deserve.  If the labels hold only
one class, or none, every text gets the share of toxic labels, 0 without any.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.tables import rows_among, written

#: The model is fitted on so many labelled rows at the most, drawn by a hash of their id.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 2_000
TREES = 12

WORD = re.compile(r"\w+(?:[*@$!#]+\w+)*")
PREFIX_LENGTHS = (4, 5, 6)
NEARBY_WORDS = 4
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
#: Signs that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
REMEMBERED_WORDS = 50_000


def word_forms(word: str) -> set[str]:
    """The lexicon entries that could stand for a lower-case word: its beginnings and itself."""
    return {f"{word[:length]}-" for length in PREFIX_LENGTHS if len(word) > length} | {word}


class WordWeights(dict):
    """Weight of each lower-case word in the lexicon, 0 if it is not there."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        forms = word_forms(word) | word_forms(word.translate(DISGUISES))
        weight = max((self.lexicon.get(form, 0.0) for form in forms), default=0.0)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def text_features(text: str, weights: WordWeights) -> list[float]:
    """Lexicon weight and hits per word, hits near a second person, capitals, punctuation, obfuscation."""
    words = WORD.findall(text)
    lower = [word.lower() for word in words]
    found = [weights[word] for word in lower]
    hits = [i for i, weight in enumerate(found) if weight]
    near = sum(not SECOND_PERSON.isdisjoint(lower[max(0, i - NEARBY_WORDS):i + NEARBY_WORDS + 1]) for i in hits)
    count, size = max(len(words), 1), max(len(text), 1)
    return [
        sum(found) / count,
        len(hits) / count,
        float(len(hits)),
        near / count,
        sum(map(str.isupper, words)) / count,
        (text.count("!") + text.count("?")) / size,
        1 - (sum(map(len, words)) + text.count(" ")) / size,
        sum(not word.isalpha() and not word.isdigit() for word in words) / count,
    ]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """Features of each whole text as an array of doubles."""

    @F.pandas_udf("array<double>")
    def dense(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = WordWeights(lexicon)
        for texts in batches:
            yield texts.map(lambda text: np.array(text_features(text or "", weights)))

    return dense(text)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words and word beginnings that toxic texts hold far more often than chance would have it.

    An entry must exceed its expected number of toxic texts by three standard deviations; its
    weight is the logarithm of how much likelier it is in toxic texts.
    """

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {word.lower() for word in WORD.findall(text or "")}
                yield pd.DataFrame({"form": list({form for word in words for form in word_forms(word)}), "toxic": toxic})

    totals = labelled.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).first()
    rate = totals["toxic"] / totals["texts"]
    expected = F.col("texts") * rate
    weight = (F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1))
              - F.log((F.col("texts") - F.col("toxic") + 0.5) / (totals["texts"] - totals["toxic"] + 1)))
    entries = (labelled.select("text", F.col("toxic").cast("long")).mapInPandas(forms, "form string, toxic long")
               .groupBy("form").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
               .where(F.col("toxic") - expected > 3 * F.sqrt(expected + 1))
               .select("form", weight.alias("weight")).where(F.col("weight") > math.log(8))
               .orderBy(F.desc("weight"), "form").limit(size).collect())
    return {row["form"]: row["weight"] for row in entries}


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees and their calibration; without trees, every text gets the base rate."""

    base_rate: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability (0 to 1) that a text is toxic."""
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.base_rate))
        described = documents.withColumn("__features", array_to_vector(features(F.col("text"), self.lexicon)))
        calibrated = self.calibration.transform(raw_score(self.trees, described))
        return (calibrated.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "__calibrated")))
                .select(*dict.fromkeys([*documents.columns, "score"])))


def raw_score(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    return trees.transform(described).withColumn("__raw", vector_to_array("__probability")[1])


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on documents and their labels (``doc_id`` and ``toxic``, 0 or 1).

    Rows without an id or a label are left out.  The model is fitted on a sample of at most about
    ``training_rows`` labelled rows; a quarter of them only calibrate.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    share = min(1.0, training_rows / max(labels.count(), 1))
    drawn = written(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    texts = rows_among(documents.select("doc_id", "text"), "doc_id", drawn.select("doc_id"))
    labelled = written(texts.join(drawn, "doc_id"))
    totals = labelled.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).first()
    if not totals["toxic"] or totals["toxic"] == totals["texts"]:
        return ToxicityModel((totals["toxic"] or 0.0) / max(totals["texts"], 1), {})

    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    lexicon = learn_lexicon(labelled.where(~calibrating))
    described = written(labelled.select("toxic", calibrating.alias("calibrating"), features(F.col("text"), lexicon).alias("features")))
    described = described.withColumn("__features", array_to_vector("features"))
    learner = GBTClassifier(featuresCol="__features", labelCol="toxic", predictionCol="__prediction",
                            maxIter=TREES, maxDepth=3, stepSize=0.3, seed=1)
    learner = learner.setRawPredictionCol("__margin").setProbabilityCol("__probability")
    trees = learner.fit(described.where("NOT calibrating"))
    seen = raw_score(trees, described)
    unseen = seen.where("calibrating")
    calibration = IsotonicRegression(featuresCol="__raw", labelCol="toxic", predictionCol="__calibrated").fit(
        unseen if unseen.take(1) else seen)
    return ToxicityModel(totals["toxic"] / totals["texts"], lexicon, trees, calibration)
