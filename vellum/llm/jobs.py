"""The operators applied to the tables of a corpus folder, with production settings.

Each job takes ``(spark, folder)`` and returns a DataFrame with one row per document or page,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (byte_codec, decontamination, fingerprints, html_text, near_duplicates, personal_data, repetition,
                        secret_scan, text_search, token_counts, toxicity, url_filter)
from vellum.llm.tables import send_small_batches

#: Files inside the folder that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

#: Texts at least this likely to be toxic are marked.
TOXIC_SCORE = 0.3

URL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again; digests stand for the ids and the decoded bytes."""
    rank_file = tokenizer_file(RANK_FILE)
    coded = read(spark, folder, "documents").select("doc_id", byte_codec.round_trip(F.col("text"), rank_file).alias("coded"))
    return coded.select("doc_id", "coded.*").select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every text, and whether it exceeds a model's context."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = read(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer_file(VOCABULARY_FILE)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts by known form, a digest of those spans, and all spans."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scores = secret_scan.train_pair_scores(documents)
    found = secret_scan.find_secrets(documents, scores).select("doc_id", "secrets")
    known = F.filter("secrets", lambda span: span["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"))


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal, and its group of near-duplicates."""
    grouped = fingerprints.group_by_fingerprint(read(spark, folder, "documents"))
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the share it holds."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels the toxicity model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model trained on the labels that are not held out."""
    return toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is to be toxic, and whether that marks it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_model(documents, read(spark, folder, "labels")).score(documents)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts by form, a digest of those spans, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "personal")
    known = F.filter("personal", lambda span: span["kind"] != "term")
    count = lambda kind: F.size(F.filter("personal", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("personal")).alias("spans"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    extracted = html_text.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"), url_filter.url_host(F.col("url")))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def search_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth one."""
    send_small_batches(spark)
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return text_search.search_similar(documents, documents.where("doc_id % 20 = 0"))


def find_repeated_runs(documents: DataFrame) -> DataFrame:
    """How often each text repeats itself in a row: its number of runs, the run with the most periods
    (start, length and period in words), and digests of all runs and of the text without repeats."""
    found = documents.select("doc_id", repetition.repetition(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Periods are compared as fractions: by cross-multiplying, as quotients could round to equal numbers.
    more = lambda one, other: one["length"] * other["period"] > other["length"] * one["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
