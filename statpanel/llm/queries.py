"""Ready-made jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm import (
    boilerplate, decontaminate, language, licences, likelihood, mixing, quality, reputation, resample, simhash,
    toxicity, warc,
)
from statpanel.llm.tables import load, store
from statpanel.llm.words import word_count

URL_RULES = [
    reputation.Rule("net/", allow=False),
    reputation.Rule("example.net/en/", allow=True),
    reputation.Rule("example.com/de/", allow=False),
    reputation.Rule("org/fr/", allow=True),
]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands verbatim in the benchmark, and in which items."""
    found = decontaminate.benchmark_matches(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.col("longest.n_words").alias("longest_match"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules and its host's reputation for pages of poor quality."""
    pages = load(spark, folder, "pages")
    ratings = store(reputation.host_reputation(reputation.page_outcomes(pages)), "host-reputation")
    return reputation.judge_urls(pages, ratings, URL_RULES)


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many pages."""
    found = boilerplate.drop_boilerplate(load(spark, folder, "documents"))
    return found.select("doc.doc_id", "dropped", F.col("kept").alias("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its source's record included."""
    judged = quality.judge_documents(load(spark, folder, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "fail_rate",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = load(spark, folder, "documents")
    weighted = store(mixing.cyclic_weights(store(mixing.source_sizes(docs), "source-sizes")), "source-weights")
    taken = mixing.with_copies(docs, mixing.plan_mix(docs, weighted))
    size = word_count(F.col("doc.text"))
    return taken.select(
        "doc.doc_id", size.alias("size"), F.col("size").alias("source_size"), "target",
        (size * F.col("copies")).alias("taken"), "copies",
    )


def _held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by checksum of the id."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = load(spark, folder, "documents")
    model = language.fit(docs.where(~_held_out()))
    return language.predict(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of them."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    known = docs.where(~_held_out())
    net = toxicity.fit(known, labels, language.fit(known))
    return toxicity.predict(docs, net).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words fit their neighbours, by a network trained on all documents."""
    docs = load(spark, folder, "documents")
    return likelihood.score(docs, likelihood.fit(docs))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that grants a known licence."""
    return licences.scan(load(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in the web archives reads: a response, or a revisit of an equal page."""
    pages = load(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    return warc.archive(pages).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    found = resample.resample(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
