"""From raw documents to a training mix: five stages, each over all that the one before kept.

Documents without a language go, lines that a source repeats on many pages are
cut out, one document of each near-duplicate group stays, documents that hold
benchmark passages go, and sources are repeated or thinned to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm import boilerplate, decontaminate, language, mixing, simhash
from statpanel.llm.tables import load, store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in no language the labels know: null, without a letter, or of mostly foreign words."""
    return language.keep_identified(docs, language.fit(docs))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts boilerplate lines out of the texts. Every document stays."""
    return boilerplate.clean_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins each source's documents to its share of the mix."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("site_lines", drop_site_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
