"""Licence scans: which licence a document's paragraphs grant.

A logistic regression over word n-grams tells licence families apart, with a
class of its own for passages that grant nothing. It judges the passages of a
paragraph in which word pairs of known notices stand close together, however
long the paragraph is around them. A prediction counts only if it is likelier
than nearly all predictions for passages that don't speak of licences, and if
most of one of the family's own notices stands in the passage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.tables import store
from statpanel.llm.words import bind

# Notices by family, as they commonly stand in documents.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under the Creative Commons Attribution License.",
        "Text is available under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available for noncommercial use under CC BY-NC-SA 4.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0.",
        "Released into the public domain.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
SIZE = 1 << 14
SAMPLE = 4000  # texts, and passages, that the model learns ordinary language from
WRONG = 0.001
SHARED = 0.6
GAP = 5  # words between two known pairs of one passage
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
TELLING = "licen[cs]|copyright|public domain|rights reserved|redistribut|waived"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _pairs(words: Column) -> Column:
    """Each two neighbours among the words."""
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(rest, lambda x, k: F.concat(F.get(words, k), F.lit(" "), x))


def _notices(spark: SparkSession) -> DataFrame:
    """``(family, words, pairs)`` per notice; families are numbered from 1 by name."""
    rows = [(k, x) for k, name in enumerate(sorted(NOTICES), 1) for x in NOTICES[name]]
    found = spark.createDataFrame(rows, "family int, notice string").select("family", _words(F.col("notice")).alias("words"))
    return found.withColumn("pairs", F.array_distinct(_pairs(F.col("words"))))


def _close_together(words: Column, known: list[str]) -> Column:
    """The stretches of ``words`` from one known pair to the last that follows within ``GAP`` words of another."""
    first = sorted({pair.split(" ")[0] for pair in known})
    places = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda k: F.get(words, k).isin(first) & F.concat(F.get(words, k), F.lit(" "), F.get(words, k + 1)).isin(known),
    )

    def stretches(p: Column) -> Column:
        starts = F.filter(p, lambda x, k: F.coalesce(x - F.get(p, k - 1) > GAP, F.lit(True)))
        ends = F.filter(p, lambda x, k: F.coalesce(F.get(p, k + 1) - x > GAP, F.lit(True)))
        return F.zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a + 2))

    return bind(places, stretches)


def passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, id, place, words, plain)``: passages that share word pairs with known notices.

    ``row`` numbers the documents, ``place`` their lines from 1. A passage lies
    within one sentence. It is ``plain`` if that sentence has no word that
    speaks of licences. All other passages can't hold most of a notice.
    """
    known = [r[0] for r in _notices(docs.sparkSession).select(F.explode("pairs")).distinct().collect()]
    lines = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
        F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"),
    )
    sentences = lines.select("row", "id", "place", F.explode(F.split("line", SENTENCE_END)).alias("sentence"))
    # The outer form, since the planner would search twice for the other one.
    found = sentences.select("*", F.explode_outer(
        bind(_words(F.col("sentence")), lambda w: _close_together(w, known))).alias("words"))
    return found.where(F.size("words") > 2).select(
        "row", "id", (F.col("place") + 1).alias("place"), "words", (~F.lower("sentence").rlike(TELLING)).alias("plain")
    )


def _draw(*columns: str) -> Column:
    """A number from 0 to 1 that depends on the row's values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 33) / float(1 << 31)


def _ordinary(docs: DataFrame, text: str, most: int) -> DataFrame:
    """``(words)``: a sentence of each of about ``most`` texts, those that speak of licences left out."""
    drawn = docs.select(F.col(text).alias("text"), _draw(*[f"`{c}`" for c in docs.columns]).alias("draw"))
    drawn = drawn.where(F.col("draw") < most / max(docs.count(), 1)).limit(2 * most)
    sentences = F.split("text", rf"\n|{SENTENCE_END}")
    one = bind(sentences, lambda x: F.get(x, F.pmod(F.xxhash64("text"), F.size(x)).cast("int")))
    return drawn.select(one.alias("one")).where(~F.lower("one").rlike(TELLING)).select(_words(F.col("one")).alias("words"))


def fit(docs: DataFrame, found: DataFrame, text: str = "text", most: int = SAMPLE) -> PipelineModel:
    """The model, trained on ``NOTICES``, on about ``most`` plain passages of ``found`` and a sentence each of as many texts."""
    plain = found.where("plain")
    part = most / max(plain.count(), 1)
    others = plain.where(_draw("id", "place", "words") < part).select("words").limit(2 * most)
    others = store(others.union(_ordinary(docs, text, most)), "ordinary-language")
    notices = _notices(docs.sparkSession)
    weight = max(others.count() / sum(map(len, NOTICES.values())), 1.0)
    rows = notices.select(F.col("family").cast("double").alias("label"), "words", F.lit(weight).alias("weight"))
    rows = rows.union(others.select(F.lit(0.0), "words", F.lit(1.0)))
    rows = rows.union(docs.sparkSession.createDataFrame([(0.0, [], 1.0)], rows.schema))
    rows = store(rows.select("label", _terms(), "weight").repartition(1).sortWithinPartitions("label", "terms"), "licence-training")
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial")
    counted = HashingTF(numFeatures=SIZE, binary=True, inputCol="terms", outputCol="features")
    return Pipeline(stages=[counted, regression]).fit(rows)


def _terms() -> Column:
    return F.concat("words", _pairs(F.col("words"))).alias("terms")


def _rated(found: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds the likeliest ``family`` and its ``probability``."""
    rated = model.transform(found.select("*", _terms()))
    chance = rated.select(*found.columns, F.slice(vector_to_array("probability"), 2, len(NOTICES)).alias("chance"))
    likely = chance.withColumn("probability", F.array_max("chance"))
    return likely.withColumn("family", F.array_position("chance", F.col("probability")).cast("int")).drop("chance")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, place, licence, probability, shared)``: one row per paragraph and licence that it grants.

    Paragraphs are a text's lines. ``shared`` is the greatest part of one of
    the family's notices, in word pairs, that stands in a passage. A passage
    grants its likeliest licence only. Documents without a grant have no row;
    repeated documents have rows of their own.
    """
    found = store(passages(docs, key, text), "licence-passages")
    rated = store(_rated(found, fit(docs, found, text)), "licence-chances")
    # Rounded, so that few different values are counted.
    wrong = rated.where("plain").agg(F.percentile(F.round("probability", 4), F.lit(1 - WRONG))).first()[0]
    notices = _notices(docs.sparkSession).groupBy("family").agg(F.collect_list("pairs").alias("notices"))
    likely = rated.where(F.col("probability") >= max(0.5, wrong or 0.0)).join(F.broadcast(notices), "family")
    shared = bind(_pairs(F.col("words")), lambda pairs: F.array_max(
        F.transform("notices", lambda n: F.size(F.array_intersect(n, pairs)) / F.size(n))))
    name = F.element_at(F.array(*[F.lit(n) for n in sorted(NOTICES)]), F.col("family"))
    granted = likely.select("row", "id", "place", name.alias("licence"), "probability", shared.alias("shared"))
    best = granted.where(F.col("shared") >= SHARED).groupBy("row", "id", "place", "licence")
    return best.agg(F.max("probability").alias("probability"), F.max("shared").alias("shared")).drop("row")
