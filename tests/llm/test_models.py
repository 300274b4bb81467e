"""Trained operators: held-out accuracy and odd rows. All texts are made up for the tests."""

import dataclasses
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statpanel.llm import language, licences, likelihood, toxicity
from statpanel.llm.tokens import read_words
from tests.llm.rows import DOCS, frame

SOUNDS = {"aa": ("thor", "wen", "ing", "sh"), "bb": ("leau", "oux", "ère", "tion"), "cc": ("sch", "ung", "ß", "keit")}
ODD = [(1000, None), (1001, ""), (1002, "12 -- 3"), (1003, "\u2014")]


def speak(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = []
    for k in range(300):
        lang = rng.choice(list(SOUNDS))
        text = speak(rng, lang, rng.randint(5, 80))
        rows.append((k, text + (" you grumpf" if k % 4 == 0 else ""), lang, "s", k, "", "", k % 4 == 0))
    rows += [(k, t, None, None, None, None, None, 0) for k, t in ODD]
    return frame(spark, [(*r[:7], int(r[7])) for r in rows]).repartition(3).cache()


def test_languages_of_unseen_texts(docs):
    model = language.fit(docs.where("doc_id % 3 != 1"))
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id % 3 = 1 and doc_id < 1000").collect()}
    assert np.mean([got[k].lang_pred == v for k, v in truth.items()]) > 0.97
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k, _ in ODD)
    kept = language.keep_identified(docs, model)
    assert kept.count() == 300 and kept.schema == docs.schema


def test_only_wanted_languages_stay(spark, docs):
    model = language.fit(docs)
    kept = language.keep_identified(docs, model, wanted={"aa", "cc"})
    assert {r.lang for r in kept.select("lang").distinct().collect()} == {"aa", "cc"}
    assert kept.count() == docs.where("lang in ('aa', 'cc')").count()
    rng = random.Random(8)
    rows = [(1, " ".join(speak(rng, x, 20) for x in SOUNDS)), (2, speak(rng, "bb", 60)), (3, "\u00bd \u2461"), (4, None)]
    mixed = spark.createDataFrame(rows, "id long, `a.text` string")
    kept = language.keep_identified(mixed, model, "a.text", least=0.5)
    assert kept.columns == mixed.columns and [r.id for r in kept.collect()] == [2]


def test_number_signs_are_no_letters(spark, docs):
    rows = [(1, "\u00bd \u2461"), (2, "\u00bd thorwen")]
    got = language.predict(spark.createDataFrame(rows, "doc_id long, text string"), language.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "aa"}


def test_texts_stay_where_no_language_is_labelled(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.fit(unlabelled))
    assert kept.count() == 300 and kept.where("doc_id >= 1000").count() == 0


def test_words_of_a_mixed_text_keep_their_own_language(docs):
    model = language.fit(docs)
    rng = random.Random(5)
    words = read_words([speak(rng, "aa", 30) + " " + speak(rng, "cc", 20)])
    found = language.word_languages(model, words).argmax(axis=1)
    assert np.mean(found == [0] * 30 + [2] * 20) > 0.9


def test_forward_backward_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    scores, change, first = rng.normal(size=(5, 2)), rng.normal(size=(2, 2)), rng.normal(size=2)
    begins = np.array([True, False, False, True, False])
    total, steps = np.zeros((5, 2)), np.zeros((2, 2))
    weight = 0
    for path in itertools.product(range(2), repeat=5):
        value = sum(scores[k, p] + (first[p] if begins[k] else change[path[k - 1], p]) for k, p in enumerate(path))
        weight += (w := np.exp(value))
        for k, p in enumerate(path):
            total[k, p] += w
            if not begins[k]:
                steps[path[k - 1], p] += w
    chain = language.forward_backward(scores, begins, change, first)
    assert np.allclose(language.label_weights(*chain[:2]), total / weight)
    assert np.allclose(language.expected_steps(*chain, begins), steps / weight)


def test_toxicity_of_unseen_texts(spark, docs):
    labels = docs.where("doc_id < 1000").selectExpr("doc_id", "code as toxic").union(spark.sql("select 5L, null"))
    known = docs.where("doc_id % 3 != 1")
    net = toxicity.fit(known, labels, language.fit(known))
    got = {r.doc_id: r for r in toxicity.predict(docs, net).collect()}
    unseen = [k for k in range(300) if k % 3 == 1]
    assert np.mean([got[k].predicted == (k % 4 == 0) for k in unseen]) > 0.95
    assert len(got) == 304 and all(got[k].score == 0 for k, _ in ODD)


def test_without_labels_nothing_is_toxic(docs):
    net = toxicity.fit(docs, docs.selectExpr("doc_id", "code as toxic").limit(0), language.fit(docs.limit(0)))
    assert toxicity.predict(docs, net).where("predicted = 1").count() == 0


def test_likelihood_prefers_words_in_their_usual_order(spark):
    rng = random.Random(2)
    cycle = [f"{a}{b}" for a in "bdfgk" for b in ("an", "el", "ir", "os")]
    rows = []
    for k in range(400):
        at = rng.randrange(20)
        rows.append((k, " ".join(cycle[(at + j) % 20] for j in range(60)), "", "", 0, "", "", 0))
    mixed = rng.sample(cycle * 3, 60)
    rows += [(500, " ".join(mixed), "", "", 0, "", "", 0)] + [(k, t, "", "", 0, "", "", 0) for k, t in ODD]
    docs = frame(spark, rows).repartition(2).cache()
    got = {r.doc_id: r for r in likelihood.score(docs, likelihood.fit(docs)).collect()}
    assert np.mean([got[k].per_word for k in range(400)]) > got[500].per_word + 0.3
    assert got[1000].n_words == 0 and got[1000].log_likelihood == 0 and got[1001].per_word is None


def test_thresholds_part_the_labels_of_each_language():
    counts = np.zeros((3, 2, 2 * toxicity.FAR * toxicity.FINE), int)
    place = lambda score: int((score + toxicity.FAR) * toxicity.FINE)
    counts[0, 0, [place(-1), place(0.5)]], counts[0, 1, [place(2), place(3)]] = 30, 40
    counts[1, 0, place(-4)], counts[1, 1, place(-2)] = 30, 50
    counts[2, 0, place(0)], counts[2, 1, place(5)] = 30, 1
    first, second, common = toxicity.best_limits(counts)
    assert 0.5 < first < 2 and -4 < second < -2
    pool = [(-1, 0, 30), (0.5, 0, 30), (2, 1, 40), (3, 1, 40), (-4, 0, 30), (-2, 1, 50), (0, 0, 30), (5, 1, 1)]
    rate = lambda t: sum(n for s, x, n in pool if x and s >= t) / 131 + sum(n for s, x, n in pool if not x and s < t) / 120
    assert rate(common) == max(rate(t / 10) for t in range(-50, 60))


def test_word_probabilities_sum_to_one(spark):
    net = likelihood.start(likelihood.word_counts(spark.createDataFrame([("a b a",)], "text string")))
    size = likelihood.SIDE**2
    around = np.tile(np.array([[3], [5], [7], [size]]), size)
    log = likelihood.predict_words(net.parts(), around, np.arange(size))
    assert np.exp(log).sum() == pytest.approx(1, abs=1e-3)


def test_rare_and_invented_words_score_by_their_own_counts(spark):
    rng = random.Random(3)
    common = [f"{a}{b}{c}" for a in "bdfgklmnpr" for b in "aeiou" for c in "bdfgklmnprstvxz"]
    rare = [f"{a}{b}q" for a in common for b in ("an", "el", "ir")]
    texts = [" ".join(rng.choices(common, k=80) + rng.choices(rare, k=20)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).cache()
    once = [w for w, n in Counter(" ".join(texts).split()).items() if n == 1][:20]
    unlike = [" ".join(common[-20:]), " ".join(once), " ".join(f"zz{w}" for w in once)]
    asked = spark.createDataFrame(list(enumerate(unlike)), "doc_id long, text string")
    model = likelihood.fit(docs)
    got = {r.doc_id: r.per_word for r in likelihood.score(asked, model).collect()}
    assert got[0] > got[1] + 1 and got[1] > got[2] + 0.5
    few = likelihood.start(model.counts, listed=0)
    assert len(few.marks) < len(model.net.marks)
    joined = likelihood.Model(dataclasses.replace(few, rows=model.net.rows), model.counts)
    assert {r.doc_id: r.per_word for r in likelihood.score(asked, joined).collect()} == pytest.approx(got)


def test_more_words_are_known_in_a_longer_corpus(spark):
    counts = spark.range(5000).selectExpr("id as mark", "id * 1000 + 1 as n")
    assert likelihood.start(counts).side > likelihood.start(counts.selectExpr("mark", "1L as n")).side


def test_licence_paragraphs_are_found(docs, spark):
    rows = [
        (2000, "some words\n  Licensed under the Apache License, Version 2.0.\nmore"),
        (2001, "Released under the MIT License.\n\nLicensed under CC BY-NC 4.0."),
        (2002, "The driver has a license to drive and was not asked for it again today."),
        (None, "This work is licensed under the GNU General Public License, version 3."),
    ]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r.id, r.place, r.licence) for r in licences.scan(both).collect()}
    assert got == {(2000, 2, "Apache"), (2001, 1, "MIT"), (2001, 3, "CC-BY-NC"), (None, 1, "GPL")}


def test_grants_inside_longer_paragraphs(docs, spark):
    rng = random.Random(4)
    prose = [speak(rng, "bb", 3000).capitalize() + "." for _ in range(2)]
    apache = "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
    rows = [
        (1, "The source code of this project is hosted on our server and is released under the MIT License."),
        (2, f"{prose[0]} {apache}"),
        (3, f"{prose[0]} This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. {prose[1]}"),
        (4, "Released under the MIT License. The text itself is licensed under CC BY 4.0."),
        (5, "The prisoners were released under the terms of the treaty, and the work of the court is done."),
        (6, f"menu\n\n{speak(rng, 'cc', 40)} and is released under the MIT license, {speak(rng, 'cc', 40)}"),
        (6, f"menu\n\n{speak(rng, 'cc', 40)} and is released under the MIT license, {speak(rng, 'cc', 40)}"),
        (7, None), (8, ""),
    ]
    both = docs.select("doc_id", "text").where("doc_id > 8").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.id, r.place, r.licence) for r in licences.scan(both).collect())
    assert got == [
        (1, 1, "MIT"), (2, 1, "Apache"), (3, 1, "CC-BY-NC"), (4, 1, "CC-BY"), (4, 1, "MIT"), (6, 3, "MIT"), (6, 3, "MIT"),
    ]


def test_models_on_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert language.predict(none, language.fit(none)).count() == 0
    assert likelihood.score(none, likelihood.fit(none)).count() == 0
    assert licences.scan(none).count() == 0
