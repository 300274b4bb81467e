"""Toxicity scores from a small convolutional network over words.

A word's vector is the sum of three rows of hashed tables, so two words are
confused only if they meet in all three. Filters of width one to three words
slide over the text, each keeps its strongest response anywhere in it, and
those give the score. One insult in a long text is therefore enough. Languages
differ in what a harmless text scores, so each has its own threshold, and
scores are shifted to put every threshold at the same ``CUT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.llm import language
from statpanel.llm.tables import store
from statpanel.llm.tokens import Words, bucket, chunks, drawn, read_words
from statpanel.session import small_table

CUT = 0.7
BITS, TABLES, WIDTH = 16, 3, 8
SIZES, FILTERS = (1, 2, 3), 6
PER_LABEL, CHARS, SHARE = 3000, 20_000_000, 0.8
ROUNDS, RATE, BATCH = 6, 0.05, 50
PRIOR = 30
# Labels, some 20 bytes each, that may be sent to every executor; more are joined by a shuffle.
MOST_SENT = 2_000_000
# Scores are counted in steps of 1 / FINE up to FAR on either side.
FINE, FAR = 50, 20
FEW = 30  # texts of a label that a language needs for a threshold of its own


@dataclass
class Network:
    """``vectors`` per table and bucket, ``filters`` and ``bias`` per size, the ``last`` layer with its constant,
    a language model, and the threshold of each of its languages (the final one for texts without any)."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    last: np.ndarray
    languages: language.Field
    limits: np.ndarray = field(default_factory=lambda: np.zeros(1))


def _rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each place, and where each text begins; every text ends in two empty places."""
    texts, pad = len(words.lettered), max(SIZES) - 1
    at = np.arange(len(words.start)) + words.doc * pad
    begin = np.searchsorted(words.doc, np.arange(texts)) + np.arange(texts) * pad
    out = np.full((TABLES, len(words.start) + texts * pad), 1 << BITS)
    for nth in range(TABLES):
        out[nth, at] = bucket(words.mark, BITS, nth + 1)
    return out, begin


def _responses(net: Network, rows: np.ndarray) -> list[np.ndarray]:
    """Response of every filter, by size, at every place."""
    x = sum(np.take(net.vectors[nth], rows[nth], axis=0) for nth in range(TABLES))
    out = []
    for weights in net.filters:
        y = x @ weights[0]
        for k in range(1, len(weights)):
            y[:-k] += x[k:] @ weights[k]
        out.append(y)
    return out


def logits(net: Network, words: Words) -> np.ndarray:
    rows, begin = _rows(words)
    peak = np.concatenate([np.maximum.reduceat(y, begin, axis=0) for y in _responses(net, rows)], axis=1)
    return np.tanh(peak + net.bias) @ net.last[:-1] + net.last[-1]


def _as_words(texts: list[np.ndarray]) -> Words:
    """Words of texts that are given by their marks."""
    sizes = [len(t) for t in texts]
    mark = np.concatenate([np.zeros(0, np.uint64), *texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    return Words(np.zeros(0, np.uint8), np.arange(len(mark)), doc, mark, np.ones(len(texts), bool))


def _start(texts: list[np.ndarray], toxic: np.ndarray, seed: int) -> Network:
    """Random filters; a vector's first value is how much likelier toxic texts hold its words."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (TABLES, (1 << BITS) + 1, WIDTH)).astype(np.float32)
    share = toxic.mean()
    for nth in range(TABLES):
        held = np.zeros((2, 1 << BITS), np.int64)
        for marks, label in zip(texts, toxic):
            held[label, bucket(np.unique(marks), BITS, nth + 1)] += 1
        good, bad = held
        odds = np.log((bad + PRIOR * share) / (good + PRIOR * (1 - share))) - np.log(share / (1 - share))
        vectors[nth, :-1, 0] = odds / TABLES
    vectors[:, -1] = 0
    filters = [rng.normal(0, 0.1, (size, WIDTH, FILTERS)).astype(np.float32) for size in SIZES]
    for f in filters:
        f[:, 0] += 1 / len(f)
    count = len(SIZES) * FILTERS
    return Network(vectors, filters, np.full(count, -1.5, np.float32), np.full(count + 1, 1 / FILTERS, np.float32), language.Field([], *[np.zeros(0)] * 3))


def _learn(net: Network, words: Words, toxic: np.ndarray, weight: np.ndarray) -> None:
    """One step down the slope of the log loss; only the strongest places of a text take part."""
    rows, begin = _rows(words)
    responses = _responses(net, rows)
    ends = np.append(begin[1:], rows.shape[1])
    peaks = [np.array([a + y[a:b].argmax(axis=0) for a, b in zip(begin, ends)]) for y in responses]
    peak = np.concatenate([np.take_along_axis(y, p, axis=0) for y, p in zip(responses, peaks)], axis=1)
    hidden = np.tanh(peak + net.bias)
    error = (toxic - 1 / (1 + np.exp(-hidden @ net.last[:-1] - net.last[-1]))) * weight
    back = error[:, None] * net.last[:-1] * (1 - hidden**2)
    rate = RATE / len(toxic)
    net.last += RATE * np.append(error @ hidden, error.sum()).astype(np.float32) / len(toxic)
    net.bias += rate * back.sum(axis=0)
    for k, (weights, place) in enumerate(zip(net.filters, peaks)):
        slope = back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(len(weights)):
            at = np.minimum(place + j, rows.shape[1] - 1)
            x = sum(net.vectors[nth][rows[nth][at]] for nth in range(TABLES))
            for nth in range(TABLES):
                np.add.at(net.vectors[nth], rows[nth][at], RATE * slope[..., None] * weights[j].T)
            weights[j] += rate * np.einsum("nf,nfd->df", slope, x)
    net.vectors[:, -1] = 0


def train(texts: list[np.ndarray], toxic: np.ndarray, languages: language.Field, seed: int = 0) -> Network:
    """Fits the network to texts labelled 0 or 1, given by the marks of their words. No threshold is set yet."""
    known = len(np.unique(toxic)) == 2
    net = _start(texts if known else [], toxic if known else np.array([0, 1]), seed)
    net.languages, net.limits = languages, np.zeros(len(languages.labels) + 1)
    if not known:
        net.last[:] = 0
        net.limits += 1
        return net
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    rng = np.random.default_rng(seed + 1)
    for _ in range(ROUNDS):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), BATCH):
            some = order[low : low + BATCH]
            _learn(net, _as_words([texts[k] for k in some]), toxic[some], weight[some])
    return net


def best_limits(counts: np.ndarray) -> np.ndarray:
    """Per language the score that best parts toxic from harmless texts, and last the one for all together.

    ``counts`` has a language, a label and a step of the score as its axes.
    Languages with few texts of either label take the common threshold.
    """

    def best(harmless: np.ndarray, toxic: np.ndarray) -> float | None:
        if min(harmless.sum(), toxic.sum()) < FEW:
            return None
        below = np.cumsum(harmless) / harmless.sum()
        right = below + 1 - np.cumsum(toxic) / toxic.sum()
        top = np.flatnonzero(right >= right.max() - 1e-9)
        return ((top[0] + top[-1]) / 2 + 1) / FINE - FAR

    common = best(*counts.sum(axis=0))
    common = 0.0 if common is None else common
    found = [best(*c) for c in counts[:-1]]
    return np.array([common if x is None else x for x in found] + [common])


def _score_counts(rows: DataFrame, net: Network, text: str, label: str) -> np.ndarray:
    """How many labelled texts have each language, label and step of the score. Only these counts reach the driver."""
    sent = rows.sparkSession.sparkContext.broadcast(net)
    steps = 2 * FAR * FINE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in chunks(batch.column(0)):
                words = read_words(some)
                lang = language.identify(sent.value.languages, words)[0]
                step = np.clip((logits(sent.value, words) + FAR) * FINE, 0, steps - 1).astype(np.int64)
                toxic = batch.column(1).slice(done, len(some)).to_numpy()
                done += len(some)
                place, n = np.unique((lang % (len(sent.value.limits)) * 2 + toxic) * steps + step, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], names=["place", "n"])

    out = np.zeros((len(net.limits), 2, steps), np.int64)
    found = rows.select(F.col(text).cast("string"), F.col(label).cast("long")).mapInArrow(run, "place long, n long")
    for place, n in found.groupBy("place").agg(F.sum("n")).collect():
        out.flat[place] = n
    return out


def scores(net: Network, texts: list[str | None]) -> np.ndarray:
    """Between 0 and 1 per text; ``CUT`` and more is toxic. Texts without words score as harmless."""
    words = read_words(texts)
    raw = logits(net, words) - net.limits[language.identify(net.languages, words)[0]]
    out = 1 / (1 + np.exp(-np.clip(3 * raw + np.log(CUT / (1 - CUT)), -30, 30)))
    return np.where(np.isin(np.arange(len(texts)), words.doc), out, 0.0)


def _marks(rows: DataFrame, key: str, text: str, label: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The labelled texts as marks of their words, with their labels, in an order that the keys fix."""
    schema = "place long, toxic long, marks array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in chunks(batch.column(2)):
                words = read_words(some)
                ends = np.append(0, np.cumsum(np.bincount(words.doc, minlength=len(some))))
                marks = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.mark.view(np.int64)))
                columns = [*(batch.column(k).slice(done, len(some)) for k in (0, 1)), marks]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "toxic", "marks"])
                done += len(some)

    asked = rows.select(F.xxhash64(key), F.col(label).cast("long"), F.col(text).cast("string"))
    table = asked.mapInArrow(run, schema).toArrow().sort_by([("place", "ascending"), ("toxic", "ascending")])
    marks = table.column("marks").combine_chunks()
    flat, ends = marks.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(marks.value_lengths().to_numpy()))
    return [flat[a:b] for a, b in zip(ends, ends[1:])], table.column("toxic").to_numpy()


def fit(
    docs: DataFrame, labels: DataFrame, languages: language.Field,
    key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = PER_LABEL,
) -> Network:
    """Trains on a sample of the labelled whole texts and sets the thresholds by all others.

    The sample has about ``most`` texts of each label, fewer if they had over
    ``CHARS`` characters, and never more than ``SHARE`` of them.
    """
    marked = small_table(labels.select(key, label).where(F.col(label).isNotNull()), MOST_SENT)
    known = store(docs.select(key, text).where(F.col(text).isNotNull()).join(marked, key), "labelled-texts")
    chosen = drawn(known, label, text, most, CHARS, SHARE, key)
    net = train(*_marks(known.where(chosen), key, text, label), languages)
    if net.last.any():
        net.limits = best_limits(_score_counts(known.where(~chosen), net, text, label))
    return net


def predict(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every document, null and empty texts included (score 0)."""
    rows = docs.select(docs[key], docs[text].cast("string").alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(net)
    schema = T.StructType([rows.schema[0], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(sent.value, some) for some in chunks(batch.column(1))]
            score = pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), score], names=schema.names)

    return rows.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
