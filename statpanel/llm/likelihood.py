"""Masked pseudo-likelihood of documents.

A small network predicts each word from the two words before and the two after
it, the word itself being hidden. The sum of the log-probabilities of all words
scores a document: fluent text like the rest of the corpus scores high, word
salad low.

Everything is learned from the whole corpus. Frequent words are counted over
all documents and get numbers of their own, more of them the longer the corpus
is; rarer ones share numbers by hash. A rare word's probability is that of its
number times the word's smoothed share of it, so a word that the corpus hardly
has, or doesn't have, is as unlikely as it should be. Each task then trains on all documents of its partition from a common start,
and the networks are averaged, weighted by how often each row was trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.llm.tables import store
from statpanel.llm.tokens import Words, bucket, chunks, read_words

SIDE = 32  # words are numbered in at least SIDE classes of as many words
SHARED_BITS = 8
LISTED = 1 << 18  # words whose counts every task holds; those of all others are joined
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
BATCH, RATE = 8192, 0.1


@dataclass
class Network:
    """``marks`` of the listed words, sorted, with their ``numbers`` and the logarithm of their ``shares`` of them.

    ``unseen`` is that of a word the corpus doesn't have, by shared number.
    ``rows`` holds all weights, in order: word vectors (the last for places
    outside a text), a scale per offset, a class and its constant per row, a
    word and its constant per row.
    """

    side: int
    marks: np.ndarray
    numbers: np.ndarray
    shares: np.ndarray
    unseen: np.ndarray
    rows: np.ndarray

    def parts(self, rows: np.ndarray | None = None) -> list[np.ndarray]:
        """The kinds of weights in ``rows``, by default the network's own."""
        return np.split(self.rows if rows is None else rows, np.cumsum([self.side**2 + 1, len(OFFSETS), self.side]))


@dataclass
class Model:
    """A trained network, and ``(mark, n)`` of all words of its corpus."""

    net: Network
    counts: DataFrame


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(mark, n)``: how often each word stands in all documents, counted per task before the shuffle."""
    rows = docs.select(F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch.column(0)):
                mark, n = np.unique(read_words(some).mark, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(n)], names=["mark", "n"])

    return rows.mapInArrow(run, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))


def _shared_counts(counts: DataFrame) -> np.ndarray:
    """Per shared number, how often its words stand in the corpus and how many different ones there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((2, 1 << SHARED_BITS), np.int64)
        for batch in batches:
            mark, n = (batch.column(k).to_numpy() for k in (0, 1))
            np.add.at(out, (slice(None), bucket(mark.view(np.uint64), SHARED_BITS)), np.stack([n, np.ones_like(n)]))
        columns = [np.arange(1 << SHARED_BITS), *out]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shared", "n", "words"])

    out = np.zeros((2, 1 << SHARED_BITS), np.int64)
    sums = counts.select("mark", "n").mapInArrow(run, "shared long, n long, words long").groupBy("shared")
    for r in sums.agg(F.sum("n"), F.sum("words")).collect():
        out[:, r[0]] = r[1:]
    return out


def start(counts: DataFrame, seed: int = 0, listed: int = LISTED) -> Network:
    """An untrained network that knows the most frequent words and how frequent all numbers are.

    There are a quarter as many numbers as the root of the corpus's length, and ``SIDE`` squared at least.
    """
    shared = _shared_counts(counts)
    side = max(SIDE, round(float(shared[0].sum()) ** 0.25 / 2))
    known = side**2 - (1 << SHARED_BITS)
    top = counts.select("mark", "n").orderBy(F.desc("n"), "mark").limit(max(known, listed)).toArrow()
    marks, n = (top.column(k).to_numpy() for k in (0, 1))
    marks = marks.view(np.uint64)
    place = bucket(marks, SHARED_BITS)
    np.subtract.at(shared, (slice(None), place[:known]), np.stack([n[:known], np.ones_like(n[:known])]))
    unseen = -np.log(shared.sum(axis=0) + 1)
    own = np.arange(len(marks)) < known
    numbers = np.where(own, np.arange(len(marks)), known + place)
    shares = np.where(own, 0.0, np.log1p(n) + unseen[place])
    often = np.ones(side**2)
    often[: min(known, len(n))] = n[:known]
    often[known:] = np.maximum(shared[0], 1)
    rng = np.random.default_rng(seed)
    rows = rng.normal(0, 0.1, (side**2 * 2 + 1 + len(OFFSETS) + side, WIDTH + 1)).astype(np.float32)
    order = np.argsort(marks)
    net = Network(side, marks[order], numbers[order], shares[order], unseen, rows)
    _, scale, classes, words = net.parts()
    scale[:] = 1
    classes[:, -1] = np.log(often.reshape(side, side).sum(axis=1))
    words[:, -1] = np.log(often)
    return net


def numbered(net: Network, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, the logarithm of its share of it, and whether it is listed; others count as unseen."""
    place = bucket(words.mark, SHARED_BITS)
    number, share = net.side**2 - (1 << SHARED_BITS) + place, net.unseen[place]
    if not len(net.marks):
        return number, share, np.zeros(len(number), bool)
    at = np.minimum(np.searchsorted(net.marks, words.mark), len(net.marks) - 1)
    listed = net.marks[at] == words.mark
    return np.where(listed, net.numbers[at], number), np.where(listed, net.shares[at], share), listed


def contexts(number: np.ndarray, doc: np.ndarray, outside: int) -> np.ndarray:
    """The numbers around each word, by offset; beyond its text stands ``outside``."""
    out = np.full((len(OFFSETS), len(number)), outside)
    for row, k in zip(out, OFFSETS):
        here, there = (slice(-k, None), slice(None, k)) if k < 0 else (slice(None, -k), slice(k, None))
        row[here] = np.where(doc[here] == doc[there], number[there], outside)
    return out


def _choose(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the ``chosen`` row of each column, and each column's weights with their sums.

    ``x`` has a row per choice and a column per word, and is overwritten.
    """
    x -= x.max(axis=0)
    log = x[chosen, np.arange(x.shape[1])]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    return log - np.log(total), total


def _misses(x: np.ndarray, total: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """1 for what was chosen and 0 for all else, less the probabilities; overwrites ``x``."""
    x /= -total
    x[chosen, np.arange(x.shape[1])] += 1
    return x


def _context_slopes(back: np.ndarray, scale: np.ndarray, around: np.ndarray, outside: int) -> tuple[np.ndarray, list]:
    """What each word gets from all predictions that it stood beside, and ``(number, slopes)`` of other places:
    those outside a text, and words before or behind these."""
    own, others = np.zeros_like(back), []
    for row, k, s in zip(around, OFFSETS, scale):
        give = back * s
        beyond = row == outside
        others.append((np.array([outside]), give[beyond].sum(axis=0, keepdims=True)))
        give[beyond] = 0
        edge = slice(None, -k) if k < 0 else slice(-k, None)
        others.append((np.where(beyond[edge], outside, row[edge]), give[edge]))
        here, there = (slice(-k, None), slice(None, k)) if k < 0 else (slice(None, -k), slice(k, None))
        own[there] += give[here]
    return own, others


def predict_words(
    parts: list[np.ndarray], around: np.ndarray, number: np.ndarray,
    slopes: list[np.ndarray] | None = None, touched: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Log-probability of each word. With ``slopes``, arrays like ``parts``, their sums of slopes are added there,
    and ``touched``, a mark per row, tells which rows have any."""
    vectors, scale, classes, words = parts
    near = [np.take(vectors[:, :-1], row, axis=0) for row in around]
    hidden = np.tanh(sum(x * s[:-1] for x, s in zip(near, scale)))
    side = len(classes)
    # Words of a class stand together, so each class is one product.
    order = np.argsort(number, kind="stable")
    state, group, inner = hidden[order], number[order] // side, number[order] % side
    x = classes[:, :-1] @ state.T + classes[:, -1:]
    log, total = _choose(x, group)
    if slopes:
        miss = _misses(x, total, group)
        slopes[2][:, :-1] += miss @ state
        slopes[2][:, -1] += miss.sum(axis=1)
        behind = miss.T @ classes[:, :-1]
    cuts = np.searchsorted(group, np.arange(side + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        at, own = slice(cuts[k], cuts[k + 1]), slice(k * side, (k + 1) * side)
        x = words[own, :-1] @ state[at].T + words[own, -1:]
        more, total = _choose(x, inner[at])
        log[at] += more
        if slopes:
            miss = _misses(x, total, inner[at])
            slopes[3][own, :-1] += miss @ state[at]
            slopes[3][own, -1] += miss.sum(axis=1)
            behind[at] += miss.T @ words[own, :-1]
            touched[3][own] = True
    out = np.empty_like(log)
    out[order] = log
    if slopes and len(number):
        back = np.empty_like(behind)
        back[order] = behind * (1 - state**2)
        for k, x in enumerate(near):
            slopes[1][k, :-1] += (back * x).sum(axis=0)
        # The same words stand beside several others: what they get is added up first, then summed by number once.
        beside, others = _context_slopes(back, scale[:, :-1], around, len(vectors) - 1)
        first = np.flatnonzero(np.append(True, np.diff(number[order]) != 0))
        slopes[0][number[order[first]], :-1] += np.add.reduceat(beside[order], first, axis=0)
        touched[0][number[order[first]]] = touched[1][:] = touched[2][:] = True
        for row, give in others:
            np.add.at(slopes[0], (row, slice(None, -1)), give)
            touched[0][row] = True
    return out


def train(docs: DataFrame, net: Network, text: str = "text") -> Network:
    """One pass over all documents in all partitions, then the weighted mean of their networks."""
    rows = docs.select(F.col(text).cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(net)
    names = [f"v{k}" for k in range(WIDTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(sent.value, rows=sent.value.rows.copy())
        square, used = np.full_like(own.rows, 1.0), np.zeros(len(own.rows))
        slope, touched = np.zeros_like(own.rows), np.zeros(len(own.rows), bool)
        for batch in batches:
            for some in chunks(batch.column(0)):
                words = read_words(some)
                number = numbered(own, words)[0]
                around = contexts(number, words.doc, own.side**2)
                for low in range(0, len(number), BATCH):
                    some_words = around[:, low : low + BATCH], number[low : low + BATCH]
                    predict_words(own.parts(), *some_words, own.parts(slope), own.parts(touched))
                    at = np.flatnonzero(touched)
                    step = slope[at]
                    square[at] += step**2
                    own.rows[at] += RATE * step / np.sqrt(square[at])
                    used[at] += np.abs(step).sum(axis=1)
                    slope[at], touched[at] = 0, False
        trained = np.flatnonzero(used)
        columns = [trained, used[trained], *own.rows[trained].T.astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "used", *names])

    schema = "row long, used double, " + ", ".join(f"{n} double" for n in names)
    mean = [(F.sum(F.col(n) * F.col("used")) / F.sum("used")).alias(n) for n in names]
    out = net.rows.copy()
    for r in rows.mapInArrow(run, schema).groupBy("row").agg(*mean).collect():
        out[r[0]] = r[1:]
    return replace(net, rows=out)


def fit(docs: DataFrame, text: str = "text", listed: int = LISTED) -> Model:
    """Counts and trains on all of ``docs``."""
    counts = store(word_counts(docs, text), "word-counts")
    return Model(train(docs, start(counts, listed=listed), text), counts)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_words, log_likelihood, per_word)`` per document.

    Words are runs of letters. A text without any, null included, has
    ``n_words`` 0, a sum of 0 and no ``per_word``.
    """
    rows = docs.select(docs[key], docs[text].cast("string").alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(model.net)
    schema = T.StructType([
        rows.schema[0], T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("_others", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        for batch in batches:
            done = 0
            for some in chunks(batch.column(1)):
                words = read_words(some)
                number, share, listed = numbered(net, words)
                around = contexts(number, words.doc, net.side**2)
                log = [np.zeros(0)] + [
                    predict_words(net.parts(), around[:, k : k + BATCH], number[k : k + BATCH])
                    for k in range(0, len(number), BATCH)
                ]
                count = np.bincount(words.doc, minlength=len(some))
                total = np.bincount(words.doc, np.concatenate(log) + share, len(some))
                ends = np.cumsum(np.bincount(words.doc[~listed], minlength=len(some)))
                others = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends), pa.int32()), pa.array(words.mark[~listed].view(np.int64))
                )
                columns = [batch.column(0).slice(done, len(some)), pa.array(count), pa.array(total), others]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                done += len(some)

    # Words that aren't listed were taken as unseen; what their counts add is joined by word.
    scored = store(rows.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "word-scores")
    others = scored.select("_row", F.explode("_others").alias("mark")).join(model.counts, "mark")
    more = others.groupBy("_row").agg(F.sum(F.log1p("n")).alias("_more"))
    total = F.col("log_likelihood") + F.coalesce("_more", F.lit(0.0))
    return scored.join(more, "_row", "left").select(
        key, "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )
