"""Language identification by a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character n-grams
and a lexicon of whole words, all hashed. Learned transition scores say how
readily a text changes language between words. Forward-backward then gives
each word's language probabilities in the light of the whole text, so passages
in several languages are told apart. A document has the language that most of
its words are expected to be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.llm.tables import keep_rows
from statpanel.llm.tokens import Words, bucket, chunks, drawn, read_words

UNKNOWN = "und"
BITS = 16
PER_LANGUAGE, CHARS = 300, 2_000_000
ROUNDS, BATCH = 3, 60
LEAST = 0.35
RESCALE = 8


@dataclass
class Field:
    """``features`` scores hashed features, ``change`` the step between languages, ``first`` the first word's."""

    labels: list[str]
    features: np.ndarray
    change: np.ndarray
    first: np.ndarray


def feature_places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the feature table: three n-grams per letter, one entry per word.

    n-grams of 3 to 5 bytes start one byte before a letter and reach at most
    one beyond the word, so those with a blank are its prefixes and suffixes.
    Row 0 stands for n-grams that would reach further.
    """
    data = words.data
    letter = np.flatnonzero(data != 0x20)
    first = np.searchsorted(letter, words.start)
    b = [data[letter + k].astype(np.uint32) for k in range(-1, 4)]
    gram = b[0] * np.uint32(0x9E3779B1) ^ b[1] * np.uint32(0x85EBCA77) ^ b[2] * np.uint32(0xC2B2AE3D)
    rows, fits = [], np.ones(len(letter), bool)
    for nth, factor in enumerate((0, 0x27D4EB2F, 0x165667B1)):
        if nth:
            fits = fits & (b[nth + 1] != 0x20)
            gram = gram * np.uint32(31) ^ b[nth + 2] * np.uint32(factor)
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        rows.append(np.where(fits, (mixed >> np.uint32(32 - BITS)).astype(np.int64) + 1 + (nth << BITS), 0))
    return np.array(rows), bucket(words.mark, BITS) + 1 + (3 << BITS), first, letter


def word_scores(model: Field, places) -> np.ndarray:
    grams, whole, first, _ = places
    per_letter = sum(np.take(model.features, rows, axis=0) for rows in grams)
    return np.add.reduceat(per_letter, first, axis=0) + np.take(model.features, whole, axis=0)


def forward_backward(scores: np.ndarray, begins: np.ndarray, change: np.ndarray, first: np.ndarray):
    """What precedes and what follows each word, as label weights, with the factors between words.

    ``begins`` marks the first words of texts. All texts form one chain in
    which a first word forgets what was before it. The chain is cut into
    blocks; all blocks advance together, word by word, as matrix products that
    hold for any start, and are then joined. Weights have any scale.
    """
    n, k = scores.shape
    size = int(np.ceil(np.sqrt(n)))
    count = -(-n // size)
    emit, fresh = np.ones((count * size, k)), np.ones(count * size, bool)
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    fresh[:n] = begins
    emit = np.ascontiguousarray(emit.reshape(count, size, k).swapaxes(0, 1))
    new = [np.flatnonzero(x) for x in fresh.reshape(count, size).T]
    step, start = np.exp(change - change.max()), np.exp(first - first.max())
    even = np.full((count, k), 1.0 / k)

    whole = np.tile(np.eye(k), (count, 1, 1))
    for t in range(size):
        on = (whole.reshape(-1, k) @ step).reshape(count, k, k)
        if len(new[t]):
            on[new[t]] = whole[new[t]].sum(axis=2, keepdims=True) * start
        whole = on * emit[t][:, None]
        if t % RESCALE == 0:
            whole /= whole.sum(axis=(1, 2), keepdims=True)
    left, right = even.copy(), even.copy()
    for c in range(1, count):
        left[c] = left[c - 1] @ whole[c - 1]
        left[c] /= left[c].sum()
        right[-c - 1] = whole[-c] @ right[-c]
        right[-c - 1] /= right[-c - 1].sum()
    ahead, behind = np.empty_like(emit), np.empty_like(emit)
    for t in range(size):
        on = left @ step
        if len(new[t]):
            on[new[t]] = left[new[t]].sum(axis=1, keepdims=True) * start
        left = on * emit[t]
        if t % RESCALE == 0:
            left /= left.sum(axis=1, keepdims=True)
        ahead[t] = left
    for t in range(size - 1, -1, -1):
        behind[t] = right
        on = right * emit[t]
        right = on @ step.T
        if len(new[t]):
            right[new[t]] = (on[new[t]] @ start)[:, None]
        if t % RESCALE == 0:
            right /= right.sum(axis=1, keepdims=True)
    return *(x.swapaxes(0, 1).reshape(-1, k)[:n] for x in (ahead, behind, emit)), step


def label_weights(ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Each word's label probabilities."""
    known = ahead * behind
    return known / known.sum(axis=1, keepdims=True)


def expected_steps(ahead, behind, emit, step, begins: np.ndarray) -> np.ndarray:
    """The expected number of each step between labels within texts."""
    inner = np.flatnonzero(~begins[1:])
    after, before = (behind * emit)[inner + 1], ahead[inner]
    weight = 1 / ((before @ step) * after).sum(axis=1)
    return step * ((before * weight[:, None]).T @ after)


def _begins(doc: np.ndarray) -> np.ndarray:
    return np.append(True, np.diff(doc) != 0)


def train(sample: list[tuple[str, str]], rounds: int = ROUNDS, seed: int = 0) -> Field:
    """Fits the field to labelled texts, joined into ones that change language."""
    labels = sorted({x[0] for x in sample})
    k = len(labels)
    model = Field(labels, np.zeros((1 + (4 << BITS), k), np.float32), np.zeros((k, k)), np.zeros(k))
    if k < 2:
        return model
    rng = np.random.default_rng(seed)
    squares = [np.full(x.shape, 1e-2, x.dtype) for x in (model.features, model.change, model.first)]
    numbers = {x: n for n, x in enumerate(labels)}
    for _ in range(rounds):
        order = rng.permutation(len(sample))
        for low in range(0, len(order), BATCH):
            some = [sample[j] for j in order[low : low + BATCH]]
            words = read_words([x[1] for x in some])
            if not len(words.start):
                continue
            truth = np.array([numbers[x[0]] for x in some])[words.doc]
            begins = _begins(words.doc // 3)
            places = feature_places(words)
            chain = forward_backward(word_scores(model, places), begins, model.change, model.first)
            known, steps = label_weights(*chain[:2]), expected_steps(*chain, begins)
            goal = np.eye(k)[truth]
            inner = np.flatnonzero(~begins[1:])
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
            slope = _feature_slope(goal - known, places, model.features.shape)
            slopes = (slope, seen - steps, (goal - known)[begins].sum(axis=0))
            for value, square, g in zip((model.features, model.change, model.first), squares, slopes):
                square += g * g
                value += (0.2 * g / np.sqrt(square)).astype(value.dtype)
    return model


def _feature_slope(error: np.ndarray, places, shape: tuple[int, int]) -> np.ndarray:
    grams, whole, first, letter = places
    each = np.repeat(error, np.diff(np.append(first, len(letter))), axis=0)
    out = np.empty(shape, np.float32)
    for j in range(shape[1]):
        out[:, j] = np.bincount(whole, error[:, j], shape[0])
        for rows in grams:
            out[:, j] += np.bincount(rows, each[:, j], shape[0])
    out[0] = 0
    return out


def word_languages(model: Field, words: Words) -> np.ndarray:
    """Language probabilities of every word."""
    if not len(words.start):
        return np.zeros((0, len(model.labels)))
    scores = word_scores(model, feature_places(words))
    return label_weights(*forward_backward(scores, _begins(words.doc), model.change, model.first)[:2])


def identify(model: Field, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of its language, -1 for none, and the share of its words expected to be in it."""
    found, score = np.full(len(words.lettered), -1), np.zeros(len(words.lettered))
    if len(words.start) and model.labels:
        begin = np.flatnonzero(_begins(words.doc))
        total = np.add.reduceat(word_languages(model, words), begin, axis=0)
        doc = words.doc[begin]
        found[doc], score[doc] = total.argmax(axis=1), total.max(axis=1) / total.sum(axis=1)
    return np.where(words.lettered, found, -1), np.where(words.lettered, score, 0.0)


def fit(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = PER_LANGUAGE) -> Field:
    """Trains on the whole texts of about ``most`` rows per language, fewer if they had over ``CHARS`` characters."""
    known = rows.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sample = known.where(drawn(known, lang, text, most, CHARS, key=key)).select(lang, text).collect()
    return train(sorted((r[0], r[1]) for r in sample))


def predict(docs: DataFrame, model: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per document; ``und`` and 0 for null and for texts without a letter."""
    rows = docs.select(docs[key], docs[text].cast("string").alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.labels, UNKNOWN], object)
        for batch in batches:
            found = [identify(sent.value, read_words(some)) for some in chunks(batch.column(1))]
            lang, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[lang], pa.string()), pa.array(score, pa.float64())], names=schema.names
            )

    return rows.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: Field, text: str = "text", wanted: set[str] | None = None, least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` that are in one of the ``wanted`` languages, by default any that the model knows.

    A text is in the language of most of its words, if at least the share
    ``least`` of them is expected to be. Null and texts without a letter have
    no language and go. Where the model knows no language, because no row had
    a label to learn from, all texts with a letter stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    numbers = [k for k, x in enumerate(model.labels) if wanted is None or x in wanted]

    def judge(texts: pa.Array) -> np.ndarray:
        kept = [np.zeros(0, bool)]
        for some in chunks(texts):
            words = read_words(some)
            found, score = identify(sent.value, words)
            kept.append(np.isin(found, numbers) & (score >= least) if sent.value.labels else words.lettered)
        return np.concatenate(kept)

    return keep_rows(docs, text, judge)
