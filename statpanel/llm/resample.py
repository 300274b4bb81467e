"""Drawing documents that resemble a target corpus, by importance weights on hashed word runs.

Runs of words fall into buckets by checksum. A bucket's gain is how much more
often the target holds it than the documents do, and a document's weight is the
mean gain of its runs. Adding Gumbel noise to the weights and taking the
highest scores draws without replacement, each document in proportion to its
weight.

Words are found in the bytes of a text: one table lower-cases A-Z and blanks
all that separates words, and the pieces between blanks are the words. A run's
checksum continues that of the run one word shorter. Long texts are read in
pieces, so none is held as a list of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.tables import numbered, store

BUCKETS = 10_000
LONGEST = 2
SCALE = 1000
PIECE, LOOK_AHEAD = 1 << 20, 1 << 10

# Digits, letters and all bytes of other scripts stay; capitals become small; the rest is blank.
_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def pieces(text: bytes, size: int = PIECE) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists of about ``size`` bytes that never cut a word."""
    low = 0
    while low < len(text):
        part = text[low : low + size].translate(_TABLE)
        low += size
        while low < len(text) and part[-1] != 0x20:
            more = text[low : low + LOOK_AHEAD].translate(_TABLE)
            cut = more.find(b" ") + 1 or len(more)
            part, low = part + more[:cut], low + cut
        yield part.split()


def runs(text: bytes, longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """``(words, buckets of runs)`` for each piece of a text: all runs of 1 to ``longest`` words that end in it."""
    tails: list[int] = []
    for words in pieces(text):
        if not words:
            continue
        joined = [b" " + w for w in words]
        found = [list(map(crc32, words))]
        ends = [found[0][-1]]
        for k in range(1, longest):
            # Runs one word shorter, each continued by the word behind it; the first may begin in the piece before.
            shorter = tails[k - 1 : k] + found[-1]
            first = len(joined) - (len(shorter) - 1)
            found.append(list(map(crc32, joined[first:], shorter)))
            if found[-1]:
                ends.append(found[-1][-1])
        tails = ends
        yield len(words), np.concatenate([np.array(some, np.int64) for some in found]) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. Only one number per bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for _, found in runs(value.as_py() or b"", longest, buckets):
                    total.update(found.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["bucket", "n"]
        )

    parts = texts.select(F.col(f"`{text}`").cast("binary")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, source: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Per bucket, ``scale`` times the logarithm of its share in the target over that in the source, floored.

    Every bucket counts once more than it occurs, so none is impossible.
    """
    t, s, size = int(target.sum()), int(source.sum()), len(target)
    return np.array([
        math.floor(scale * math.log((int(a) + 1) * (s + size) / ((int(b) + 1) * (t + size)))) for a, b in zip(target, source)
    ], np.int64)


def noise(key: Column, seed: int, scale: int = SCALE) -> Column:
    """Gumbel noise from a hash of seed and key, floored: the same in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-scale * F.log(-F.log((h + F.lit(0.5)) / F.lit(float(1 << 32))))).cast("long")


def weigh(
    docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = LONGEST
) -> DataFrame:
    """``(key, n_words, n_features, weight)``: the floored mean gain of a document's runs, 0 without any."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for k, value in enumerate(batch.column(1)):
                words = features = total = 0
                for n, found in runs(value.as_py() or b"", longest, len(sent.value)):
                    words, features, total = words + n, features + len(found), total + int(sent.value[found].sum())
                out[:, k] = words, features, total // features if features else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, out)], names=["key", "n_words", "n_features", "weight"]
            )

    return rows.mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every document.

    ``percent`` of the documents with at least ``least`` words are drawn, those
    with the highest scores, and ranked from 1; ties go to the smaller key, and
    equal rows get neighbouring ranks. All others, null and empty texts among
    them, have no rank. A null key has no score of its own: its noise is that of
    the text ``null``. An empty target weighs all documents by their own runs.
    """
    gain = gains(bucket_counts(target, text), bucket_counts(docs, text))
    own = F.coalesce(F.col("key").cast("string"), F.lit("null"))
    # Stored, as a range sort reads its input twice.
    scored = store(weigh(docs, gain, key, text).withColumn("score", F.col("weight") + noise(own, seed)), "weights")
    fit = F.col("n_words") >= least
    placed = numbered(scored, fit.desc(), F.col("score").desc(), F.col("key").asc_nulls_last())
    drawn = placed.agg(F.count_if(fit)).first()[0] * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("key", "n_words", "n_features", "weight", "score", rank.alias("rank"))
