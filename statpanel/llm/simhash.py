"""Near-duplicate documents by SimHash and a Gray-order index.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups. If 64 bits are cut into ``max_bits + 1`` bands, two
such fingerprints agree on a whole band, so the search for links runs inside
buckets of equal bands. A bucket is sorted by Gray rank, where neighbours
differ in few bits. Runs of neighbours form nodes that hold the bits all their
members share, and runs of nodes form higher nodes. Two nodes whose shared
bits already differ too often are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.llm.components import components
from statpanel.llm.tables import store

SHINGLE = 3
MAX_BITS = 3
BUCKET = 4096
FAN = 8
PAIRS = 1 << 14
SEED = 42

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_ONES = (1 << 64) - 1


def fingerprint_bits(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The 64 bits of a text, highest first: set where over half of its shingle hashes have them."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(64, bool)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """``(id, code)`` per document; the code's bits are those of the fingerprint, as a signed long."""
    rows = docs.select(docs[key].alias("id"), docs[text].cast("string").alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("code", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint_bits(t.as_py(), size) for t in batch.column(1)], bool).reshape(-1, 64)
            codes = np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], names=["id", "code"])

    return rows.mapInArrow(run, schema)


def gray_rank(code: Column) -> Column:
    """The place of a code among all codes in Gray order, as a long that sorts by it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def bands(mask: int, max_bits: int) -> list[int]:
    """Masks that keep ``mask`` and one of ``max_bits + 1`` even parts of the other bits."""
    free = [k for k in range(63, -1, -1) if not mask >> k & 1]
    parts = np.array_split(free, max_bits + 1)
    return [mask | sum(1 << int(k) for k in part) for part in parts if len(part)]


def bucketed(codes: DataFrame, max_bits: int = MAX_BITS, most: int = BUCKET) -> DataFrame:
    """``(mask, band, code)``: each code in all its buckets, equal ``code & mask``.

    A bucket of more than ``most`` codes is cut again by bands of the bits that
    its members may still differ in, as often as it takes. No pair is lost.
    """
    masks = bands(0, max_bits)
    each = F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))
    rows = codes.select(each.alias("mask"), "code")
    done = None
    while True:
        rows = store(rows.select("mask", F.col("code").bitwiseAND(F.col("mask")).alias("band"), "code"), "buckets")
        large = rows.groupBy("mask", "band").count().where(F.col("count") > most).select("mask", "band")
        large = store(large, "large-buckets")
        if large.isEmpty():
            return rows if done is None else done.union(rows)
        small = rows.join(large, ["mask", "band"], "left_anti")
        done = small if done is None else done.union(small)
        finer = [(_signed(m), _signed(b)) for m in masks for b in bands(m, max_bits)]
        table = codes.sparkSession.createDataFrame(finer, "mask long, finer long")
        again = rows.join(large, ["mask", "band"], "left_semi").join(F.broadcast(table), "mask")
        rows = again.select(F.col("finer").alias("mask"), "code")
        masks = sorted({b & _ONES for _, b in finer})


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a[i]`` and ``b[i]``; a group's label is its smallest member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while ((further := label[label]) != label).any():
            label[:] = further


def group_codes(codes: np.ndarray, bucket: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For codes sorted by bucket and Gray rank: each one's group, named by its first member's place.

    Codes of one bucket within ``max_bits`` bits of each other share a group.
    """
    # One level: bits that are one, or zero, in all members; the node's bucket; its first child.
    levels = [(codes, ~codes, bucket, np.arange(len(codes) + 1))]
    while len(levels[-1][2]) and (np.diff(levels[-1][2]) == 0).any():
        one, zero, of, _ = levels[-1]
        start = np.flatnonzero(np.append(True, np.diff(of) != 0))
        place = np.arange(len(of)) - np.repeat(start, np.diff(np.append(start, len(of))))
        first = np.flatnonzero(place % FAN == 0)
        levels.append((
            np.bitwise_and.reduceat(one, first), np.bitwise_and.reduceat(zero, first), of[first],
            np.append(first, len(of)),
        ))
    label = np.arange(len(codes))
    top = np.arange(len(levels[-1][2]))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS:
            work += [(level, a[k : k + PAIRS], b[k : k + PAIRS]) for k in range(0, len(a), PAIRS)]
            continue
        if not level:
            merge(label, a, b)
            continue
        child, (one, zero, _, _) = levels[level][3], levels[level - 1]
        wide = child[b + 1] - child[b]
        count = (child[a + 1] - child[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        x, y = child[a][pair] + nth // wide[pair], child[b][pair] + nth % wide[pair]
        x, y = x[keep := x <= y], y[keep]
        apart = np.bitwise_count((one[x] & zero[y]) | (zero[x] & one[y]))
        near = (apart <= max_bits) & ((x < y) | (level > 1))
        work.append((level - 1, x[near], y[near]))
    return label


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, most: int = BUCKET) -> DataFrame:
    """Links ``(a, b)`` between distinct codes that join all codes within ``max_bits`` bits.

    A bucket gives each member at most one link, to the first of its group.
    """
    rows = bucketed(codes, max_bits, most)
    ordered = rows.repartition("mask", "band").sortWithinPartitions("mask", "band", gray_rank(F.col("code")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in _and_last(batches):
            if batch is not None:
                rest = np.concatenate([rest, [c.to_numpy() for c in batch.columns]], axis=1)
            new = np.flatnonzero((np.diff(rest[:2]) != 0).any(axis=0)) + 1
            end = rest.shape[1] if batch is None else new[-1] if len(new) else 0
            ready, rest = rest[:, :end], rest[:, end:]
            if not end:
                continue
            bucket = np.zeros(end, np.int64)
            bucket[new[new < end]] = 1
            label = group_codes(ready[2].astype(np.uint64), np.cumsum(bucket), max_bits)
            joined = np.flatnonzero(label != np.arange(end))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ready[2][joined]), pa.array(ready[2][label[joined]])], names=["a", "b"]
            )

    return ordered.mapInArrow(run, "a long, b long")


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row ``(id, code, component)`` per document: the smallest id among all
    documents it is linked to, directly or through others, itself included.

    Texts without words have code zero and are linked like any other. Rows
    with a null id take part; their component is null only if no linked row has an id.
    """
    prints = store(fingerprints(docs, key, text, size), "fingerprints")
    codes = store(prints.groupBy("code").agg(F.min("id").alias("first")), "codes")
    roots = components(near_links(codes.select("code"), max_bits))
    named = codes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    named = store(named, "roots")
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    groups = store(named.join(least, "root").select("code", "component"), "components")
    return prints.join(groups, "code").select("id", "code", "component")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat an id are copies of one document, so one of them stays.
    Rows without an id can't be told apart and all stay.
    """
    found = store(near_duplicates(docs, key, text, **settings), "near-duplicates")
    kept = docs.join(
        found.where(F.col("id") != F.col("component")).select(F.col("id").alias(key)), key, "left_anti"
    ).select(*[F.col(f"`{c}`") for c in docs.columns])
    counted = found.agg(F.count("id"), F.count_distinct("id")).first()
    if counted[0] == counted[1]:
        return kept
    named = kept.where(F.col(key).isNotNull()).dropDuplicates([key])
    return named.union(kept.where(F.col(key).isNull()))
