"""Benchmark decontamination with suffix arrays.

Every batch of training documents is a shard: its words become numbers and
its suffixes are sorted. Each suffix of a benchmark text is looked up by
binary search, word by word, which gives all places in the shard where the
text's next words stand verbatim. A place that continues the one before it
belongs to the same, longer match.

A *window* is ``window`` consecutive words of a benchmark text, or the whole
text if it has fewer. Documents holding a window are contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from statpanel.llm.tables import keep_rows, store

WINDOW = 10
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 32 << 20

# Words are runs of digits, ASCII letters and all characters beyond ASCII.
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TO_WORDS = bytes(
    b if b >= 0x80 or b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.StructType([
            T.StructField("item", T.StringType()),
            T.StructField("item_start", T.LongType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_words", T.LongType())])),
    ]
)


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


@dataclass
class Block:
    """Some benchmark texts, prepared for the search.

    ``words`` holds all texts as word numbers with a 0 after each; ``starts``
    and ``widths`` are the windows, ``owner`` the text of each. Equal texts are
    one text with several ``names``.
    """

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    owner: np.ndarray
    firsts: np.ndarray
    names: list[list[str]]


def prepare(items: list[tuple[object, str | None]], window: int = WINDOW) -> Block:
    texts: dict[tuple[bytes, ...], set[str]] = {}
    for name, text in items:
        if words := tuple(split_words(text)):
            texts.setdefault(words, set()).update([] if name is None else [str(name)])
    numbers: dict[bytes, int] = {}
    words, starts, widths, owner, firsts = [], [], [], [], []
    for k, text in enumerate(texts):
        width = min(window, len(text))
        begins = range(len(words), len(words) + len(text) - width + 1)
        firsts.append(len(words))
        starts += begins
        widths += [width] * len(begins)
        owner += [k] * len(begins)
        words += [numbers.setdefault(w, len(numbers) + 1) for w in text] + [0]
    whole = [np.array(x, np.int64) for x in (words, starts, widths, owner, firsts)]
    return Block(numbers, *whole, [sorted(x) for x in texts.values()])


def blocks(benchmark: DataFrame, item: str, text: str, most: int = BLOCK_BYTES) -> Iterator[list]:
    """The benchmark's rows in lists of at most ``most`` bytes of text (one longer text stands alone)."""
    rows, size = [], 0
    for name, value in benchmark.select(item, text).toLocalIterator():
        more = len(value or "") * 4
        if rows and size + more > most:
            yield rows
            rows, size = [], 0
        rows.append((name, value))
        size += more
    if rows:
        yield rows


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` words from each, by doubling the sorted length."""
    rank, width = words, 1
    while width < depth:
        later = np.zeros_like(rank)
        later[:-width] = rank[width:]
        rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """Where ``value`` would go in the sorted ``column[low:high]``, for many ranges at once."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((at <= value) if after else (at < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """``(window, place)`` of every occurrence of the block's windows in ``words``.

    A suffix whose next words include one that no benchmark text has can't
    begin a window, so it gets no entry in the suffix array.
    """
    none = np.zeros(0, np.int64)
    if not len(block.starts) or not len(words):
        return none, none
    shortest, longest = int(block.widths.min()), int(block.widths.max())
    gaps = np.flatnonzero(words == 0)
    ends = np.append(gaps, len(words))[np.searchsorted(gaps, np.arange(len(words)))]
    starts = np.flatnonzero(ends - np.arange(len(words)) >= shortest)
    if not len(starts):
        return none, none
    inside = np.zeros(len(words) + longest + 1, np.int64)
    inside[: len(words)] = words
    kept = np.zeros(len(inside), bool)
    for k in range(shortest):
        kept[starts + k] = True
    kept[1:] |= kept[:-1]
    places = np.flatnonzero(kept)
    text = np.append(inside[places], np.zeros(longest, np.int64))
    order = suffix_array(text, np.searchsorted(places, starts), longest)
    low, high = np.zeros(len(block.starts), np.int64), np.full(len(block.starts), len(order))
    for k in range(longest):
        on = np.flatnonzero((low < high) & (block.widths > k))
        if not len(on):
            break
        column, value = text[order + k], block.words[block.starts[on] + k]
        low[on], high[on] = (
            _bound(column, low[on], high[on], value, False),
            _bound(column, low[on], high[on], value, True),
        )
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return window, places[order[np.repeat(low, count) + within]]


def chains(window: np.ndarray, place: np.ndarray, block: Block) -> list[np.ndarray]:
    """Joins occurrences of successive windows at successive places: ``(text, its word, place, length)``."""
    lead = block.starts[window] - place
    order = np.lexsort((place, lead, block.owner[window]))
    w, p, lead = window[order], place[order], lead[order]
    new = np.ones(len(w), bool)
    new[1:] = (np.diff(p) != 1) | (np.diff(lead) != 0) | (np.diff(block.owner[w]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(w)) - 1
    text = block.owner[w[first]]
    return [text, block.starts[w[first]] - block.firsts[text], p[first], p[last] - p[first] + block.widths[w[first]]]


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)]


def search(shard: list[np.ndarray], block: Block) -> list[dict]:
    """One result per document of the shard, as in ``MATCHES``."""
    lengths = np.array([len(x) for x in shard], np.int64)
    offset = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.zeros(offset[-1], np.int64)
    for at, x in zip(offset, shard):
        words[at : at + len(x)] = x
    out = [{"n_words": int(n), "hits": [], "items": [], "longest": None} for n in lengths]
    window, place = find(words, block)
    if not len(window):
        return out
    text, begin, place, length = chains(window, place, block)
    doc = np.searchsorted(offset, place, side="right") - 1
    order = np.lexsort((place, begin, text, -length, doc))
    text, begin, place, length, doc = (x[order] for x in (text, begin, place, length, doc))
    cuts = np.flatnonzero(np.diff(doc)) + 1
    for low, high in zip(np.append(0, cuts), np.append(cuts, len(doc))):
        d = doc[low]
        change = np.zeros(lengths[d] + 1, np.int64)
        np.add.at(change, place[low:high] - offset[d], 1)
        np.add.at(change, place[low:high] - offset[d] + length[low:high], -1)
        names = {n for k in np.unique(text[low:high]) for n in block.names[k]}
        best = block.names[text[low]]
        out[d] |= {
            "hits": _runs(np.cumsum(change)[:-1] > 0),
            "items": sorted(names),
            "longest": {
                "item": best[0] if best else None, "item_start": int(begin[low]),
                "start": int(place[low] - offset[d]), "n_words": int(length[low]),
            },
        }
    return out


def _searched(texts: pa.Array, block: Block) -> Iterator[dict]:
    shard, size = [], 0
    for text in texts:
        words = split_words(text.as_py())
        shard.append(np.fromiter(map(block.numbers.get, words, repeat(0)), np.int32, len(words)))
        size += len(words)
        if size >= SHARD_WORDS:
            yield from search(shard, block)
            shard, size = [], 0
    yield from search(shard, block) if shard else ()


def _merged(a: dict, b: dict) -> dict:
    """Results of one document for two blocks as one."""
    mask = np.zeros(b["n_words"], bool)
    for hit in a["hits"] + b["hits"]:
        mask[hit["start"] : hit["end"]] = True
    best = max((x for x in (a["longest"], b["longest"]) if x), key=lambda x: x["n_words"], default=None)
    return b | {"hits": _runs(mask), "items": sorted({*a["items"], *b["items"]}), "longest": best}


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` (spans of words inside
    windows), ``items`` (ids of benchmark texts with a window in it, sorted as
    strings) and the ``longest`` verbatim match.

    A null text has no words. A benchmark text without id marks words but isn't
    listed; repeated ids are listed once. Documents are handled row by row, so
    repeated rows give repeated results. The benchmark is sent to the executors
    in blocks of bounded size, and each further block searches the documents again.
    """
    rows = docs.select(docs[key], docs[text].cast("string").alias("_text"))
    name = rows.schema[0]
    schema = T.StructType([name, T.StructField("_text", T.StringType()), T.StructField("found", MATCHES)])
    found = None
    for items in blocks(benchmark, item, item_text):
        sent = docs.sparkSession.sparkContext.broadcast(prepare(items, window))
        # Stored in between, so that a task holds one block at a time.
        found = (rows if found is None else store(found, "matches")).mapInArrow(_searcher(sent), schema)
    if found is None:
        sent = docs.sparkSession.sparkContext.broadcast(prepare([], window))
        found = rows.mapInArrow(_searcher(sent), schema)
    return found.select(found[0], "found.*")


def _searcher(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = list(_searched(batch.column(1), sent.value))
            if batch.num_columns == 3:
                new = [_merged(a, b) for a, b in zip(batch.column(2).to_pylist(), new)]
            kind = pa.struct([
                ("n_words", pa.int64()),
                ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("items", pa.list_(pa.string())),
                ("longest", pa.struct([("item", pa.string()), ("item_start", pa.int64()),
                                       ("start", pa.int64()), ("n_words", pa.int64())])),
            ])
            columns = [batch.column(0), batch.column(1), pa.array(new, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:2], "found"])

    return run


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with all their columns."""
    for nth, items in enumerate(blocks(benchmark, item, item_text)):
        # Stored in between, so that a task holds one block at a time.
        docs = store(docs, "searched") if nth else docs
        sent = docs.sparkSession.sparkContext.broadcast(prepare(items, window))

        def clean(texts: pa.Array, sent=sent) -> list[bool]:
            return [not x["hits"] for x in _searched(texts, sent.value)]

        docs = keep_rows(docs, text, clean)
    return docs
