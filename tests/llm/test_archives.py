"""Web archives, the dataset manifest and resampling against plain Python, on small made-up rows."""

import base64
import glob
import hashlib
import io
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from statpanel.llm import manifest, resample, warc
from statpanel.session import run_folder
from tests.llm.brute import ITEM_WORD, lower
from tests.llm.rows import corpus, frame

ROWS = corpus()

# --- archives -----------------------------------------------------------------

PAGES = [
    (5, "http://a.example/x y", "<p>same</p>"),
    (3, "http://a.example/é?q=1", "<p>same</p>"),
    (9, None, None),
    (1, "http://b.example/", ""),
    (7, "http://b.example/line\nbreak", "<p>\r\n\r\nContent-Length: 3\r\n\r\n</p>"),
    (8, "http://c.example/", "ü" * 300_000),
    (None, "http://c.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>no key</p>"),
    (11, "http://c.example/", "twice"),
    (11, "http://c.example/", "twice"),
    *[(k, f"http://d.example/{k}", f"page {k} " * 50_000) for k in range(20, 26)],
]


def archived(rows, least=0):
    """(key, payload bytes, digest, type, first page with the payload) by comparing all payloads."""
    keys = defaultdict(list)
    for key, _, html in rows:
        keys[html or ""] += [] if key is None else [key]
    out = []
    for key, _, html in rows:
        body = (html or "").encode()
        first = min(keys[html or ""], default=key)
        revisit = len(body) >= least and first != key
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        out.append((key and str(key), len(body), digest, "revisit" if revisit else "response", str(first) if revisit else None))
    return out


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2).cache()


@pytest.mark.parametrize("least", [0, 5, 12])
def test_records_read_back_as_written(pages, least):
    got = warc.archive(pages, least=least)
    fields = ["key", "payload_bytes", "payload_digest", "type", "refers_to"]
    assert Counter(map(tuple, got.select(*fields).collect())) == Counter(archived(PAGES, least))
    payloads = {r["key"]: bytes(r["payload"]).decode() for r in got.where("type = 'response' and key is not null").collect()}
    assert payloads == {k: h or "" for k, *_, t, _, h in
                        [(*a, p[2]) for a, p in zip(archived(PAGES, least), PAGES)] if t == "response" and k}


def test_files_open_with_a_plain_decoder_and_records_by_their_place(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 1)
    path = run_folder(spark, "archives")
    warc.write(pages, path)
    names = glob.glob(path.removeprefix("file:") + "/part-*")
    assert len(names) > 2
    whole = {}
    for name in names:
        with open(name, "rb") as file:
            data = file.read()
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        assert text.count(b"WARC/1.1\r\n") == len(warc.record_places(data))
        whole[name] = data
    places = warc.catalogue(spark, path).collect()
    assert Counter(p["key"] for p in places) == Counter(k and str(k) for k, *_ in PAGES)
    for p in places:
        data = whole[p["file"].removeprefix("file:")]
        content = warc.frame(data, p["frame"])[p["offset"] : p["offset"] + p["length"]]
        assert warc.parse(content)[0] == p["key"]
    found = warc.fetch(spark, path, [8, 21, 400]).collect()
    assert sorted((r["key"], r["payload_bytes"]) for r in found) == [("21", 400_000), ("8", 600_000)]


def test_no_pages_give_no_records(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive(none).collect() == []


# --- manifest -----------------------------------------------------------------

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k : k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def proofs(rows):
    """(key, leaf, group root, root, sides from the leaf up) of every row."""
    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0]), leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([d for _, d in sorted(groups[g])]) for g in order]
    over = levels([t[-1][0] for t in trees])
    out = []
    for place, (group, tree) in enumerate(zip(order, trees)):
        for rank, (key, digest) in enumerate(sorted(groups[group])):
            sides = []
            for levels_, k in ((tree, rank), (over, place)):
                for level in levels_[:-1]:
                    low = k // 8 * 8
                    sides.append(("".join(level[low:k]), "".join(level[k + 1 : low + 8])))
                    k //= 8
            out.append((key[1], digest, tree[-1][0], over[-1][0], tuple(sides)))
    return out


@pytest.mark.parametrize("count, langs", [(1, 1), (8, 1), (9, 2), (600, 3), (700, 20)])
def test_proofs_equal_a_tree_built_in_memory(spark, count, langs):
    rows = [(k, None if k % langs == 1 else f"l{k % langs}", f"text {k}" if k % 7 else None) for k in range(count)]
    rows += [(None, "l0", "no key"), (5, "l0", "again"), (5, "l0", "again"), (6, "l0", "")]
    got = manifest.audit(spark.createDataFrame(rows, "doc_id long, lang string, text string"), COLUMNS, "doc_id", "lang")
    have = [(r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got.where("verified").collect()]
    assert Counter(have) == Counter(proofs(rows))


def test_only_changed_rows_fail(spark):
    rows = [(k, "en", f"text {k}", f"text {k}" if k % 5 else "other", "clash") for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, now string, digest string")
    got = manifest.audit(docs, COLUMNS, "doc_id", "lang", {"text": "now"}).collect()
    assert {r.key for r in got if not r.verified} == set(range(0, 70, 5))


def test_a_table_without_rows_and_one_with_a_single_row(spark):
    schema = "doc_id long, lang string, text string"
    assert manifest.audit(spark.createDataFrame([], schema), COLUMNS, "doc_id", "lang").collect() == []
    one = manifest.audit(spark.createDataFrame([(1, None, None)], schema), COLUMNS, "doc_id", "lang").first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.path == []


# --- resampling -----------------------------------------------------------------


def features(text):
    words = ITEM_WORD.findall(lower(text))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def drawn(rows, target, percent, least, seed):
    """(key, features, weight, score, rank) of all rows from whole word lists."""
    def place(feature):
        return zlib.crc32(feature.encode()) % 10_000

    own, wanted = (Counter(place(f) for t in texts for f in features(t)[1]) for texts in ([r[1] for r in rows], target))
    s, t = sum(own.values()), sum(wanted.values())
    out = []
    for key, text, *_ in rows:
        n, found = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in map(place, found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha(f"{seed}:{'null' if key is None else key}")[:8], 16)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("percent, least", [(25, 20), (100, 0)])
def test_drawn_documents_equal_plain_python(spark, percent, least, monkeypatch):
    target = [ROWS[14][1][:400], None, "", ROWS[30][1]]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample.resample(frame(spark, ROWS), wanted, percent, least)
    have = [(r.key, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()]
    want = drawn(ROWS, target, percent, least, 7)
    # Repeated rows share their ranks in any order.
    assert Counter(r[:4] for r in have) == Counter(r[:4] for r in want)
    assert Counter((r[0], r[4]) for r in have) == Counter((r[0], r[4]) for r in want)


@pytest.mark.parametrize("size", [1, 7, 100])
@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_cross_the_pieces_of_long_texts(monkeypatch, size, longest):
    text = "One two, THREE четыре-five 66 " * 3 + "end" * 900
    whole = list(resample.pieces(text.encode(), size))
    assert [w.decode() for some in whole for w in some] == ITEM_WORD.findall(lower(text))
    monkeypatch.setattr(resample.pieces, "__defaults__", (size,))
    words = ITEM_WORD.findall(lower(text))
    want = Counter(zlib.crc32(" ".join(words[k : k + n]).encode()) % 97 for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    found = list(resample.runs(text.encode(), longest, 97))
    assert sum(n for n, _ in found) == len(words)
    assert Counter(int(b) for _, some in found for b in some) == want


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(none, none).collect() == []
    kept = resample.resample(spark.createDataFrame([(1, None)], "doc_id long, text string"), none).collect()
    assert [(r.key, r.n_features, r.weight, r["rank"]) for r in kept] == [(1, 0, 0, None)]
