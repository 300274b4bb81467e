"""The ready-made corpus jobs and the chain of stages, on a folder of small made-up tables."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from statpanel.llm import queries
from statpanel.session import run_folder
from tests.llm import brute
from tests.llm.rows import corpus

# Rows with an id, each once: the tables' keys are unique.
ROWS = [r for r in {r[0]: r for r in corpus(120)}.values() if r[0] is not None]
ITEMS = [(1, " ".join(ROWS[14][1].split()[100:125])), (12, " ".join(ROWS[40][1].split()[:10])), (2, None), (3, "One")]


@pytest.fixture(scope="module")
def folder(spark):
    root = run_folder(spark, "corpus")
    docs = [(k, t, "en" if k % 2 else "xx", s, n) for k, t, _, s, n, *_ in ROWS]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "labels": ([(k, 1, int(k % 5 == 0)) for k in range(0, 120, 2)], "doc_id long, quality int, toxic int"),
        "pages": ([(k, f"http://h{k % 3}.org/{k}", f"<p>{k % 7}</p>") for k in range(40)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_overlap_digests(spark, folder):
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    want = brute.overlap([r[1] for r in ROWS], ITEMS)
    assert {k: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for k, r in got.items()} == {
        r[0]: (*w, w[1] > 0) for r, w in zip(ROWS, want)
    }
    assert got[14].items_sha256 == hashlib.sha256(b"1").hexdigest()


def test_fingerprint_texts_and_groups(spark, folder):
    codes = [brute.fingerprint(r[1]) for r in ROWS]
    first = [ROWS[k][0] for k in brute.groups(codes)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {r[0]: (f"{c:016x}", min(q[0] for q, f in zip(ROWS, first) if f == g)) for r, c, g in zip(ROWS, codes, first)}


def test_base_rules_of_quality(spark, folder):
    got = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    for row in ROWS:
        n, *_, repeats = brute.quality(row[1])
        failed = n < 10 or 100 * repeats > 20 * n
        assert got[row[0]].base_failed == failed and not (failed and got[row[0]].kept)


def test_words_taken_from_each_source(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sizes = {r[0]: len(brute.WORD.findall(r[1] or "")) for r in ROWS}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken == r["size"] * r["copies"] <= 3 * r["size"] for r in rows)
    source, whole = {r[0]: r[3] for r in ROWS}, Counter()
    for key, size in sizes.items():
        whole[source[key]] += size
    assert all(r.source_size == whole[source[r.doc_id]] for r in rows)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, queries.source_mix(spark, folder).collect()))


def test_held_out_documents(spark, folder):
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 3 == 1 for r in ROWS}
    for job, column in ((queries.document_languages, "lang_pred"), (queries.document_toxicity, "predicted")):
        rows = job(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == held
        assert all(0 <= r.score <= 1 for r in rows)
        assert {r[column] for r in rows} <= ({"en", "xx", "und"} if column == "lang_pred" else {0, 1})


def test_pages_and_draws(spark, folder):
    pages = {r.page_id: r for r in queries.page_archive(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in pages.items()} == {
        k: ("response", None) if k < 7 else ("revisit", k % 7) for k in range(40)
    }
    drawn = queries.benchmark_like_documents(spark, folder).collect()
    long = sum(len(brute.ITEM_WORD.findall(brute.lower(r[1]))) >= 20 for r in ROWS)
    assert sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, long * 25 // 100 + 1)) and len(drawn) == len(ROWS)


def test_stages_hand_on_what_they_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.collect()}
        docs = corpus_pipeline.store(stage(spark, docs, folder), name)
        after = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns and set(after) <= before
        seen.append(before - set(after))
    language, lines, copies, contaminated, _ = seen
    assert language == {r[0] for r in ROWS if not any(c.isalpha() for c in r[1] or "")} and not lines
    assert {6, 9} <= copies and {14, 40} <= contaminated
    whole = corpus_pipeline.run(spark, folder)
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, docs.collect()))
