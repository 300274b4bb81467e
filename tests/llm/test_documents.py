"""Per-document operators against plain Python, odd rows included."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statpanel.llm import boilerplate, decontaminate, mixing, quality, reputation, simhash
from tests.llm import brute
from tests.llm.rows import DOCS, corpus, frame

ROWS = corpus()
ITEMS = [
    (1, " ".join(ROWS[14][1].split()[100:125])),
    (2, "One"),
    (2, " ".join(ROWS[20][1].split()[:12])),
    (3, None),
    (4, "..."),
    (None, " ".join(ROWS[30][1].split()[:11])),
    (10, " ".join(ROWS[14][1].split()[110:140])),
]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, ROWS).repartition(3).cache()


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def by_key(rows):
    return sorted(rows, key=repr)


def test_benchmark_matches_equal_a_window_search(docs, benchmark):
    got = decontaminate.benchmark_matches(docs, benchmark).collect()
    want = brute.overlap([r[1] for r in ROWS], ITEMS)
    have = [(r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), len(r["items"])) for r in got]
    assert by_key(have) == by_key([(r[0], *w[:3]) for r, w in zip(ROWS, want)])
    long = next(r for r in got if r.doc_id == 14)
    assert (long.longest.item, long.longest.start, long.longest.n_words) == ("10", 110, 30)


def test_benchmark_in_small_blocks_gives_the_same_matches(docs, benchmark, monkeypatch):
    whole = decontaminate.benchmark_matches(docs, benchmark).drop("longest").collect()
    one_by_one = decontaminate.blocks
    monkeypatch.setattr(decontaminate, "blocks", lambda *a: one_by_one(*a, most=1))
    assert by_key(decontaminate.benchmark_matches(docs, benchmark).drop("longest").collect()) == by_key(whole)


def test_contaminated_rows_go_and_columns_stay(docs, benchmark):
    kept = decontaminate.remove_contaminated(docs, benchmark)
    want = [r for r, w in zip(ROWS, brute.overlap([r[1] for r in ROWS], ITEMS)) if not w[1]]
    assert kept.schema == docs.schema
    assert by_key(map(tuple, kept.collect())) == by_key(want)


def test_names_with_dots_pass_through(spark, benchmark):
    names = ["doc_id", "text", "a.lang", "source", "n.chars", "c0", "x", "y.z"]
    docs = frame(spark, ROWS[15:40]).toDF(*names)
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == simhash.keep_one(docs).columns == boilerplate.clean_lines(docs).columns == names
    assert mixing.mix_sources(docs).columns == names
    assert by_key(map(tuple, clean.collect())) == by_key(
        r for r, w in zip(ROWS[15:40], brute.overlap([r[1] for r in ROWS[15:40]], ITEMS)) if not w[1]
    )
    assert simhash.keep_one(docs).count() > 0


def test_quality_measures_equal_plain_python(docs):
    got = quality.judge_documents(docs).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert by_key(map(tuple, got.collect())) == by_key([(r[0], *brute.quality(r[1])) for r in ROWS])


def test_a_host_that_always_fails_takes_its_good_documents_along(spark):
    rows = [(k, "word " * 3, "en", "bad", 0, "", "", 0) for k in range(60)]
    good = " ".join(f"w{k}" for k in range(30))
    rows += [(100, good, "en", "bad", 0, "", "", 0)] + [(k, good, "en", "good", 0, "", "", 0) for k in range(200, 260)]
    kept = quality.judge_documents(frame(spark, rows)).where("kept").select("id").collect()
    assert sorted(r[0] for r in kept) == list(range(200, 260))


def test_symbols_word_lengths_and_repeated_lines_decide_too(spark):
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("nt", "rs")]
    texts = {
        "prose": " ".join(names),
        "table": " | ".join(names),
        "symbols": " ".join(f"{w}%%%" for w in names),
        "letters": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long": " ".join(w * 4 for w in names),
        "lines": "\n".join([" ".join(names), "home", "home", "home"]),
    }
    rows = [(k, t, "en", None, 0, "", "", 0) for k, t in enumerate(texts.values())]
    measured = quality.measure(frame(spark, rows)).collect()
    assert {r.id for r in measured if not r.failed} == {0, 1} and not any(r.base_failed for r in measured)


def test_a_host_far_worse_than_the_others_is_rejected(spark):
    rows = [(f"h{k % 20}", k // 20 % 25 == 0) for k in range(10_000)] + [("bad", k % 3 == 0) for k in range(300)]
    measured = spark.createDataFrame(rows, "host string, failed boolean")
    assert [r.host for r in quality.host_verdicts(measured).where("rejected").collect()] == ["bad"]


def test_fingerprints_and_groups_equal_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    codes = [brute.fingerprint(r[1]) for r in ROWS]
    roots = brute.groups(codes)
    least = {}
    for r, root in zip(ROWS, roots):
        if r[0] is not None:
            least[root] = min(least.get(root, r[0]), r[0])
    want = [(r[0], simhash._signed(c), least.get(root)) for r, c, root in zip(ROWS, codes, roots)]
    assert by_key(map(tuple, got)) == by_key(want)


def test_large_buckets_are_cut_without_losing_links(spark):
    codes = sorted({(0xABCDEF << 32 ^ 1 << a ^ 1 << b) for a in range(0, 64, 5) for b in range(0, 64, 3)})
    frame_ = spark.createDataFrame([(simhash._signed(c),) for c in codes], "code long")
    roots = dict(map(tuple, simhash.components(simhash.near_links(frame_, 3, most=8)).collect()))
    assert set(roots) == {simhash._signed(c) for c in codes} and len(set(roots.values())) == len(set(brute.groups(codes)))


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in simhash.keep_one(docs).select("doc_id").collect()]
    named = [k for k in kept if k is not None]
    assert 5 in named and not {6, 9, 11, 12} & set(named) - {min({10, 11, 12})}
    assert len(named) == len(set(named)) and named.count(21) == 1


def test_lines_common_on_a_site_go_and_the_rest_stays(spark):
    rows = [(k, f"menu home\nbody {k}\n\nshared", "en", "a" if k < 20 else None, 0, "", "", 0) for k in range(40)]
    rows += [(50 + k, f"text {k}" + "\nmenu home" * (k < 3), "en", "b", 0, "", "", 0) for k in range(60)]
    rows += [(200 + k, "copied page", "en", "b", 0, "", "", 0) for k in range(60)] + [(300, None, "en", "b", 0, "", "", 0)]
    docs = frame(spark, rows)
    out = boilerplate.clean_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[3] == "body 3\n" and got[30] == "body 30\n"
    assert got[50] == "text 0\nmenu home" and got[210] == "copied page" and got[300] is None
    assert len(got) == len(rows)


def test_lines_on_all_pages_of_a_small_site_go(spark):
    rows = [(k, f"menu home\nbody {k}" + "\nnews" * (k < 3), "en", "small", 0, "", "", 0) for k in range(4)]
    rows += [(10 + k, f"menu home\nbody {k}", "en", "two", 0, "", "", 0) for k in range(2)]
    got = {r.doc_id: r.text for r in boilerplate.clean_lines(frame(spark, rows)).collect()}
    assert got[0] == "body 0\nnews" and got[3] == "body 3" and got[10] == "menu home\nbody 0"


@pytest.mark.parametrize("ratio, unseen", [(0.1, 20), (0.3, 2), (0.05, 0)])
def test_site_lines_equal_plain_python(spark, ratio, unseen):
    rng = random.Random(3)
    sizes = {"a": 150, "b": 31, "c": 7, "d": 3, "e": 2, "f": 1, None: 40}
    pages = [
        (s, "\n".join(rng.choice(["", " "]) + f"line {int(rng.paretovariate(0.4)) % 5000}" * (rng.random() > 0.1) for _ in range(rng.randint(1, 9))))
        for s, n in sizes.items() for _ in range(n)
    ]
    pages += pages[:30] * 3 + [("a", None), ("a", "")]
    common = {}
    for site in sizes:
        texts = {t for s, t in pages if s == site and t is not None}
        count = Counter(x for t in texts for x in {x.strip(" ") for x in t.split("\n")} if x)
        common[site] = {x for x, n in count.items() if n > ratio * (len(texts) + unseen)}
    want = [
        t if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in common[s]) for s, t in pages
    ]
    docs = frame(spark, [(k, t, "en", s, 0, "", "", 0) for k, (s, t) in enumerate(pages)])
    got = boilerplate.clean_lines(docs, ratio=ratio, unseen=unseen).orderBy("doc_id").collect()
    assert [r.text for r in got] == want and any(common.values())


def test_mix_meets_targets_and_ceiling(docs):
    sizes = mixing.source_sizes(docs).collect()
    want = {}
    for r in ROWS:
        want[r[3]] = want.get(r[3], 0) + len(brute.WORD.findall(r[1] or ""))
    assert {r.source: r.size for r in sizes} == want
    weighted = mixing.cyclic_weights(mixing.source_sizes(docs))
    assert [r.weight for r in weighted.orderBy(F.asc_nulls_last("source")).collect()] == [1, 2, 3, 1]
    targets = mixing.source_targets(weighted).collect()
    assert sum(t.target for t in targets) == pytest.approx(sum(want.values()))
    assert all(t.target <= 3 * t.size for t in targets)
    first, second = (mixing.mix_sources(docs).collect() for _ in range(2))
    assert by_key(first) == by_key(second) and len(first[0]) == len(ROWS[0])


def test_cut_off_words_are_shared_by_weight(spark):
    rows = [("a", 10, 3), ("b", 100, 1), ("c", 100, 2), (None, 0, 1)]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long, weight long")).collect()
    assert {r.source: round(r.target, 6) for r in got} == {"a": 30, "b": 60, "c": 120, None: 0}


def test_url_parts_and_rules(spark):
    rules = [reputation.Rule("net/", False), reputation.Rule("example.net/en/", True)]
    urls = {
        "http://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/"),
        "x://a.net": ("a.net", "", None),
        "https://a.net/?q=://b.org/": ("a.net", "/", "net/"),
        "http://planet/": ("planet", "/", None),
        "no address": ("", "", None),
        None: ("", "", None),
    }
    frame_ = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    known = spark.createDataFrame([("a.net", 0)], "host string, failed int")
    got = reputation.judge_urls(frame_, reputation.host_reputation(known), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == dict(enumerate(urls.values()))


def test_reputation_is_shared_within_a_domain(spark):
    rows = [(f"h{k}.bad.com", 1) for k in range(9) for _ in range(30)] + [("new.bad.com", 1)]
    rows += [(f"h{k}.good.com", 0) for k in range(9) for _ in range(30)] + [("new.good.com", 1), (None, None)]
    frame_ = spark.createDataFrame(rows, "host string, failed int")
    got = {r.host: r.blocked for r in reputation.host_reputation(frame_).collect()}
    assert got["h1.bad.com"] and got["new.bad.com"] and not got["new.good.com"] and not got["h1.good.com"]


def test_a_host_far_worse_than_all_pages_is_blocked(spark):
    rows = [(f"h{k % 20}.site{k % 20}.com", int(k // 20 % 25 == 0)) for k in range(10_000)]
    rows += [("www.pills.com", int(k % 3 == 0)) for k in range(300)] + [("small.org", 1)]
    found = reputation.host_reputation(spark.createDataFrame(rows, "host string, failed int"))
    assert [r.host for r in found.where("blocked").collect()] == ["www.pills.com"]


def test_outcomes_of_pages_rest_on_what_they_show(spark):
    prose = "The river rises in the hills and runs past three old mills before it meets the sea."
    pages = [
        (f"<html><head><style>p {{}}</style><script>if (a<b) {{ $('#*|*') }}</script></head><p class='x'>{prose}</p><!-- ### -->", 0),
        ("<p>" + "buy $$$ now ### " * 9 + "</p>", 1), ("<p>short</p>", 1), ("", 1), (None, None),
    ]
    rows = [(f"http://H{k}.org/", html) for k, (html, _) in enumerate(pages)]
    found = reputation.page_outcomes(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.host: r.failed for r in found} == {f"h{k}.org": bad for k, (_, bad) in enumerate(pages) if bad is not None}


def test_empty_tables(spark, benchmark):
    none = spark.createDataFrame([], DOCS)
    assert decontaminate.benchmark_matches(none, benchmark).count() == 0
    assert decontaminate.remove_contaminated(frame(spark, ROWS), benchmark.limit(0)).count() == len(ROWS)
    assert quality.judge_documents(none).count() == 0
    assert simhash.keep_one(none).count() == 0
    assert boilerplate.clean_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert re.fullmatch("doc_id", simhash.keep_one(none).columns[0])
