"""Revisions, late arrivals and disagreeing sources against plain Python. Hand-written rows are made up."""

import os
from collections import defaultdict

import pytest

from statpanel.operators import history as H
from statpanel.operators import ordering as O
from statpanel.operators import profile as P
from statpanel.plans import jobs
from tests.conftest import data_root
from tests.rows import endpoints, responses, ts


def _body(**years):
    return '[{},[' + ",".join(f'{{"date":"{k[1:]}","value":{v}}}' for k, v in years.items()) + "]]"


def test_revisions_compare_each_response_with_the_one_before(spark):
    rows = [
        (1, "core", "A", "C", 0, 200, ts(1), _body(y2019=1, y2020=2)),
        (3, "core", "A", "C", 0, 200, ts(3, 5), _body(y2020=5)),
        (2, "core", "A", "C", 0, 200, ts(3, 1), _body(y2019=1, y2020=2.0000000001)),
        (2, "core", "A", "C", 0, 200, ts(3, 1), _body(y2019=1, y2020=2.0000000001)),
        (4, "core", "A", "C", 0, 200, ts(3, 6), "<html>"),
        (5, "core", "A", "C", 0, 200, ts(9), '[{"page":0},null]'),
        (6, "core", "B", "C", 0, 200, ts(9), _body(y2020=5)),
    ]
    got = H.series_revisions(responses(spark, rows), endpoints(spark)).collect()
    assert sorted((r.new_response_id, r.year, r.old_value, r.new_value, r.old_response_id) for r in got) == [
        (3, 2019, 1.0, None, 2), (3, 2020, 2.0000000001, 5.0, 2), (5, 2020, 5.0, None, 3),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_lead_to_the_latest_series(spark, folder):
    root = os.path.join(data_root(), folder)
    last = {}
    for r in sorted(jobs.series_revisions(spark, root).collect(), key=lambda r: (r.new_fetched_at, r.new_response_id)):
        last[r.dataset, r.area_code, r.code, r.year] = r.new_value
    latest = {
        (r.dataset, r.area_code, r.code, r.year): r.value for r in jobs.upsert_latest_series(spark, root).collect()
    }
    assert last
    for key, value in last.items():
        assert latest.get(key) == (None if value is None else pytest.approx(value, rel=1e-8))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_a_walk_over_arrivals(spark, folder):
    root = os.path.join(data_root(), folder)
    first = {}
    for d in jobs._t(spark, root, "landing_log").collect():
        first[d.response_id] = min(d.arrived_at, first.get(d.response_id, d.arrived_at))
    columns = ("response_id", "dataset", "area_code", "code", "fetched_at")
    requests = defaultdict(list)
    for r in set(jobs._responses(spark, root).select(*columns).collect()):
        if r.response_id in first:
            requests[r.dataset, r.area_code, r.code].append((first[r.response_id], r.fetched_at))
    want = defaultdict(lambda: [0, 0, None])
    for (dataset, _, _), found in requests.items():
        for arrived, fetched in found:
            cell = want[dataset, arrived.date()]
            cell[0] += 1
            newer = [f for a, f in found if a < arrived and f > fetched]
            if newer:
                cell[1] += 1
                cell[2] = max(cell[2] or 0, (max(newer) - fetched).total_seconds())
    got = {(r.dataset, r.arrival_date): list(r)[2:] for r in jobs.late_arrivals(spark, root).collect()}
    assert got == want


def test_sources_are_compared_after_averaging_each(spark):
    rows = [
        ("b", " nx", 2020, "x", 4.0), ("b", "NX", 2020, "x", 4.0), ("b", "NX", 2020, "x", 8.0),
        ("a", "NX", 2020, "x", 6.0), ("c", "NX", 2020, "x", 3.0), ("c", "NX", 2021, "x", 3.0),
        ("a", "NX", 2021, "x", float("nan")), ("b", "NX", 2021, "x", None), ("a", "N", 1, "x", 0.0), ("b", "N", 1, "x", 0.0),
    ]
    df = spark.createDataFrame(rows, "source string, area_code string, year int, indicator string, value double")
    assert sorted(tuple(r) for r in H.reconcile_sources(df).collect()) == [
        ("N", 1, "x", 2, 0.0, "a", 0.0, "a", 0.0), ("NX", 2020, "x", 3, 3.0, "c", 6.0, "a", 50.0),
    ]
    assert jobs.reconcile_sources(spark, os.path.join(data_root(), "odd")).filter("n_sources > 2").count() > 0


def test_cells_of_one_source_go_before_any_are_aggregated(spark, capsys):
    rows = [("a", "A", 2020, "x", 1.0), ("b", "A", 2020, "x", 2.0), ("a", "B", 2020, "x", 1.0), ("a", "B", 2020, "x", 3.0)]
    found = H.reconcile_sources(spark.createDataFrame(rows, "source string, area_code string, year int, indicator string, value double"))
    found.explain()
    made, _, read = capsys.readouterr().out.partition("Window")
    assert "Aggregate" in made and "Aggregate" not in read
    assert "Exchange" not in made and read.count("Exchange hashpartitioning") == 1
    assert [(r.area_code, r.n_sources, r.spread_pct) for r in found.collect()] == [("A", 2, 50.0)]


def test_quartiles_of_one_large_group_and_of_missing_keys(spark):
    df = spark.range(10001).selectExpr("cast(null as string) area_code", "cast(id as double) v").unionAll(
        spark.createDataFrame([("A", x) for x in (1.0, 2.0, 3.0, 10.0, None)] + [("B", None)], "area_code string, v double")
    )
    got = {r.area_code: (r["count"], r.p25, r.p50, r.p75) for r in P.summary_statistics(df).collect()}
    assert got == {None: (10001, 2500.0, 5000.0, 7500.0), "A": (4, 1.75, 2.5, 4.75), "B": (0, None, None, None)}


def test_large_values_keep_every_digit(spark):
    values = [0.0, -0.0, 0.005, 1234.505, -2.675, 2.0**52, 1e15 + 0.5, 5e32, 1e34, 1e36, -7.1e37]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", P.format_two_decimals(P.F.col("v")).alias("t"))
    assert {r.v: r.t for r in df.collect() if r.v} == {v: format(v, ",.2f") for v in values if v}


def test_what_was_known_at_any_moment(spark):
    rows = [
        (1, "core", "A", "C", 0, 200, ts(1), _body(y2019=1, y2020=2)),
        (3, "core", "A", "C", 0, 200, ts(5), _body(y2020=5)),
        (2, "core", "A", "C", 0, 200, ts(3), _body(y2018=7)),
        (4, "core", "A", "C", 0, 503, ts(9), None),
        (5, "core", "B", "C", 0, 200, ts(1), _body(y2001=1)),
        (6, "core", "B", "C", 0, 200, ts(2), "[{},null]"),
    ]
    # Response 2 came after the newer 3, 5 twice, and 6 never.
    arrivals = [(1, ts(2)), (3, ts(6)), (2, ts(8)), (5, ts(20)), (5, ts(7)), (4, ts(9)), (77, ts(1))]
    log = spark.createDataFrame([(k, *a) for k, a in enumerate(arrivals)], "delivery_id long, response_id long, arrived_at timestamp")
    moments = [ts(9), ts(2), ts(2, 1), ts(7), ts(30), ts(7)]
    got = H.known_at(responses(spark, rows), log, endpoints(spark), moments).collect()
    assert sorted((r.moment, r.area_code, r.response_id, [tuple(p) for p in r.series]) for r in got) == [
        (ts(2, 1), "A", 1, [(2019, 1.0), (2020, 2.0)]), (ts(7), "A", 3, [(2020, 5.0)]),
        (ts(9), "A", 3, [(2020, 5.0)]), (ts(9), "B", 5, [(2001, 1.0)]),
        (ts(30), "A", 3, [(2020, 5.0)]), (ts(30), "B", 5, [(2001, 1.0)]),
    ]
    with pytest.raises(ValueError):
        H.known_at(responses(spark, rows), log, endpoints(spark), [])


def test_outages_cross_the_runs_that_are_counted_apart(spark, monkeypatch):
    root = os.path.join(data_root(), "sf0.01")
    whole = sorted(map(tuple, jobs.outage_impact(spark, root).collect()))
    monkeypatch.setattr(O, "RUN", 7)
    assert sorted(map(tuple, jobs.outage_impact(spark, root).collect())) == whole != []


def test_counts_before_each_row(spark, monkeypatch):
    monkeypatch.setattr(O, "RUN", 4)
    flags = [k % 3 != 1 for k in range(30)]
    df = spark.createDataFrame([(k, f) for k, f in enumerate(flags)], "k int, f boolean").repartition(5)
    got = {r.k: r.before for r in O.running_count(df, ["k"], "f").collect()}
    assert got == {k: sum(flags[:k]) for k in range(30)}


def test_large_numbers_keep_all_digits(spark):
    values = [v * s for v in (2.0**126, 8.6e37, 1e38, 1.7976931348623157e308, 3.3e99, 123456789e60, 2.0**1000 + 2.0**950) for s in (1, -1)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(2)
    got = df.select("v", P.format_two_decimals(P.F.col("v")).alias("t")).collect()
    assert {r.v: r.t for r in got} == {v: format(v, ",.2f") for v in values}
