"""Distinct counts over spans of days against exact ones. Hand-written rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statpanel.operators import reach
from statpanel.plans import jobs
from statpanel.session import run_folder
from tests.conftest import data_root
from tests.rows import responses, ts

SPANS = (7, 30, 365)


def exact(rows, spans):
    """(day, span): (requests, areas) by walking over all responses."""
    good = [(r.fetched_at.date(), (r.dataset, r.area_code, r.code)) for r in rows if r.status == 200]
    first, last = min(good)[0], max(good)[0]
    out = {}
    for k in range((last - first).days + 1):
        day = first + dt.timedelta(days=k)
        for span in spans:
            seen = {q for d, q in good if 0 <= (day - d).days < span}
            out[day, span] = (len(seen), len({a for _, a, _ in seen}))
    return out


def near(got, want):
    assert set(got) == set(want)
    for key, pair in want.items():
        for have, true in zip(got[key], pair):
            assert abs(have - true) <= (2 if true < 40 else 0.05 * true), (key, have, true)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_are_near_exact_ones(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = jobs._responses(spark, root).drop("body").collect()
    got = {(r.day, r.span_days): (r.n_requests, r.n_areas) for r in jobs.refresh_reach(spark, root).collect()}
    near(got, exact(rows, SPANS))


def test_days_are_added_one_by_one_and_twice(spark):
    rows = [(k, "core", f"A{k % 5}", f"C{k % 3}", 0, 200 if k % 4 else 503, ts(1 + k * k % 28), None) for k in range(25)]
    landed, store = responses(spark, rows), run_folder(spark, "days")
    for days in ((1, 9), (9, 29), (5, 12)):
        reach.add_refreshes(landed.filter(F.dayofmonth("fetched_at").between(*days)), store)
    spans = (1, 2, 3, 6, 8, 100)
    got = {(r.day, r.span_days): (r.n_requests, r.n_areas) for r in reach.refresh_reach(spark, store, spans).collect()}
    assert got == exact(landed.collect(), spans)
    none = run_folder(spark, "none")
    reach.add_refreshes(landed.filter("status = 1"), none)
    assert reach.refresh_reach(spark, none, spans).count() == 0
