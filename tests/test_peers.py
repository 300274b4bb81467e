"""Nearest areas against a comparison of all pairs. Hand-written rows are made up."""

import os
from collections import defaultdict

import numpy as np
import pytest

from statpanel.operators import peers
from statpanel.plans import jobs
from tests.conftest import data_root


def nearest(vectors, count=5, shared=4):
    """(area, peer, distance) of the nearest others, one area at a time."""
    codes = sorted(vectors, key=str.encode)
    points = np.array([vectors[c] for c in codes], float)
    out = {}
    for code, point in vectors.items():
        gap = points - np.array(point, float)
        n = (~np.isnan(gap)).sum(axis=1)
        far = np.sqrt(np.nansum(gap**2, axis=1) / np.maximum(n, 1))
        rows = sorted((far[k], k) for k, c in enumerate(codes) if c != code and n[k] >= shared)
        out |= {(code, codes[k]): d for d, k in rows[:count]}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peers_of_landed_areas(spark, folder):
    root = os.path.join(data_root(), folder)
    last = defaultdict(dict)
    for r in jobs.upsert_latest_series(spark, root).where("dataset = 'core'").orderBy("year").collect():
        last[r.area_code][r.code] = r.value
    table = np.array([[v.get(c, np.nan) for c in jobs.PEER_FEATURES] for v in last.values()])
    spread = np.nanstd(table, axis=0)
    vectors = dict(zip(last, (table - np.nanmean(table, axis=0)) / np.where(spread > 0, spread, 1)))
    want = nearest(vectors)
    got = {(r.area_code, r.peer_code): r.distance for r in jobs.similar_areas(spark, root).collect()}
    assert want and got == pytest.approx(want)


def test_most_peers_are_found_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(peers, "CELL", 100)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 6))
    points[rng.random(points.shape) < 0.05] = np.nan
    points[:400] = 1.0  # one large group of equal areas
    vectors = {f"a{k}": p.tolist() for k, p in enumerate(points)}
    want = nearest(vectors)
    df = spark.createDataFrame(list(vectors.items()), "area_code string, v array<double>").repartition(4)
    got = {(r.area_code, r.peer_code): r.distance for r in peers.similar_areas(df).collect()}
    assert len(got) == len(want)
    assert sum(k in want for k in got) > 0.95 * len(want)
    assert all(got[k] == pytest.approx(want[k]) for k in got if k in want)


def test_constant_and_missing_features(spark):
    rows = [(a, c, 2000 + y, 1.0 * k * y if c != "d" else 7.0) for k, a in enumerate("xyz", 1) for c in "abcd" for y in (1, 2)]
    rows += [("lone", "a", 2000, 5.0), ("other", "unknown", 2000, 5.0)]
    series = spark.createDataFrame(rows, "area_code string, code string, year int, value double")
    got = peers.similar_areas(peers.standardised(series, "abcde")).orderBy("area_code", "distance").collect()
    assert [(r.area_code, r.peer_code) for r in got] == [("x", "y"), ("x", "z"), ("y", "x"), ("y", "z"), ("z", "y"), ("z", "x")]
    assert peers.similar_areas(peers.standardised(series.limit(0), "abcde")).count() == 0
