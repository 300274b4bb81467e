"""Estimated cells, breaks of series and the hourly feed, against plain Python. Hand-written rows are made up."""

import itertools
import math
import os
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from statpanel.operators import breaks
from statpanel.operators.estimate import complete_cells
from statpanel.plans import jobs
from statpanel.session import run_folder
from statpanel.streaming.arrivals import watch_arrivals
from tests.compare import rows_of
from tests.conftest import data_root

CELLS = "area_code string, code string, year int, value double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_come_near_known_cells(spark, folder):
    rows = jobs.completed_panel(spark, os.path.join(data_root(), folder)).collect()
    keys, codes = {(r.area_code, r.year) for r in rows}, {r.code for r in rows}
    assert len(rows) == len(keys) * len(codes) == len({(r.area_code, r.year, r.code) for r in rows})
    assert all(math.isfinite(r.estimate) for r in rows)
    known = defaultdict(list)
    for r in rows:
        if r.known is not None:
            known[r.code].append((r.known, r.estimate))
    assert set(known) == codes
    ratios = []
    for cells in known.values():
        middle = statistics.median(k for k, _ in cells)
        if base := sum(abs(k - middle) for k, _ in cells):
            ratios.append(sum(abs(k - e) for k, e in cells) / base)
    assert np.mean(ratios) < 0.3


def test_a_value_never_shows_in_its_own_estimate(spark):
    rng = random.Random(4)
    cells = [(f"a{a}", c, y, rng.uniform(1, 1e6)) for a in range(9) for c in "xyz" for y in range(2000, 2008) if rng.random() < 0.4]
    cells += [("lone", "only", 1990, 5.0), ("lone", "x", 1991, 7.0)]
    estimates = lambda rows: {(r.area_code, r.code, r.year): r.estimate for r in complete_cells(spark.createDataFrame(rows, CELLS)).collect()}
    before = estimates(cells)
    for k in [*rng.sample(range(len(cells)), 6), len(cells) - 1, len(cells) - 2]:
        changed = [(*c[:3], 123.456) if j == k else c for j, c in enumerate(cells)]
        area, code, year, _ = cells[k]
        after = estimates(changed)
        assert after[area, code, year] == before[area, code, year]
    assert complete_cells(spark.createDataFrame([], CELLS)).count() == 0
    assert [r.estimate for r in complete_cells(spark.createDataFrame(cells[:1], CELLS)).collect()] == [0.0]


def test_only_known_values_are_shuffled(spark, capsys):
    cells = [(f"a{a}", c, y, float(a + y)) for a in range(3) for c in "xy" for y in (2000, 2001)]
    complete_cells(spark.createDataFrame(cells, CELLS)).explain()
    made, _, read = capsys.readouterr().out.partition("BroadcastNestedLoopJoin")  # where areas meet codes
    assert "hashpartitioning" in read and "Exchange hashpartitioning" not in made


def best_split(years, values):
    """All splits into stretches of five or more points, by the criterion itself."""
    n, total = len(years), sum(v * v for v in values)
    best = None
    for k in range(n // 5):
        for cuts in itertools.combinations(range(5, n - 4), k):
            ends = [0, *cuts, n]
            if any(b - a < 5 for a, b in zip(ends, ends[1:])):
                continue
            rss = sum(np.sum((values[a:b] - np.polyval(np.polyfit(years[a:b], values[a:b], 1), years[a:b])) ** 2)
                      for a, b in zip(ends, ends[1:]))
            cost = n * math.log(max(rss, 1e-9 * total) / n) + 3 * k * math.log(n)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, list(cuts))
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_a_search_over_all_splits(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(10, 24))
    years = np.sort(rng.choice(40, n, replace=False)).astype(float)
    at = int(rng.integers(5, n - 4))
    values = 100 + 2 * (years - years[0]) + (np.arange(n) >= at) * rng.choice([0, 60, 500]) + rng.normal(0, rng.choice([0, 1, 5]), n)
    cuts = breaks.find_cuts(years, values)
    assert cuts == best_split(years - years.mean(), values) == breaks.find_cuts(years, values * 1e-6)


def test_short_zero_and_exact_series():
    years = np.arange(10.0)
    assert breaks.find_cuts(years[:9], years[:9] ** 3) == breaks.find_cuts(years, years * 0) == breaks.find_cuts(years, 3 * years) == []
    # The point where two lines meet lies on both: the earlier cut counts.
    years = np.arange(20.0)
    assert breaks.find_cuts(years, np.abs(years - 9)) == [9]


def test_breaks_of_landed_series(spark):
    root = os.path.join(data_root(), "sf0.01")
    series = defaultdict(dict)
    for r in jobs.upsert_latest_series(spark, root).collect():
        series[r.dataset, r.area_code, r.code][r.year] = r.value
    found = defaultdict(list)
    for r in jobs.series_breaks(spark, root).orderBy("year").collect():
        found[r.dataset, r.area_code, r.code].append(r)
    assert found and set(found) <= set(series)
    for key in random.Random(1).sample(sorted(series), 400):
        years = np.array(sorted(series[key]), float)
        values = np.array([series[key][y] for y in years])
        cuts = breaks.find_cuts(years, values)
        assert [r.year for r in found[key]] == [years[c] for c in cuts]
        for r, c, low, high in zip(found[key], cuts, [0, *cuts], [*cuts[1:], len(years)]):
            lines = [np.polyfit(years[s] - years[c], values[s], 1) for s in (slice(low, c), slice(c, high))]
            assert (r.slope_before, r.slope_after) == pytest.approx((lines[0][0], lines[1][0]), rel=1e-6, abs=1e-9)
            assert r.jump == pytest.approx(lines[1][1] - lines[0][1], rel=1e-6, abs=1e-6)


def test_a_stopped_feed_goes_on(spark):
    root = os.path.join(data_root(), "odd")
    log, landed = jobs._t(spark, root, "landing_log"), jobs._responses(spark, root)
    work = run_folder(spark, "feed")
    args = (spark, f"{work}/log", landed, f"{work}/store", f"{work}/checkpoint", 2)
    parts = log.randomSplit([0.5, 0.3, 0.2], seed=3)
    parts[0].repartition(5).write.mode("append").parquet(f"{work}/log")
    first = watch_arrivals(*args).agg({"n_deliveries": "sum"}).first()[0]
    for part in parts[1:]:
        part.repartition(2).write.mode("append").parquet(f"{work}/log")
    last = watch_arrivals(*args)
    assert 0 < first < last.agg({"n_deliveries": "sum"}).first()[0]
    assert rows_of(last) == rows_of(jobs.arrivals_by_hour(spark, root)) == rows_of(watch_arrivals(*args))
