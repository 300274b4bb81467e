"""Populations that add up, against iterative fitting in plain Python. Hand-written rows are made up."""

import os
from collections import defaultdict

import pytest

from statpanel.operators import hierarchy as T
from statpanel.plans import jobs
from tests.conftest import data_root

GROUPS = {"young": "Y", "old": "O"}


def filled(points, years):
    """Values for all years: on lines between known ones, the nearest outside."""
    known = sorted((y, v) for y, v in points.items() if v > 0)
    out = []
    for year in years:
        a = max((p for p in known if p[0] <= year), default=None)
        b = min((p for p in known if p[0] >= year), default=None)
        a, b = a or b, b or a
        out.append(a[1] if a[0] == b[0] else a[1] + (b[1] - a[1]) * (year - a[0]) / (b[0] - a[0]))
    return out


def expected(series, parents, root, population, shares, first, last):
    """Row by row: populations from below, shares from above, then alternate scaling of rows and groups."""
    years = range(first, last + 1)
    data = defaultdict(dict)
    for area, code, year, value in series:
        data[area, code][year] = value
    have = {k: filled(v, years) for k, v in data.items() if any(x > 0 for x in v.values())}
    children = defaultdict(list)
    for area, parent in parents.items():
        if area != root:
            children[parent].append(area)

    def people(area):
        if (area, population) in have:
            return have[area, population]
        below = [p for c in children[area] if (p := people(c))]
        return [sum(x) for x in zip(*below)] if below else None

    out = {}

    def down(area, groups, used):
        for k, year in enumerate(years):
            for g, name in enumerate(shares):
                out[area, year, name] = groups[g][k]
        kids = [c for c in children[area] if people(c)]
        if not kids:
            return
        own = {c: [have[c, s] for s in shares.values()] if all((c, s) in have for s in shares.values()) else used for c in kids}
        result = {c: [[0.0] * len(years) for _ in shares] for c in kids}
        for k in range(len(years)):
            total, size = sum(g[k] for g in groups), sum(people(c)[k] for c in kids)
            cells = {c: [people(c)[k] * s[k] for s in own[c]] for c in kids}
            for _ in range(300):
                for c in kids:
                    f = total * people(c)[k] / size / sum(cells[c])
                    cells[c] = [x * f for x in cells[c]]
                sums = [sum(cells[c][g] for c in kids) for g in range(len(shares))]
                cells = {c: [x * groups[g][k] / sums[g] for g, x in enumerate(cells[c])] for c in kids}
            for c in kids:
                for g, x in enumerate(cells[c]):
                    result[c][g][k] = x
        for c in kids:
            down(c, result[c], own[c])

    top = [have.get((root, s)) for s in shares.values()]
    if all(top) and people(root):
        whole = [sum(x) for x in zip(*top)]
        down(root, [[p * s / w for p, s, w in zip(people(root), t, whole)] for t in top], top)
    return out


def check(got, want):
    have = {(r.area_code, r.year, r.group): r.people for r in got.collect()}
    assert set(have) == set(want)
    for key, value in want.items():
        assert have[key] == pytest.approx(value, rel=1e-8), key


SERIES = [
    ("N", "P", 2000, 1000.0), ("N", "P", 2003, 1300.0), ("N", "Y", 2001, 30.0), ("N", "O", 2001, 60.0),
    ("A", "P", 2001, 300.0), ("A", "P", 2002, -5.0), ("A", "Y", 2000, 80.0), ("A", "O", 2000, 20.0), ("A", "O", 2003, 50.0),
    ("B", "P", 2002, 200.0), ("B", "Y", 2002, 10.0), ("B", "O", 2002, 0.0),
    ("C1", "P", 2000, 10.0), ("C2", "P", 2000, 30.0), ("C2", "Y", 2000, 1.0), ("C2", "O", 2000, 99.0),
    ("lost", "P", 2000, 10.0),
]
AREAS = [
    (1, "N", None), (2, "A", "lost"), (3, "A", "N"), (4, "B", "N"), (5, "C", "N"), (6, "C1", "C"), (7, "C2", "C"),
    (8, "D", "N"), (9, "D1", "D"), (10, "lost", "nowhere"),
]


def test_groups_add_up_over_the_tree(spark):
    series = spark.createDataFrame(SERIES, "area_code string, code string, year int, value double")
    areas = spark.createDataFrame(AREAS, "area_id long, area_code string, parent_code string")
    parents = {code: parent for _, code, parent in AREAS}
    got = T.reconcile_groups(series, areas, "N", "P", GROUPS, 1999, 2004)
    want = expected(SERIES, parents, "N", "P", GROUPS, 1999, 2004)
    assert {k[0] for k in want} == {"N", "A", "B", "C", "C1", "C2"}
    check(got, want)
    assert T.reconcile_groups(series, areas, "A", "P", {"x": "missing"}, 2000, 2001).count() == 0
    assert T.reconcile_groups(series, areas, "none", "P", GROUPS, 2000, 2001).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_populations_match(spark, folder):
    root = os.path.join(data_root(), folder)
    series = [(r.area_code, r.code, r.year, r.value) for r in jobs.upsert_latest_series(spark, root).where("dataset = 'core'").collect()]
    areas = sorted((r.area_id, r.area_code, r.parent_code) for r in jobs._t(spark, root, "areas").collect())
    want = expected(series, {code: parent for _, code, parent in areas}, "NX", "DM.PPL.ALL", jobs.AGE_SHARES, 1960, 2025)
    assert want
    check(jobs.reconciled_population(spark, root).withColumnRenamed("age_group", "group"), want)
