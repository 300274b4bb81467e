"""Queries without SQL, checked against plain Python over the same tables."""

import math
import os
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import pytest

from statpanel.plans import jobs
from tests.conftest import data_root

YB = [
    "population_total", "population_female_pct", "age_0_14_pct", "age_15_64_pct",
    "age_65_plus_pct", "urban_population_pct", "gdp_per_capita_usd", "literacy_rate",
    "unemployment_rate", "electricity_access_pct", "net_migration",
]


def _frame(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def _nulls_last_key(row):
    return tuple((v is None or (isinstance(v, float) and math.isnan(v)), v if v == v else None) for v in row)


def _latest_rows(yb):
    out = {}
    for area, g in yb.groupby("area_code"):
        top = g[g.year == g.year.max()]
        rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in top[YB].itertuples(index=False)]
        out[area] = (int(g.year.max()), min(rows, key=_nulls_last_key))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_snapshot_and_report(spark, folder):
    yb = _frame(folder, "yearbook_wide")
    latest = _latest_rows(yb)
    want = Counter()
    for area, (year, row) in latest.items():
        for name, v in zip(YB, row):
            if v is not None:
                want[(area, year, name, float(v), format(v, ",.2f"))] += 1
    got = Counter(tuple(r) for r in jobs.latest_snapshot(spark, os.path.join(data_root(), folder)).collect())
    assert got == want
    rep = {(r.area_code, r.column_name): r for r in jobs.summary_report(spark, os.path.join(data_root(), folder)).collect()}
    for area, g in yb.groupby("area_code"):
        year, row = latest[area]
        for name, v in zip(YB, row):
            r = rep[(area, name)]
            share = g[name].notna().sum() / len(g) * 100
            assert r.latest_year == year
            assert r.non_null_pct == round(share * 10) / 10 or math.isclose(r.non_null_pct, round(share, 1))
            assert r.latest_value == (None if v is None else format(v, ",.2f"))


class _Anchors(HTMLParser):
    """Reference anchor reader on the standard-library HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links, self.open, self.skip = [], None, 0

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.skip += 1
        if tag == "a" and not self.skip:
            href = dict(attrs).get("href")
            self.open = [href, []] if href is not None else None

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip -= 1
        if tag == "a" and self.open is not None:
            self.links.append((self.open[0], "".join(t.strip() for t in self.open[1])))
            self.open = None

    def handle_data(self, data):
        if self.open is not None and not self.skip:
            self.open[1].append(data)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_an_html_parser(spark, folder):
    pages = _frame(folder, "office_pages")
    want = Counter()
    for r in pages.itertuples():
        if r.status != 200 or r.html is None:
            continue
        p = _Anchors()
        p.feed(r.html)
        for i, (href, text) in enumerate(p.links):
            want[(int(r.page_id), i, href, text)] += 1
    got = Counter(tuple(x) for x in jobs.extract_links(spark, os.path.join(data_root(), folder)).collect())
    assert got == want


def test_approx_quartiles_are_within_rank_bounds(spark):
    root = os.path.join(data_root(), "sf0.01")
    yb = _frame("sf0.01", "yearbook_wide")
    for r in jobs.approx_summary_statistics(spark, root).collect():
        vals = sorted(v for v in yb[r.column_name].astype(float) if not math.isnan(v))
        n = len(vals)
        assert r["count"] == n
        assert math.isclose(r.mean, sum(vals) / n, rel_tol=1e-9)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


KEYWORDS = ("excel", "download", "pdf", "statist", "household", "population", "census", "survey", "data", "table")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_matches_an_html_parser(spark, folder):
    pages = _frame(folder, "office_pages")
    want = Counter()
    for r in pages.itertuples():
        if r.status != 200 or r.html is None:
            continue
        p = _Anchors()
        p.feed(r.html)
        for i, (href, text) in enumerate(p.links):
            if any(k in href.lower() or k in text.lower() for k in KEYWORDS):
                url = href if href.startswith("http") else r.site + href
                want[(int(r.page_id), i, text, url)] += 1
    got = Counter(tuple(x) for x in jobs.harvest_office_links(spark, os.path.join(data_root(), folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_dump_loads_the_table_in_key_order(spark, folder):
    import sqlite3

    root = os.path.join(data_root(), folder)
    lines = [r.line for r in jobs.write_sql_dump(spark, root).orderBy("line_no").collect()]
    assert lines[0].startswith("--") and any(x.startswith('CREATE TABLE "yearbook"') for x in lines)
    con = sqlite3.connect(":memory:")
    con.executescript("\n".join(lines))
    loaded = con.execute('SELECT * FROM "yearbook" ORDER BY id').fetchall()
    want = [tuple(r)[1:] for r in jobs.sort_panel(spark, root).orderBy("position").collect()]
    assert [x[0] for x in loaded] == list(range(1, len(want) + 1))
    assert [tuple(x[1:]) for x in loaded] == want
