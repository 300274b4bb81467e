"""Validation and profiling on a hand-written one-area panel (values made up)."""

import math

import pytest

from statpanel.operators import ordering as O
from statpanel.operators import profile as P
from statpanel.operators import reshape as S
from statpanel.operators import validate as V

NAN = float("nan")
ROWS = [
    ("X", 1949, -1.0, 1.0, None, None),
    ("X", 2000, 100.0, 2.0, 100.0, None),
    ("X", 2001, 200000000.0, 3.0, 101.0, None),
    ("X", 2002, 200000001.0, 10.0, 0.0, 7.5),
    ("X", 2026, 300.0, None, NAN, None),
]
SCHEMA = "area_code string, year int, total_population double, gdp_per_capita_usd double, literacy_rate double, poverty_national double"
RULES = [
    V.Rule("negative_population", "total_population", 0.0, None, "issue"),
    V.Rule("high_population", "total_population", None, 200000000.0, "warning"),
    V.Rule("negative_gdp_per_capita", "gdp_per_capita_usd", 0.0, None, "issue"),
    V.Rule("literacy_range", "literacy_rate", 0.0, 100.0, "issue"),
    V.Rule("absent", "dwelling_rooms", 0.0, 1.0, "warning"),
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicate_keys(panel):
    assert V.check_duplicate_keys(panel).count() == 0
    twice = panel.unionByName(panel.limit(1))
    r = V.check_duplicate_keys(twice).collect()
    assert [(x.rule, x.severity, x.n_bad, x.n_rows) for x in r] == [("duplicate_keys", "issue", 1, 2)]


def test_bounds_sparsity_rules(panel):
    b = sorted((r.rule, r.observed) for r in V.check_period_bounds(panel).collect())
    assert b == [("year_high", 2026), ("year_low", 1949)]
    s = [(r.column_name, r.null_pct, r.n_bad) for r in V.check_sparse_columns(panel).collect()]
    assert s == [("poverty_national", 80.0, 4)]
    rules = sorted((r.rule, r.severity, r.n_bad) for r in V.check_value_rules(panel, RULES).collect())
    assert rules == [
        ("high_population", "warning", 1),
        ("literacy_range", "issue", 1),
        ("negative_population", "issue", 1),
    ]
    rep = V.validation_report(panel, RULES).collect()[0]
    assert (rep.total_rows, rep.total_columns, rep.min_year, rep.max_year, rep.issues, rep.warnings) == (
        5, 6, 1949, 2026, 2, 4)


def test_tiers_with_exact_boundaries(panel):
    t = {r.column_name: r.tier for r in P.completeness_tiers(panel, ("area_code",)).collect()}
    assert t == {
        "area_code": "OK", "year": "OK", "total_population": "OK",
        "gdp_per_capita_usd": "LOW", "literacy_rate": "LOW", "poverty_national": "VERY LOW",
    }


def test_series_summary_and_statistics(panel):
    s = {r.indicator: r for r in P.series_summary(panel, ("area_code",)).collect()}
    g = s["gdp_per_capita_usd"]
    assert (g.min_year, g.max_year, g["count"], g.latest_value) == (1949, 2002, 4, 10.0)
    st = {r.column_name: r for r in P.summary_statistics(panel, ("area_code",)).collect()}
    g = st["gdp_per_capita_usd"]
    assert (g["count"], g.mean, g.std, g.min, g.p25, g.p50, g.p75, g.max) == (4, 4.0, 4.0825, 1.0, 1.75, 2.5, 4.75, 10.0)
    p = st["poverty_national"]
    assert p["count"] == 1 and p.std is None


def test_sql_schema_product_and_snapshot(panel):
    n = {r.column_name: r.nullable for r in P.infer_sql_schema(panel).collect()}
    assert n["year"] == "NOT NULL" and n["total_population"] == "NOT NULL"
    assert n["literacy_rate"] == "NULL" and n["gdp_per_capita_usd"] == "NULL"
    prod = [r.total for r in S.derive_product(panel, "total", "total_population", "gdp_per_capita_usd").orderBy("year").collect()]
    assert prod == [-1.0, 200.0, 600000000.0, 2000000010.0, None]
    snap = [(r.year, r.indicator, r.value, r.formatted) for r in P.latest_snapshot(panel).collect()]
    assert snap == [(2026, "total_population", 300.0, "300.00")]


def test_latest_rows_keep_ties(panel, spark):
    extra = spark.createDataFrame([("X", 2026, 1.0, None, None, None)], SCHEMA)
    rows = O.latest_period_rows(panel.unionByName(extra)).collect()
    assert sorted(r.total_population for r in rows) == [1.0, 300.0]
    rep = {r.column_name: r for r in P.summary_report(panel.unionByName(extra)).collect()}
    assert rep["total_population"].latest_value == "1.00"
    assert rep["literacy_rate"].latest_value is None
    assert math.isclose(rep["gdp_per_capita_usd"].non_null_pct, 66.7)


def test_data_dictionary_rounding_and_empty_table(panel, spark):
    d = {r.column_name: r for r in P.data_dictionary(panel).collect()}
    assert (d["poverty_national"].null_pct, d["poverty_national"].non_null_pct) == (80.0, 20.0)
    assert d["year"].dtype == "int" and d["area_code"].description == ""
    empty = P.data_dictionary(panel.limit(0)).collect()
    assert {r.null_pct for r in empty} == {0.0}
