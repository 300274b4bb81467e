"""Panels for prediction, the population forecast, and series listed without values."""

import math
import os
import statistics

from statpanel.operators import outlook as W
from statpanel.operators.validate import Rule
from statpanel.plans import jobs, stages
from statpanel.session import run_folder
from tests.conftest import data_root
from tests.rows import endpoints, responses, ts

SCHEMA = "area_code string, year int, pop double"


def test_gaps_lie_on_the_line_between_plausible_values(spark):
    rows = [
        ("A", 2000, 10.0), ("A", 2000, 10.0), ("A", 2000, 20.0), ("A", 2002, -5.0), ("A", 2004, 27.0),
        ("A", 2005, float("nan")), ("A", 1949, 3.0), ("B", 2001, None), ("B", 2003, float("inf")),
    ]
    rules = [Rule("negative", "pop", 0.0, None, "issue"), Rule("other", "POP", 0.0, 1.0, "issue")]
    got = W.prediction_panel(spark.createDataFrame(rows, SCHEMA), rules)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", 2000, 15.0, 0), ("A", 2001, 18.0, 1), ("A", 2002, 21.0, 1), ("A", 2003, 24.0, 1), ("A", 2004, 27.0, 0),
        ("A", 2005, None, 0), ("B", 2001, None, 0), ("B", 2002, None, 0), ("B", 2003, None, 0),
    ]
    assert W.prediction_panel(spark.createDataFrame([], SCHEMA), rules).count() == 0


def test_forecast_follows_growth_despite_typos_and_ignores_the_future(spark):
    grown = [("A", y, 1000 * 1.02 ** (y - 2000)) for y in range(2000, 2022)]
    grown[18] = ("A", 2018, 1e6)
    short = [("B", y, 5.0) for y in range(2012, 2021)]
    empty = [("C", y, 0.0) for y in range(2000, 2021)]
    wild = [("D", y, 1e300 if y % 2 else 1e-300) for y in range(2000, 2021)]
    known = spark.createDataFrame(grown + short + empty + wild, SCHEMA)
    got = {(r.area_code, r.year): (r.forecast, r.actual) for r in W.forecast_growth(known, "pop", 2020).collect()}
    assert set(got) == {(a, y) for a in "ACD" for y in range(2021, 2026)}
    assert all(math.isclose(got["A", y][0], 1000 * 1.02 ** (y - 2000), rel_tol=1e-6) for y in range(2021, 2026))
    assert math.isclose(got["A", 2021][1], grown[21][2]) and got["A", 2022][1] is None
    assert all(0 < f < math.inf for f, _ in got.values())
    past = W.forecast_growth(known.filter("year <= 2020"), "pop", 2020).collect()
    assert {(r.area_code, r.year): r.forecast for r in past} == {k: f for k, (f, _) in got.items()}


def test_forecast_beats_repeating_the_last_value(spark):
    for folder in ("sf0.01", "sf0.1", "odd"):
        root = os.path.join(data_root(), folder)
        panel = jobs._yearbook(spark, root).select("area_code", "year", "population_total")
        known = W.known_values(panel, jobs._rules(spark, root), 1950, 2025).filter("population_total is not null")
        last = {r.area_code: r.population_total for r in known.filter("year <= 2020").orderBy("year").collect()}
        rows = [r for r in jobs.forecast_population(spark, root).collect() if r.actual]
        errors = [abs(r.forecast - r.actual) / r.actual for r in rows]
        repeated = [abs(last[r.area_code] - r.actual) / r.actual for r in rows]
        assert statistics.median(errors) < statistics.median(repeated)


def test_series_without_values_keep_their_row_and_column(spark):
    def body(*items):  # made up for the test
        return '[{"page":1},[' + ",".join(f'{{"date":"{y}","value":{v}}}' for y, v in items) + "]]"

    landed = responses(spark, [
        (1, "core", "A", "C1", 0, 200, ts(1), body((2020, 1.5), (2019, "null"), (2020, 2.5))),
        (2, "core", "A", "C2", 0, 200, ts(1), body((2018, "null"), (2017, "null"))),
        (3, "core", "A", "C3", 0, 200, ts(1), body((2018, 1))),
        (4, "core", "A", "C3", 0, 200, ts(2), body()),
        (5, "core", "A", "C9", 0, 200, ts(2), body((2018, 1))),
    ])
    catalog = spark.createDataFrame(
        [("core", f"C{i}", f"n{i}", i) for i in (1, 2, 3)], "dataset string, code string, name string, position int"
    )
    root = run_folder(spark, "coverage")
    got = stages.write_coverage(spark, landed, endpoints(spark), catalog, root)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("core", "A", "C1", "n1", 2019, 2020, 2, 1), ("core", "A", "C2", "n2", 2017, 2018, 2, 0),
    ]
    wide = spark.read.parquet(f"{root}/raw/core")
    assert wide.columns == ["area_code", "year", "n1", "n2"]
    assert [tuple(r) for r in wide.collect()] == [("A", 2020, 2.0, None)]
