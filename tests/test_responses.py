"""Envelope checks, decoding and the latest usable response per request.

All bodies below are made up for the tests.
"""

import pytest

from statpanel.session import run_folder
from statpanel.sources import responses as R
from tests.rows import endpoints, responses, ts

PAGED = '[{"page":1},[{"date":"2020","value":1.5},{"date":"2019","value":null}]]'
PAGED_BAD_DATE = '[{},[{"date":"2020","value":1},{"date":"2019Q1","value":2}]]'
ODATA = '{"value":[{"TimeDim":2019,"NumericValue":70},{"TimeDim":2019,"NumericValue":74},{"TimeDim":2020}]}'
KEYED = '{"values":{"2020":1.5,"2021":"2.5","2022":null,"2023":"n/a","x":3}}'


def _rows(spark, rows):
    return responses(spark, rows)


def test_paged_points_and_bad_date(spark):
    df = _rows(spark, [
        (1, "core", "A", "C1", 0, 200, ts(1), PAGED),
        (2, "core", "A", "C2", 0, 200, ts(1), PAGED_BAD_DATE),
        (3, "core", "A", "C3", 0, 200, ts(1), '[{"page":0},null]'),
        (4, "core", "A", "C4", 0, 200, ts(1), '[{"message":[]}]'),
        (5, "core", "A", "C5", 0, 200, ts(1), '{"value":[]}'),
        (6, "core", "A", "C6", 0, 200, ts(1), '[{"page":1},[{"date":"2020","val'),
        (1, "core", "A", "C1", 0, 200, ts(1), PAGED),
    ])
    got = sorted(tuple(r) for r in R.decode_paged_json(df, endpoints(spark)).collect())
    assert got == [(1, "core", "A", "C1", 0, 2020, 1.5)]


def test_odata_keeps_repeated_years_and_skips_missing_values(spark):
    df = _rows(spark, [
        (1, "health_obs", "A", "H", 0, 200, ts(1), ODATA),
        (2, "health_obs", "A", "H2", 0, 200, ts(1), '{"value":[{"TimeDim":2019.5,"NumericValue":1}]}'),
        (3, "health_obs", "A", "H3", 0, 200, ts(1), '{"value":[{"TimeDim":"x"}]}'),
    ])
    got = sorted(tuple(r)[4:] for r in R.decode_odata_json(df, endpoints(spark)).collect())
    assert got == [(0, 2019, 70.0), (1, 2019, 74.0)]


def test_keyed_skips_bad_entries_one_at_a_time(spark):
    df = _rows(spark, [(1, "fiscal", "A", "F", 0, 200, ts(1), KEYED)])
    got = sorted((r.year, r.value) for r in R.decode_keyed_json(df, endpoints(spark)).collect())
    assert got == [(2020, 1.5), (2021, 2.5)]


def test_keyed_entries_below_a_path(spark):
    df = _rows(spark, [(1, "fiscal", "A", "F", 0, 200, ts(1), '{"values":{"F":{"A":{"2020":1.5,"2021":null}}}}')])
    got = R.decode_keyed_json(df, endpoints(spark), "$.values.F.A").collect()
    assert [(r.year, r.value) for r in got] == [(2020, 1.5)]
    assert R.decode_keyed_json(df, endpoints(spark)).count() == 0


def test_paged_items_without_a_value_on_request(spark):
    df = _rows(spark, [(1, "core", "A", "C1", 0, 200, ts(1), PAGED)])
    got = R.decode_paged_json(df, endpoints(spark), keep_nulls=True).collect()
    assert sorted((r.pos, r.year, r.value) for r in got) == [(0, 2020, 1.5), (1, 2019, None)]


def test_quarantine_reasons_in_order(spark):
    df = _rows(spark, [
        (1, "core", "A", "C", 0, None, ts(1), None),
        (2, "core", "A", "C", 1, 503, ts(2), "<html>busy</html>"),
        (3, "nowhere", "A", "C", 0, 200, ts(1), PAGED),
        (4, "core", "A", "C", 0, 200, ts(1), "   "),
        (5, "core", "A", "C", 0, 200, ts(1), "<html></html>"),
        (6, "core", "A", "C", 0, 200, ts(1), '{"value":[]}'),
        (7, "core", "A", "C", 0, 200, ts(1), PAGED_BAD_DATE),
        (8, "core", "A", "C", 0, 200, ts(1), '[{"page":0},null]'),
        (9, "health_obs", "A", "H", 0, 200, ts(1), '{"value":[{"TimeDim":"2019x","NumericValue":3}]}'),
        (9, "health_obs", "A", "H", 0, 200, ts(1), '{"value":[{"TimeDim":"2019x","NumericValue":3}]}'),
    ])
    got = {r.response_id: r.reason for r in R.quarantine(df, endpoints(spark)).collect()}
    assert got == {
        1: "no_response", 2: "http_error", 3: "unknown_dataset", 4: "empty_body",
        5: "not_json", 6: "wrong_shape", 7: "bad_item", 8: "ok", 9: "bad_item",
    }


def test_latest_usable_response_replaces_and_deletes(spark):
    old = '[{},[{"date":"2019","value":1},{"date":"2020","value":2}]]'
    new = '[{},[{"date":"2020","value":5}]]'
    df = _rows(spark, [
        (1, "core", "A", "C", 0, 200, ts(1), old),
        (2, "core", "A", "C", 0, 200, ts(3), new),
        (3, "core", "A", "C", 0, 200, ts(2), old),      # arrives late, older
        (4, "core", "A", "C", 0, 500, ts(4), None),     # newer but failed
        (5, "core", "A", "C", 0, 200, ts(5), "<html>"),  # newer but unusable
        (6, "core", "B", "C", 0, 200, ts(1), old),
        (7, "core", "B", "C", 0, 200, ts(2), '[{"page":0},null]'),  # newer, empty
        (2, "core", "A", "C", 0, 200, ts(3), new),      # delivered twice
    ])
    got = sorted((r.area_code, r.year, r.value, r.response_id) for r in R.latest_series(df, endpoints(spark)).collect())
    assert got == [("A", 2020, 5.0, 2)]


def test_latest_ties_on_time_break_by_response_id(spark):
    df = _rows(spark, [
        (10, "core", "A", "C", 0, 200, ts(1), '[{},[{"date":"2020","value":1}]]'),
        (11, "core", "A", "C", 0, 200, ts(1), '[{},[{"date":"2020","value":2}]]'),
    ])
    got = [(r.value, r.response_id) for r in R.latest_series(df, endpoints(spark)).collect()]
    assert got == [(2.0, 11)]


def test_odata_items_of_one_year_are_averaged(spark):
    df = _rows(spark, [(1, "health_obs", "A", "H", 0, 200, ts(1), ODATA)])
    got = [(r.year, r.value, r.n_items) for r in R.latest_series(df, endpoints(spark)).collect()]
    assert got == [(2019, 72.0, 2)]


def test_repeated_key_is_valid_and_its_last_value_holds(spark):
    body = '{"values":{"2019":3},"note":1,"note":2,"values":{"2020":1,"2020":4}}'
    df = _rows(spark, [(1, "fiscal", "A", "F", 0, 200, ts(1), body), (2, "fiscal", "B", "F", 0, 200, ts(1), body + " x")])
    assert {r.response_id: r.reason for r in R.quarantine(df, endpoints(spark)).collect()} == {1: "ok", 2: "not_json"}
    assert [(r.response_id, r.year, r.value) for r in R.decode_keyed_json(df, endpoints(spark)).collect()] == [(1, 2020, 4.0)]


def test_stored_check_keeps_bad_bodies_and_decoded_points(spark):
    df = _rows(spark, [
        (1, "core", "A", "C1", 0, 200, ts(1), PAGED), (2, "core", "A", "C2", 0, 200, ts(1), PAGED_BAD_DATE),
    ])
    got = {r.response_id: r for r in R.write_checked(df, endpoints(spark), run_folder(spark, "checked")).collect()}
    assert (got[1].usable, got[1].body, [p.value for p in got[1].points]) == (True, None, [1.5])
    assert (got[2].usable, got[2].body, got[2].points) == (False, PAGED_BAD_DATE, None)


# Made-up bodies with something behind their first value.
@pytest.mark.parametrize("behind", [',"x":1', ',"end":true', "]", "}", ",[]", " 7", ',true],["x"', "//"])
@pytest.mark.parametrize("dataset, body", [
    ("core", '[{},[{"date":"2001","value":1}]]'),
    ("health_obs", '{"value":[{"TimeDim":2001,"NumericValue":1}]}'),
    ("fiscal", '{"values":{"2001":1}}'),
])
def test_a_body_is_one_value_and_nothing_else(spark, dataset, body, behind):
    rows = [(1, dataset, "A", "x", 0, 200, ts(1), body + behind), (2, dataset, "A", "x", 0, 200, ts(1), f" {body}\n")]
    got = R.quarantine(responses(spark, rows), endpoints(spark)).collect()
    assert {r.response_id: r.reason for r in got} == {1: "not_json", 2: "ok"}
