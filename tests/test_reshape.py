"""Renames, column de-duplication, merges, casts and the numbered sort."""

import sqlite3

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statpanel.operators import ordering as O
from statpanel.operators import reshape as S
from statpanel.sinks import files as K


def test_renames_apply_at_once_and_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert S.rename_columns(df, {"a": "b", "b": "c", "c": "d", "zz": "y"}).columns == ["b", "c", "d"]
    with pytest.raises(ValueError):
        S.rename_columns(df, {"a": "c"})
    kept = S.rename_columns(df, {"a": "c"}, on_conflict="keep_first")
    assert kept.columns == ["c", "b"] and kept.collect()[0] == (1, 2)


def test_dedupe_keeps_first_of_each_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "k int, x int, y int, z int").toDF("k", "x", "y", "x")
    out = S.dedupe_columns(df)
    assert out.columns == ["k", "x", "y"] and tuple(out.collect()[0]) == (1, 2, 3)


def test_merge_suffixes_against_accumulated_result(spark):
    a = spark.createDataFrame([("A", 1, 1.0)], "area_code string, year int, x double")
    b = spark.createDataFrame([("A", 1, 2.0), ("B", 2, 3.0)], "area_code string, year int, x double")
    c = spark.createDataFrame([("A", 1, 4.0)], "area_code string, year int, x double")
    nokey = spark.createDataFrame([(9.0,)], "x double")
    out = S.merge_sources(a, [(b, "_b"), (c, "_c"), (nokey, "_n")])
    assert out.columns == ["area_code", "year", "x", "x_b", "x_c"]
    assert sorted(tuple(r) for r in out.collect()) == [("A", 1, 1.0, 2.0, 4.0), ("B", 2, None, 3.0, None)]


def test_cast_period_truncates_and_fails_on_bad_text(spark):
    df = spark.createDataFrame([("A", "1998.0"), ("B", "1998.7"), ("C", "-3.5")], "area_code string, year string")
    assert [r.year for r in S.cast_period(df).orderBy("area_code").collect()] == [1998, 1998, -3]
    bad = spark.createDataFrame([("A", "19x8")], "area_code string, year string")
    with pytest.raises(PySparkException):
        S.cast_period(bad).collect()


def test_sort_positions_and_sql_dump_loads(spark, tmp_path):
    rows = [("B", 2001, 1.0), ("A", 2000, None), ("A", 2000, 2.0), ("O'Neil, \"x\"", None, 3.5e7), ("A", 2000, 2.0)]
    df = spark.createDataFrame(rows, "area_code string, year int, v double").repartition(3)
    got = [(r.position, r.area_code, r.year, r.v) for r in O.sort_panel(df).orderBy("position").collect()]
    assert got == [
        (1, "A", 2000, 2.0), (2, "A", 2000, 2.0), (3, "A", 2000, None),
        (4, "B", 2001, 1.0), (5, "O'Neil, \"x\"", None, 3.5e7),
    ]
    lines = K.write_sql_dump(df, str(tmp_path / "dump"), "t", source="test", run_stamp="now")
    script = "\n".join(r.line for r in lines.orderBy("line_no").collect())
    con = sqlite3.connect(":memory:")
    con.executescript(script)
    loaded = con.execute('SELECT id, area_code, year, v FROM "t" ORDER BY id').fetchall()
    assert [tuple(x[1:]) for x in loaded] == [g[1:] for g in got]
    assert [x[0] for x in loaded] == [1, 2, 3, 4, 5]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [(" lead", 1, float("nan")), ('q"uote, comma', 2, 1.5), (None, 3, None)]
    df = spark.createDataFrame(rows, "a string, y int, v double")
    K.write_csv(df, str(tmp_path / "c"))
    back = K.read_csv_table(spark, str(tmp_path / "c"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.y) == [(" lead", 1, None), ('q"uote, comma', 2, 1.5), (None, 3, None)]


def test_align_is_one_shuffle_and_rejects_repeats(spark, capsys):
    obs = spark.createDataFrame(
        [("A", 1, "x", 1.0), ("A", 1, "y", 2.0), ("B", 1, "y", None)],
        "area_code string, year int, indicator string, value double",
    )
    wide = S.align_series(obs, ["y", "x", "z"])
    wide.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert wide.columns == ["area_code", "year", "y", "x", "z"]
    assert [tuple(r) for r in wide.collect()] == [("A", 1, 2.0, 1.0, None)]
    twice = obs.unionByName(obs.limit(1))
    with pytest.raises(PySparkException):
        S.align_series(twice.filter(F.col("indicator") == "x"), ["x"]).collect()


def test_no_task_holds_wide_rows_before_the_shuffle(spark, capsys):
    obs = spark.createDataFrame(
        [("A", 1, "x", 1.0), ("A", 1, "x", 2.0), ("A", 2, "y", 3.0)], "area_code string, year int, indicator string, value double"
    )
    wide = S.align_series(obs, ["x", "y"], unique=False)
    wide.explain()
    made, _, read = capsys.readouterr().out.partition("Exchange hashpartitioning")
    assert "Aggregate" in made and "Aggregate" not in read
    assert sorted(tuple(r) for r in wide.collect()) == [("A", 1, 1.5, None), ("A", 2, None, 3.0)]


def test_read_table_infers_types_without_a_schema(spark, tmp_path):
    rows = [("A", "1", "2.5", "x"), ("B", "NA", "NaN", ""), ("C", "3", "4", "y")]
    df = spark.createDataFrame(rows, "k string, i string, d string, s string")
    K.write_csv(df, str(tmp_path / "t"))
    from statpanel.sources.tables import read_table

    back = read_table(spark, str(tmp_path / "t"))
    assert back.dtypes == [("k", "string"), ("i", "int"), ("d", "double"), ("s", "string")]
    assert sorted(back.collect()) == [("A", 1, 2.5, "x"), ("B", None, None, None), ("C", 3, 4.0, "y")]


def test_sql_inserts_read_back_to_the_rows(spark):
    import math
    import os

    from statpanel.functions.columns import nan_to_null
    from statpanel.plans import jobs
    from tests.conftest import data_root

    root = os.path.join(data_root(), "odd")
    stmts = [r.stmt for r in jobs.sql_inserts(spark, root).collect()]
    yb = nan_to_null(jobs._yearbook(spark, root))
    con = sqlite3.connect(":memory:")
    con.execute('CREATE TABLE "yearbook" (' + ", ".join(f'"{c}"' for c in yb.columns) + ")")
    for s in stmts:
        con.execute(s)
    got = sorted(con.execute('SELECT * FROM "yearbook"').fetchall(), key=repr)
    want = sorted((tuple(r) for r in yb.collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or (isinstance(a, float) and math.isclose(a, b)) for a, b in zip(g, w))


def test_rollup_sums_children_and_keeps_the_parent_value(spark):
    # Made-up areas and counts.
    areas = spark.createDataFrame(
        [("N", None, "nation"), ("P1", "N", "province"), ("P2", "N", "province"), ("C1", "P1", "county")],
        "area_code string, parent_code string, level string",
    )
    obs = spark.createDataFrame(
        [("N", 2000, "pop", 10.0), ("P1", 2000, "pop", 6.0), ("P2", 2000, "pop", 3.0),
         ("C1", 2000, "pop", 5.0), ("P2", 2001, "pop", None)],
        "area_code string, year int, indicator string, value double",
    )
    got = sorted(tuple(r) for r in S.rollup_to_parents(obs, areas).collect())
    assert got == [
        ("N", "province", 2000, "pop", 9.0, 2, 10.0, 1.0),
        ("P1", "county", 2000, "pop", 5.0, 1, 6.0, 1.0),
    ]


def test_texts_that_look_missing_survive_a_csv_folder(spark, tmp_path):
    rows = [("NA", 2000, 1.5), ("NaN", 2001, None), (" a, \"b\"\n", 2002, float("nan"))]
    df = spark.createDataFrame(rows, "area_code string, year int, v double")
    K.write_csv(df, str(tmp_path / "c"))
    back = K.read_csv_table(spark, str(tmp_path / "c"), df.schema, missing_tokens=[""])
    assert sorted(map(tuple, back.collect())) == sorted((a, y, v if v == v else None) for a, y, v in rows)
    lenient = K.read_csv_table(spark, str(tmp_path / "c"), df.schema)
    assert lenient.where("area_code is null").count() == 2
