"""Retry rounds, the spine fallback and stage restarts. Rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statpanel.operators import requests as Q
from statpanel.plans import jobs
from statpanel.plans import stages as G
from statpanel.session import run_folder
from tests.conftest import data_root
from tests.rows import responses, ts


def test_retry_rounds_until_nothing_is_due(spark):
    landed = responses(spark, [
        (1, "core", "A", "C", 0, 429, ts(1), '{"error":"slow down"}'),
        (2, "core", "B", "C", 0, None, ts(1), None),
        (3, "core", "C", "C", 0, 404, ts(1), None),
        (4, "core", "D", "C", 3, 503, ts(1), None),
    ])
    plan = {r.area_code: r for r in Q.retry_schedule(landed).collect()}
    assert set(plan) == {"A", "B", "D"}
    assert (plan["D"].next_attempt, plan["D"].min_delay_s, plan["D"].max_delay_s) == (4, 8.0, 12.0)
    assert plan["A"].not_before == ts(1) + dt.timedelta(seconds=1)

    def land(p):
        # A made-up fetcher: area A keeps failing, the others succeed.
        status = F.when(F.col("area_code") == "A", F.lit(503)).otherwise(F.lit(200))
        return p.select(
            (F.lit(100) + F.col("next_attempt") * 10 + F.ascii("area_code")).cast("long").alias("response_id"),
            "dataset", "area_code", "code",
            F.col("next_attempt").alias("attempt"), status.alias("status"),
            F.col("not_before").alias("fetched_at"), F.lit('[{},[]]').alias("body"),
        )

    done = Q.retry_rounds(landed, land)
    assert Q.retry_schedule(done).count() == 0
    last_a = done.filter("area_code = 'A'").agg(F.max("attempt")).first()[0]
    assert last_a == 4


def test_spine_is_the_base_without_the_main_source(spark):
    root = os.path.join(data_root(), "sf0.01")
    survey = jobs._t(spark, root, "survey_wide")
    areas = jobs._t(spark, root, "areas")
    panel = G.all_years_panel([("survey_wide", survey)], areas)
    n_areas = areas.count()
    assert panel.filter(F.col("year").between(1960, 2024)).select("area_code", "year").distinct().count() >= n_areas * 65
    # Without output per head nothing is derived.
    assert "total_population" in panel.columns and "total_gdp_usd" not in panel.columns


def test_full_run_stages_alone_and_restarted(spark):
    root = os.path.join(data_root(), "sf0.01")
    args = (
        spark, jobs._responses(spark, root), jobs._t(spark, root, "source_endpoints"),
        jobs._t(spark, root, "indicator_catalog"), jobs._t(spark, root, "areas"),
    )
    whole = run_folder(spark, "whole")
    want = sorted(tuple(r) for r in G.full_run(*args, whole, "2026-12-31").collect())
    split = run_folder(spark, "split")
    G.full_run(*args, split, "2026-12-31", stages=("fetch",))
    G.full_run(*args, split, "2026-12-31", stages=("process",))
    got = sorted(tuple(r) for r in G.full_run(*args, split, "2026-12-31", stages=("validate",)).collect())
    assert got == want
    again = sorted(tuple(r) for r in G.full_run(*args, split, "2026-12-31").collect())
    assert again == want
    # A new run over the same root replaces everything that the first one left.
    fewer = (args[0], args[1].filter(F.col("dataset") != "core"), *args[2:])
    fresh = sorted(tuple(r) for r in G.full_run(*fewer, split, "2027-01-01").collect())
    apart = sorted(tuple(r) for r in G.full_run(*fewer, run_folder(spark, "apart"), "2027-01-01").collect())
    assert fresh == apart != want
    assert spark.read.parquet(f"{split}/raw/core").count() == 0
    none = (args[0], args[1].filter("status = 404"), *args[2:])
    assert G.full_run(*none, split, "2027-01-02").count() == 0
    assert spark.read.parquet(f"{split}/processed/panel").count() == 0


def test_a_stage_that_broke_off_runs_again(spark, monkeypatch):
    root = os.path.join(data_root(), "sf0.01")
    landed = jobs._responses(spark, root).filter("area_code = 'NX'")
    args = (spark, landed, *[jobs._t(spark, root, n) for n in ("source_endpoints", "indicator_catalog", "areas")])
    out = run_folder(spark, "broken")
    want = G.full_run(*args, out, "2026-12-31").collect()
    with monkeypatch.context() as m:
        m.setattr(G, "export_panel", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            G.full_run(*args, out, "2026-12-31", resume=False)
    spark.createDataFrame([("X", 2000)], "area_code string, year int").write.mode("overwrite").parquet(f"{out}/processed/panel")
    assert G.full_run(*args, out, "2026-12-31").collect() == want
    assert spark.read.parquet(f"{out}/processed/panel").where("area_code = 'X'").count() == 0


def test_full_run_without_usable_responses_has_no_rows(spark):
    root = os.path.join(data_root(), "sf0.01")
    none = jobs._responses(spark, root).filter("status = 404")
    tables = [jobs._t(spark, root, n) for n in ("source_endpoints", "indicator_catalog", "areas")]
    assert G.full_run(spark, none, *tables, run_folder(spark, "none"), "2026-12-31").count() == 0


def test_second_fetch_into_a_folder_leaves_no_stale_table(spark):
    root, out = os.path.join(data_root(), "sf0.01"), run_folder(spark, "refetch")
    tables = [jobs._t(spark, root, n) for n in ("source_endpoints", "indicator_catalog", "areas")]
    landed = jobs._responses(spark, root).filter("area_code = 'NX'")
    G.fetch_stage(spark, landed, *tables, out, "2026-12-30")
    before = G.merge_raw(spark, out).columns
    G.fetch_stage(spark, landed.filter("dataset != 'health_obs'"), *tables, out, "2026-12-31")
    health = {r.name for r in tables[1].filter("dataset = 'health_obs'").collect()}
    after = G.merge_raw(spark, out).columns
    assert set(before) - set(after) and {c.removesuffix("_who") for c in set(before) - set(after)} <= health
