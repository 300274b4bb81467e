"""The pipeline stages: fetch (decode landed responses), process (merge sources
into a panel and export it), validate (report on the stored panel).

Stages exchange Parquet tables under one output root, so any stage can run
alone from the stored output of the stage before, a restarted run rebuilds
exactly what an uninterrupted one would, and no stage's lineage reaches back
past the previous stage's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions import envelopes as env
from statpanel.functions.columns import nan_to_null
from statpanel.operators import links as L
from statpanel.operators import reshape as S
from statpanel.operators import validate as V
from statpanel.operators.ordering import latest_period_rows
from statpanel.operators.requests import reported_coverage, source_manifest
from statpanel.session import collect_small, path_exists, small_table
from statpanel.sinks import files as K
from statpanel.sources import responses as R
from statpanel.sources.links import extract_links

KEYS = ("area_code", "year")

# Source datasets of the fetch stage and the suffix each gives a clashing name.
FETCH_SOURCES = (("core", ""), ("extended", "_ext"), ("health_obs", "_who"))
THEMES = ("population", "expenditure", "housing", "education_health")

# Column renames applied to the processed panel.
AGE_RENAMES = {
    "age_0_14_pct": "youth_population_pct",
    "age_15_64_pct": "working_age_population_pct",
    "age_65_plus_pct": "elderly_population_pct",
}
ALL_YEARS_RENAMES = {
    "population_total": "total_population",
    "population_female_pct": "female_population_pct",
    **AGE_RENAMES,
}


def labelled_series(
    responses: DataFrame,
    endpoints: DataFrame,
    catalog: DataFrame,
    datasets: Sequence[str],
) -> DataFrame:
    """Latest usable values of the datasets, named from the catalog.

    Long form ``(dataset, area_code, year, indicator, position, value)``. A
    paged response holding a year twice fails the job; OData items of one
    year are averaged.
    """
    latest = R.latest_usable(responses, endpoints, datasets)
    styles = endpoints.select("dataset", "style").dropDuplicates(["dataset"])
    with_style = latest.join(small_table(styles), "dataset", "left")
    value = F.when(
        (F.col("style") == "paged") & (F.size("items") > 1),
        F.raise_error(
            F.concat(
                F.lit("year repeated within one paged response: "),
                F.concat_ws(" ", "dataset", "area_code", "code", F.col("year").cast("string")),
            )
        ).cast("double"),
    ).otherwise(env.items_mean(F.col("items")))
    points = with_style.select("dataset", "area_code", "code", "year", value.alias("value"))
    return S.label_indicators(points, catalog).select(
        "dataset", "area_code", "year", "indicator", "position", "value"
    )


def write_wide_tables(
    long: DataFrame,
    catalog: DataFrame,
    datasets: Sequence[str],
    out: str,
    alphabetical: bool = False,
    unique: bool = True,
) -> list[str]:
    """Write one wide table per dataset with data; returns the datasets written.

    Columns: the key, then one double per catalogued name with data, in
    catalog order (or alphabetical). A dataset without rows gets no table; one
    that an earlier run left is replaced by an empty table with the key alone.
    Two values of one series for a key are an error, or averaged if not ``unique``.
    The names with data of all datasets come from one small distinct query.
    """
    have: dict[str, set[str]] = {}
    for r in collect_small(long.filter(F.col("dataset").isin(list(datasets))).select("dataset", "indicator").distinct()):
        have.setdefault(r["dataset"], set()).add(r["indicator"])
    order = collect_small(
        catalog.filter(F.col("dataset").isin(list(datasets))).select("dataset", "name", "position")
    )
    written = []
    for ds in datasets:
        names: list[str] = []
        for r in sorted((r for r in order if r["dataset"] == ds), key=lambda r: (r["position"], r["name"])):
            if r["name"] in have.get(ds, set()) and r["name"] not in names:
                names.append(r["name"])
        if not names:
            if path_exists(long.sparkSession, f"{out}/{ds}"):
                long.select(*KEYS).limit(0).write.mode("overwrite").parquet(f"{out}/{ds}")
            continue
        if alphabetical:
            names = sorted(names)
        rows = long.filter(F.col("dataset") == ds)
        S.wide_from_long(rows, names, KEYS, unique).write.mode("overwrite").parquet(f"{out}/{ds}")
        written.append(ds)
    return written


def read_wide(spark: SparkSession, out: str, datasets: Sequence[str]) -> list[tuple[str, DataFrame]]:
    """The wide tables under ``out`` that have an indicator, in the given order."""
    tables = [(ds, spark.read.parquet(f"{out}/{ds}")) for ds in datasets if path_exists(spark, f"{out}/{ds}")]
    return [(ds, df) for ds, df in tables if set(df.columns) - set(KEYS)]


def fetch_stage(
    spark: SparkSession,
    responses: DataFrame,
    endpoints: DataFrame,
    catalog: DataFrame,
    areas: DataFrame,
    root: str,
    run_stamp,
    datasets: Sequence[str] = tuple(d for d, _ in FETCH_SOURCES),
) -> DataFrame:
    """Landed responses to raw wide tables per dataset plus a manifest.

    The labelled long form is written once (``raw/_long``) and both the wide
    tables and the manifest are built from that file. Returns the long form
    ``(dataset, area_code, year, indicator, value)``.
    """
    long_path = f"{root}/raw/_long"
    labelled_series(responses, endpoints, catalog, datasets).write.mode("overwrite").parquet(long_path)
    long = spark.read.parquet(long_path)
    write_wide_tables(long, catalog, datasets, f"{root}/raw")
    source_manifest(long, areas, datasets, run_stamp).write.mode("overwrite").json(
        f"{root}/raw/_manifest"
    )
    return long.select("dataset", "area_code", "year", "indicator", "value")


def write_coverage(
    spark: SparkSession, responses: DataFrame, endpoints: DataFrame, catalog: DataFrame, root: str, dataset: str = "core"
) -> DataFrame:
    """Coverage of every listed paged series, and the wide raw table of ``dataset`` with its empty series.

    The latest responses are decoded once, into ``listed``. The wide table has
    a column for each series that lists any year, even one without values,
    and a row for each key with a value.
    """
    paged = [r[0] for r in collect_small(endpoints.filter(F.col("style") == "paged").select("dataset"))]
    R.latest_responses(responses, endpoints, paged, keep_nulls=True).write.parquet(f"{root}/listed")
    latest = spark.read.parquet(f"{root}/listed")
    points = latest.filter(F.col("dataset") == dataset).select(*R.REQUEST, F.inline("points"))
    write_wide_tables(S.label_indicators(points, catalog), catalog, [dataset], f"{root}/raw", unique=False)
    return reported_coverage(latest, catalog)


def merge_raw(spark: SparkSession, root: str) -> DataFrame | None:
    """Stage two's panel: raw tables joined full outer in order, suffixes, renames.

    None if no dataset has data.
    """
    found = read_wide(spark, f"{root}/raw", [d for d, _ in FETCH_SOURCES])
    if not found:
        return None
    suffix = dict(FETCH_SOURCES)
    base = found[0][1]
    merged = S.merge_sources(base, [(df, suffix[ds]) for ds, df in found[1:]], KEYS)
    return S.rename_columns(merged, AGE_RENAMES)


def export_panel(
    panel: DataFrame,
    root: str,
    table: str,
    notes: DataFrame | None,
    source: str,
    run_stamp,
) -> DataFrame:
    """Store the panel and its exports: Parquet, CSV, SQL dump and bundle."""
    spark = panel.sparkSession
    nan_to_null(panel).write.mode("overwrite").parquet(f"{root}/panel")
    stored = spark.read.parquet(f"{root}/panel")
    K.write_csv(stored, f"{root}/csv")
    K.write_sql_dump(stored, f"{root}/sql", table, KEYS, source, str(run_stamp))
    K.write_bundle(stored, f"{root}/bundle", notes)
    return stored


def store_panel(panel: DataFrame, root: str) -> str:
    """Store the panel alone (NaN as NULL) under ``root``; returns its path."""
    path = f"{root}/panel"
    nan_to_null(panel).write.mode("overwrite").parquet(path)
    return path


def process_stage(
    yearbook: DataFrame,
    survey: DataFrame,
    root: str,
    run_stamp,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Yearbook then survey, full outer on the key; survey clashes get ``_survey``;
    the age columns are renamed. Writes the panel with CSV, SQL and bundle exports.
    """
    merged = S.merge_sources(yearbook, [(survey, "_survey")], KEYS)
    panel = nan_to_null(S.rename_columns(merged, AGE_RENAMES))
    return export_panel(panel, f"{root}/processed", "panel", notes, "yearbook_wide, survey_wide", run_stamp)


def build_panel(
    sources: Sequence[tuple[str, DataFrame, str]],
    renames: dict[str, str] | None = None,
    derived: Sequence[tuple[str, str, str]] = (),
    main: str | None = None,
    spine_areas: DataFrame | None = None,
    spine: tuple[int, int] = (1960, 2024),
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Raw wide tables to one panel.

    ``sources`` are ``(name, frame, suffix)`` joined full outer on the key in
    order; a name the accumulated result already has gets the source's
    suffix. When ``main`` is named but absent, the area-by-year spine of
    ``spine_areas`` is the base, so every spine key appears. ``renames``
    apply at once, keeping the first of repeated names; each ``derived``
    ``(name, left, right)`` adds ``left * right``. NaN becomes NULL.
    """
    if main is not None and main not in [n for n, _, _ in sources]:
        if spine_areas is None:
            raise ValueError("without the main source an area list is needed for the spine")
        base = S.period_spine(spine_areas, spine[0], spine[1])
        rest = [(df, suffix) for _, df, suffix in sources]
    else:
        base = sources[0][1]
        rest = [(df, suffix) for _, df, suffix in sources[1:]]
    panel = S.merge_sources(base, rest, keys)
    if renames:
        panel = S.rename_columns(panel, renames, on_conflict="keep_first")
    for name, left, right in derived:
        panel = S.derive_product(panel, name, left, right)
    return nan_to_null(panel)


def all_years_panel(
    sources: Sequence[tuple[str, DataFrame]],
    areas: DataFrame | None,
    main: str = "yearbook_wide",
    spine: tuple[int, int] = (1960, 2024),
) -> DataFrame:
    """Main source (or, without it, the area-by-year spine) merged with the rest.

    Clashing names of later sources get ``_survey``; five columns are
    renamed keeping the first of repeated names; ``total_gdp_usd`` is derived.
    """
    ordered = sorted(sources, key=lambda s: s[0] != main)
    return build_panel(
        [(n, df, "_survey") for n, df in ordered],
        ALL_YEARS_RENAMES,
        [("total_gdp_usd", "total_population", "gdp_per_capita_usd")],
        main=main,
        spine_areas=areas,
        spine=spine,
    )


REPORT = "area_code string, rows bigint, columns int, min_year int, max_year int, issues int, warnings int"


def stage_validation(spark: SparkSession, panel_path: str, root: str, run_stamp) -> DataFrame:
    """Report on a stored panel; no rows when it is absent. Writes the report."""
    if not path_exists(spark, panel_path):
        return spark.createDataFrame([], REPORT)
    panel = spark.read.parquet(panel_path)
    report = V.stage_report(panel, ("area_code",), "year")
    report.withColumn("run_stamp", F.lit(run_stamp).cast("timestamp")).write.mode("overwrite").parquet(
        f"{root}/validation/report"
    )
    return spark.read.parquet(f"{root}/validation/report").drop("run_stamp")


def validate_panel(
    spark: SparkSession,
    panel_path: str,
    rules: Sequence[V.Rule],
    root: str,
    run_stamp,
) -> DataFrame:
    """Findings per area on a stored panel; writes findings, report and latest-year preview.

    Returns the findings ``(area_code, rule, severity, column_name, n_bad)``;
    none when the panel is absent.
    """
    empty = "area_code string, rule string, severity string, column_name string, n_bad bigint"
    if not path_exists(spark, panel_path):
        return spark.createDataFrame([], empty)
    panel = spark.read.parquet(panel_path)
    # The check profile (one row per area) is computed once and feeds both
    # the findings and the report.
    V.check_profile(panel, ("area_code",), "year", rules).write.mode("overwrite").parquet(
        f"{root}/validation/profile"
    )
    prof = spark.read.parquet(f"{root}/validation/profile")
    V.findings(panel, rules, profile=prof).write.mode("overwrite").parquet(f"{root}/validation/findings")
    V.validation_report(panel, rules, profile=prof).withColumn(
        "run_stamp", F.lit(run_stamp).cast("timestamp")
    ).write.mode("overwrite").parquet(f"{root}/validation/report")
    K.write_csv(latest_period_rows(panel), f"{root}/validation/latest_preview")
    return spark.read.parquet(f"{root}/validation/findings")


NOTE = "stage string, run_stamp string, done boolean"


def full_run(
    spark: SparkSession,
    responses: DataFrame | None,
    endpoints: DataFrame | None,
    catalog: DataFrame | None,
    areas: DataFrame | None,
    root: str,
    run_stamp,
    stages: Sequence[str] = ("fetch", "process", "validate"),
    resume: bool = True,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Fetch, process and validate in order, or any subset from stored output.

    Every run writes to the same folders below ``root`` and replaces what an
    earlier run left there. A stage notes when it starts and when it is done;
    with ``resume`` a stage that this run (by its stamp) has done isn't run
    again, so a run restarted after a failure redoes only unfinished stages
    and ends with the same output. A stage asked for alone works on the stored
    output of the stage before. Returns the validation report ``(area_code,
    rows, columns, min_year, max_year, issues, warnings)`` if it is stored; no
    rows before it is written or when no response was usable.
    """

    def finished(stage: str) -> bool:
        note = f"{root}/_stages/{stage}"
        if not resume or not path_exists(spark, note):
            return False
        row = spark.read.schema(NOTE).json(note).first()
        return row is not None and row["done"] and row["run_stamp"] == str(run_stamp)

    def note(stage: str, done: bool) -> None:
        row = spark.createDataFrame([(stage, str(run_stamp), done)], NOTE)
        row.coalesce(1).write.mode("overwrite").json(f"{root}/_stages/{stage}")

    def fetch() -> None:
        fetch_stage(spark, responses, endpoints, catalog, areas, root, run_stamp)

    def process() -> None:
        panel = merge_raw(spark, root)
        if panel is None:
            panel = spark.createDataFrame([], "area_code string, year int")
        export_panel(nan_to_null(panel), f"{root}/processed", "panel", notes, "raw", run_stamp)

    def validate() -> None:
        stage_validation(spark, f"{root}/processed/panel", root, run_stamp)

    for name, work in (("fetch", fetch), ("process", process), ("validate", validate)):
        if name in stages and not finished(name):
            note(name, False)
            work()
            note(name, True)
    if path_exists(spark, f"{root}/validation/report"):
        return spark.read.parquet(f"{root}/validation/report").drop("run_stamp")
    return spark.createDataFrame([], REPORT)


def fetch_main_with_summary(
    spark: SparkSession,
    responses: DataFrame,
    endpoints: DataFrame,
    catalog: DataFrame,
    root: str,
    dataset: str = "core",
) -> DataFrame:
    """Raw wide table of one dataset and its per-series summary (written as JSON)."""
    long_path = f"{root}/raw/_long_{dataset}"
    labelled_series(responses, endpoints, catalog, [dataset]).write.mode("overwrite").parquet(long_path)
    long = spark.read.parquet(long_path)
    write_wide_tables(long, catalog, [dataset], f"{root}/raw")
    summary = (
        long.groupBy("area_code", "indicator")
        .agg(
            F.min("year").cast("int").alias("min_year"),
            F.max("year").cast("int").alias("max_year"),
            F.count(F.lit(1)).alias("count"),
            F.max(F.struct("year", "value"))["value"].alias("latest_value"),
        )
    )
    K.write_json(summary, f"{root}/raw/_summary_{dataset}")
    return summary


def harvest_links(pages: DataFrame) -> DataFrame:
    """Data-related links of the pages with status 200 as full URLs with their text."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    links = extract_links(ok.select("page_id", "html", "site"), keep=("site",))
    return L.filter_links(links).select(
        "page_id", "pos", "text", L.resolve_url(F.col("href"), F.col("site")).alias("url")
    )


def fetch_themes_and_links(
    spark: SparkSession,
    responses: DataFrame,
    endpoints: DataFrame,
    catalog: DataFrame,
    pages: DataFrame,
    root: str,
    themes: Sequence[str] = THEMES,
) -> DataFrame:
    """Office links as JSON plus one alphabetical wide table per themed dataset.

    An area, year and indicator repeated within a dataset fails the job.
    Returns the themed tables in long form.
    """
    K.write_json(harvest_links(pages), f"{root}/raw/_links")
    long_path = f"{root}/raw/_long_themes"
    labelled = labelled_series(responses, endpoints, catalog, themes)
    labelled.write.mode("overwrite").parquet(long_path)
    long = spark.read.parquet(long_path)
    write_wide_tables(long, catalog, themes, f"{root}/raw", alphabetical=True)
    return long.select("dataset", "area_code", "year", "indicator", "value")
