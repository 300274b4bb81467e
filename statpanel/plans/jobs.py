"""Ready-made jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed Parquet
tables (``<name>.parquet``), runs one piece of the indicator-panel work over
the whole tables, and returns the result as a DataFrame. Jobs that write
files write them below a fresh folder under the session's shared root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.columns import nan_to_null
from statpanel.operators import hierarchy as T
from statpanel.operators import history as H
from statpanel.operators import links as L
from statpanel.operators import ordering as O
from statpanel.operators import outlook as W
from statpanel.operators import peers as N
from statpanel.operators import profile as P
from statpanel.operators import requests as Q
from statpanel.operators import reshape as S
from statpanel.operators import validate as V
from statpanel.operators.breaks import series_breaks as series_breaks_of
from statpanel.operators.estimate import complete_cells
from statpanel.operators.reach import add_refreshes
from statpanel.operators.reach import refresh_reach as refresh_reach_of
from statpanel.plans import stages as G
from statpanel.session import run_folder, small_table
from statpanel.sinks import files as K
from statpanel.sources import responses as R
from statpanel.sources import tables as TB
from statpanel.sources.links import extract_links as _extract_links
from statpanel.streaming import latest_series as ST
from statpanel.streaming.arrivals import watch_arrivals

AREA = ("area_code",)
# The landed responses were fetched in 2026: request plans ask for years up
# to that run year.
RUN_YEAR = 2026
FEATURES = (
    "area_code",
    "year",
    "population_total",
    "age_0_14_pct",
    "age_15_64_pct",
    "gdp_per_capita_usd",
    "urban_population_pct",
)
RENAMES = {
    "population_total": "total_population",
    "population_female_pct": "female_population_pct",
    "age_0_14_pct": "youth_population_pct",
    "age_15_64_pct": "working_age_population_pct",
    "age_65_plus_pct": "elderly_population_pct",
    "household_size": "persons_per_household",
}

# The documented SQL read of the exported panel.
DOCUMENTED_SQL = """
SELECT area_code, year, population_total, gdp_per_capita_usd
FROM {table}
WHERE year >= 2020
"""


def _stamp():
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return TB.load(spark, root, name)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return R.read_responses(spark, TB.table_path(root, "api_responses"))


def _yearbook(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "yearbook_wide")


def _rules(spark: SparkSession, root: str) -> list[V.Rule]:
    return V.read_rules(_t(spark, root, "check_rules"))


# --- landed responses -------------------------------------------------------


def upsert_latest_series(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed responses into a fresh observation store and return it."""
    store = run_folder(spark, "series-store")
    return ST.upsert_latest_series(spark, store, _responses(spark, root), _t(spark, root, "source_endpoints"))


def stream_latest_series(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses into a fresh store, checkpointed, until caught up."""
    work = run_folder(spark, "series-stream")
    return ST.stream_latest_series(
        spark,
        f"{root}/api_responses[.]parquet",  # a pattern matches one file and a folder of files alike
        _t(spark, root, "source_endpoints"),
        f"{work}/store",
        f"{work}/checkpoint",
    )


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    return Q.request_plan(
        _t(spark, root, "areas"), _t(spark, root, "indicator_catalog"),
        _t(spark, root, "source_endpoints"), end=RUN_YEAR,
    )


def fetch_status(spark: SparkSession, root: str) -> DataFrame:
    plan = request_plan(spark, root)
    series = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"))
    return Q.fetch_status(plan, series)


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    datasets = [d for d, _ in G.FETCH_SOURCES]
    long = G.labelled_series(
        _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), datasets,
    )
    return Q.source_manifest(long, _t(spark, root, "areas"), datasets, _stamp())


def label_indicators(spark: SparkSession, root: str) -> DataFrame:
    latest = R.latest_usable(_responses(spark, root), _t(spark, root, "source_endpoints"))
    points = latest.select("dataset", "area_code", "code", "year", F.explode("items").alias("it")).select(
        "dataset", "area_code", "code", "year", F.col("it.value").alias("value")
    )
    return S.label_indicators(points, _t(spark, root, "indicator_catalog")).select(
        "dataset", "area_code", "code", "indicator", "position", "year", "value"
    )


def mean_by_period(spark: SparkSession, root: str) -> DataFrame:
    s = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"), ["health_obs"])
    return s.select("dataset", "area_code", "code", "year", "value", "n_items")


def decode_paged_json(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_paged_json(_responses(spark, root), _t(spark, root, "source_endpoints"))


def decode_odata_json(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_odata_json(_responses(spark, root), _t(spark, root, "source_endpoints"))


def decode_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    return R.decode_keyed_json(_responses(spark, root), _t(spark, root, "source_endpoints"))


def quarantine_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Reason per response; unusable rows are kept whole in a quarantine table, the others decoded."""
    checked = R.write_checked(
        _responses(spark, root), _t(spark, root, "source_endpoints"), run_folder(spark, "checked")
    )
    return R.response_reasons(checked)


def reported_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Years each paged series lists, with and without a value; writes the wide table of the core dataset."""
    return G.write_coverage(
        spark, _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), run_folder(spark, "coverage"),
    )


def retry_schedule(spark: SparkSession, root: str) -> DataFrame:
    return Q.retry_schedule(_responses(spark, root))


def series_revisions(spark: SparkSession, root: str) -> DataFrame:
    return H.series_revisions(_responses(spark, root), _t(spark, root, "source_endpoints"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return H.late_arrivals(_responses(spark, root), _t(spark, root, "landing_log"))


def series_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each requested series at every month's end."""
    return H.series_as_of(_responses(spark, root), _t(spark, root, "landing_log"), _t(spark, root, "source_endpoints"))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's outages, and the requests and deliveries they touched."""
    return H.outage_impact(_responses(spark, root), _t(spark, root, "landing_log"))


def arrivals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, failures and delay per dataset and hour of arrival, from a stream of the landing log."""
    work = run_folder(spark, "arrivals")
    return watch_arrivals(
        spark, f"{root}/landing_log[.]parquet", _responses(spark, root), f"{work}/store", f"{work}/checkpoint"
    )


def refresh_reach(spark: SparkSession, root: str) -> DataFrame:
    """Areas and requests refreshed in the week, month and year up to every day."""
    store = run_folder(spark, "refreshes")
    add_refreshes(_responses(spark, root), store)
    return refresh_reach_of(spark, store, (7, 30, 365))


def coverage_cube(spark: SparkSession, root: str) -> DataFrame:
    """How complete the data is by area level, dataset and year, with every subtotal."""
    endpoints = _t(spark, root, "source_endpoints")
    return Q.coverage_cube(
        R.latest_series(_responses(spark, root), endpoints), _t(spark, root, "indicator_catalog"), endpoints,
        _t(spark, root, "areas"), 1960, 2025,
    )


def series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Years in which a requested series changes its level or trend."""
    return series_breaks_of(_responses(spark, root), _t(spark, root, "source_endpoints"))


# The features that prediction work uses, as the core dataset reports them.
PEER_FEATURES = ("DM.PPL.ALL", "DM.AGE.Y014", "DM.AGE.Y1564", "EC.OUT.HEAD.USD", "DM.URB.SHR", "DM.LIF.BRT")


def similar_areas(spark: SparkSession, root: str) -> DataFrame:
    """Each area's five nearest peers in the prediction features."""
    series = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"), ["core"])
    return N.similar_areas(N.standardised(series, PEER_FEATURES))


def completed_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the core panel beside an estimate from all other cells."""
    catalog = _t(spark, root, "indicator_catalog").filter(F.col("dataset") == "core").select("code", F.col("name").alias("indicator"))
    names = small_table(catalog.dropDuplicates(["code"]))
    series = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"), ["core"])
    cells = complete_cells(series.join(names, "code", "left_semi"))
    return cells.join(names, "code").select("area_code", "year", "code", "indicator", "known", "estimate")


def reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset of the service, the yearbook and the survey, compared value by value."""
    series = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"))
    served = S.label_indicators(series, _t(spark, root, "indicator_catalog")).withColumn("source", F.col("dataset"))
    wide = S.stack_observations([("yearbook", _yearbook(spark, root)), ("survey", _t(spark, root, "survey_wide"))])
    columns = ["source", "area_code", "year", "indicator", "value"]
    name = F.when(F.col("indicator") == "total_population", "population_total").otherwise(F.col("indicator"))
    return H.reconcile_sources(
        served.select(columns).unionByName(wide.select(columns)).withColumn("indicator", name)
    )


# --- pipeline stages ----------------------------------------------------------


def fetch_stage(spark: SparkSession, root: str) -> DataFrame:
    return G.fetch_stage(
        spark, _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), _t(spark, root, "areas"),
        run_folder(spark, "fetch"), _stamp(),
    )


def process_stage(spark: SparkSession, root: str) -> DataFrame:
    return G.process_stage(
        _yearbook(spark, root), _t(spark, root, "survey_wide"), run_folder(spark, "process"),
        _stamp(), _t(spark, root, "column_notes"),
    )


def validate_stage(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "process-validate")
    merged = S.merge_sources(_yearbook(spark, root), [(_t(spark, root, "survey_wide"), "_survey")])
    path = G.store_panel(S.rename_columns(merged, G.AGE_RENAMES), f"{out}/processed")
    return G.stage_validation(spark, path, out, _stamp())


def full_run(spark: SparkSession, root: str) -> DataFrame:
    return G.full_run(
        spark, _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), _t(spark, root, "areas"),
        run_folder(spark, "full-run"), _stamp(), notes=_t(spark, root, "column_notes"),
    )


def fetch_main_with_summary(spark: SparkSession, root: str) -> DataFrame:
    return G.fetch_main_with_summary(
        spark, _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), run_folder(spark, "fetch-main"),
    )


def fetch_themes_and_links(spark: SparkSession, root: str) -> DataFrame:
    return G.fetch_themes_and_links(
        spark, _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), _t(spark, root, "office_pages"),
        run_folder(spark, "fetch-themes"),
    )


def _all_years(spark: SparkSession, root: str) -> DataFrame:
    found = TB.read_available(spark, root, ["yearbook_wide", "survey_wide"])
    return G.all_years_panel([(n, df) for n, _, df in found], _t(spark, root, "areas"))


def process_all_years(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "all-years")
    return G.export_panel(
        _all_years(spark, root), f"{out}/processed", "panel", _t(spark, root, "column_notes"),
        "yearbook_wide, survey_wide", _stamp(),
    )


def validate_all_years(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "all-years-validate")
    path = G.store_panel(_all_years(spark, root), f"{out}/processed")
    return G.validate_panel(spark, path, _rules(spark, root), out, _stamp())


# --- panel shaping --------------------------------------------------------------


def slice_observations(spark: SparkSession, root: str) -> DataFrame:
    provinces = _t(spark, root, "areas").filter(F.col("level") == "province")
    return S.slice_observations(_t(spark, root, "survey_wide"), provinces, 2000, 2020)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return S.select_features(_yearbook(spark, root), FEATURES, since=2015)


def documented_sql_query(spark: SparkSession, root: str) -> DataFrame:
    """The documented read, as SQL over the panel registered as a view."""
    view = "panel_" + run_folder(spark, "v").rsplit("-", 1)[-1]
    nan_to_null(_yearbook(spark, root)).createOrReplaceTempView(view)
    return spark.sql(DOCUMENTED_SQL.format(table=view))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return S.rename_columns(_yearbook(spark, root), RENAMES)


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return S.numeric_columns(nan_to_null(_yearbook(spark, root)))


def derive_product(spark: SparkSession, root: str) -> DataFrame:
    return S.derive_product(_yearbook(spark, root), "total_gdp_usd", "population_total", "gdp_per_capita_usd")


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    return nan_to_null(
        S.merge_sources(_t(spark, root, "survey_wide"), [(_yearbook(spark, root), "_yearbook")])
    )


def period_spine(spark: SparkSession, root: str) -> DataFrame:
    spine = S.period_spine(_t(spark, root, "areas"), 1960, 2024)
    return nan_to_null(S.merge_sources(spine, [(_t(spark, root, "survey_wide"), "_survey")]))


def align_series(spark: SparkSession, root: str) -> DataFrame:
    catalog = _t(spark, root, "indicator_catalog")
    long = G.labelled_series(_responses(spark, root), _t(spark, root, "source_endpoints"), catalog, ["core"])
    names = S.catalog_names(catalog, "core")
    return S.wide_from_long(long, names)


def pivot_indicators(spark: SparkSession, root: str) -> DataFrame:
    catalog = _t(spark, root, "indicator_catalog")
    long = G.labelled_series(_responses(spark, root), _t(spark, root, "source_endpoints"), catalog, ["population"])
    return S.pivot_indicators(long, names=S.catalog_names(catalog, "population"))


def stack_observations(spark: SparkSession, root: str) -> DataFrame:
    return S.stack_observations(
        [("yearbook", _yearbook(spark, root)), ("survey", _t(spark, root, "survey_wide"))]
    )


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return S.drop_missing(_yearbook(spark, root), ["gdp_per_capita_usd", "literacy_rate"])


def read_available(spark: SparkSession, root: str) -> DataFrame:
    return TB.source_sizes(TB.read_available(spark, root, ["yearbook_wide", "survey_wide", "census_wide"]))


# Counts of people, which add up from counties to provinces to the nation.
ADDITIVE = ("population_total", "female_population", "male_population", "urban_population", "rural_population")


def area_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Additive series of child areas summed to their parents, beside the parents' own values."""
    long = G.labelled_series(
        _responses(spark, root), _t(spark, root, "source_endpoints"),
        _t(spark, root, "indicator_catalog"), ["core", "extended"],
    ).filter(F.col("indicator").isin(list(ADDITIVE)))
    obs = long.select("area_code", "year", "indicator", "value")
    return S.rollup_to_parents(obs, _t(spark, root, "areas"))


# Age groups and the series that report their shares of the population.
AGE_SHARES = {"0-14": "DM.AGE.Y014", "15-64": "DM.AGE.Y1564", "65+": "DM.AGE.Y65P"}


def reconciled_population(spark: SparkSession, root: str) -> DataFrame:
    """Population by age group from 1960 to 2025, adding up from counties to provinces to the nation."""
    series = R.latest_series(_responses(spark, root), _t(spark, root, "source_endpoints"), ["core"])
    found = T.reconcile_groups(series, _t(spark, root, "areas"), "NX", "DM.PPL.ALL", AGE_SHARES, 1960, 2025)
    return found.withColumnRenamed("group", "age_group")


# --- prediction -------------------------------------------------------------------


def prediction_panel(spark: SparkSession, root: str) -> DataFrame:
    """The yearbook without implausible values, repeated keys or inner gaps."""
    return S.rename_columns(W.prediction_panel(_yearbook(spark, root), _rules(spark, root)), G.AGE_RENAMES)


def forecast_population(spark: SparkSession, root: str) -> DataFrame:
    """Each area's population for the five years after 2020, learned from the years before."""
    population = _yearbook(spark, root).select("area_code", "year", "population_total")
    known = W.known_values(population, _rules(spark, root), 1950, 2025)
    return W.forecast_growth(known, "population_total", cutoff=2020)


# --- profiling --------------------------------------------------------------------


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.describe_columns(
        spark,
        [("yearbook_wide", _yearbook(spark, root)), ("survey_wide", _t(spark, root, "survey_wide"))],
        _t(spark, root, "column_notes"),
    )


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.series_summary(_yearbook(spark, root), AREA)


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    return P.table_overview(_yearbook(spark, root), AREA)


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return P.completeness(_yearbook(spark, root), AREA)


def completeness_tiers(spark: SparkSession, root: str) -> DataFrame:
    return P.completeness_tiers(_yearbook(spark, root), AREA)


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return P.data_dictionary(_yearbook(spark, root), _t(spark, root, "column_notes"))


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return P.summary_statistics(_yearbook(spark, root), AREA)


def approx_summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_summary_statistics(_yearbook(spark, root))


def infer_sql_schema(spark: SparkSession, root: str) -> DataFrame:
    return P.infer_sql_schema(_yearbook(spark, root))


def summary_report(spark: SparkSession, root: str) -> DataFrame:
    return P.summary_report(_yearbook(spark, root), AREA)


# --- validation --------------------------------------------------------------------


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return V.check_duplicate_keys(_yearbook(spark, root))


def check_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    return V.check_period_bounds(_yearbook(spark, root), 1950, 2025)


def check_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    return V.check_sparse_columns(_yearbook(spark, root), 50.0)


def check_value_rules(spark: SparkSession, root: str) -> DataFrame:
    return V.check_value_rules(_yearbook(spark, root), _rules(spark, root))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Check the yearbook; findings and report are written, and the report is returned."""
    work = run_folder(spark, "validation")
    G.validate_panel(spark, f"{root}/yearbook_wide.parquet", _rules(spark, root), work, _stamp())
    return spark.read.parquet(f"{work}/validation/report").drop("run_stamp")


# --- ordering ----------------------------------------------------------------------


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    return O.sort_panel(_yearbook(spark, root))


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    return O.first_rows(_yearbook(spark, root), 1000)


def latest_period_rows(spark: SparkSession, root: str) -> DataFrame:
    return O.latest_period_rows(_yearbook(spark, root), AREA)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_snapshot(_yearbook(spark, root), AREA)


# --- sinks -------------------------------------------------------------------------


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    panel = _yearbook(spark, root)
    path = run_folder(spark, "csv")
    K.write_csv(panel, path)
    return K.read_csv_table(spark, path, panel.schema, missing_tokens=[""])


def write_json(spark: SparkSession, root: str) -> DataFrame:
    summary = P.series_summary(_yearbook(spark, root), AREA)
    path = run_folder(spark, "json")
    K.write_json(summary, path)
    return K.read_json_table(spark, path, summary.schema)


def sql_inserts(spark: SparkSession, root: str) -> DataFrame:
    return K.sql_inserts(_yearbook(spark, root), "yearbook").select("area_code", "year", "stmt")


def write_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    return K.write_sql_dump(
        _yearbook(spark, root), run_folder(spark, "sql-dump"), "yearbook",
        source="yearbook_wide", run_stamp=str(_stamp()),
    )


def write_bundle(spark: SparkSession, root: str) -> DataFrame:
    return K.write_bundle(_yearbook(spark, root), run_folder(spark, "bundle"), _t(spark, root, "column_notes"))


# --- office pages --------------------------------------------------------------------


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "office_pages").filter((F.col("status") == 200) & F.col("html").isNotNull())


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return _extract_links(_pages(spark, root).select("page_id", "html"))


def filter_links(spark: SparkSession, root: str) -> DataFrame:
    return L.filter_links(extract_links(spark, root))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root).select("page_id", "html", "site")
    links = _extract_links(pages, keep=("site",))
    return L.resolve_links(links, "site").select("page_id", "pos", "href", "text", "url")


def harvest_office_links(spark: SparkSession, root: str) -> DataFrame:
    links = G.harvest_links(_t(spark, root, "office_pages"))
    K.write_json(links, run_folder(spark, "links"))
    return links

