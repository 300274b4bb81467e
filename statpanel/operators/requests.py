"""Request bookkeeping: what to fetch, what came back, what to retry."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.operators.reshape import label_indicators
from statpanel.session import run_folder, small_table

REQUEST = ["dataset", "area_code", "code"]

# Statuses worth another attempt: rate limiting, server errors, and no response.
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 5
MAX_DELAY_S = 60.0
JITTER = 1.5
# More than two response ids can lie apart.
SPACING = Decimal(2 * 10**19)


def request_plan(
    areas: DataFrame,
    catalog: DataFrame,
    endpoints: DataFrame,
    start: int = 1960,
    end: int = 2026,
) -> DataFrame:
    """Every area crossed with every catalogued series whose dataset has an endpoint.

    The result has a row for each of these pairs. The catalogue is sent to the
    areas if it is small. URL and query parameters follow the endpoint's style.
    """
    series = catalog.join(endpoints.select("dataset", "style", "base_url"), "dataset", "inner")
    series = series.select("dataset", "code", "style", "base_url").distinct()
    rows = areas.select("area_code").crossJoin(small_table(series))
    b, a, c, s = F.col("base_url"), F.col("area_code"), F.col("code"), F.col("style")
    url = (
        F.when(s == "paged", F.concat(b, F.lit("/area/"), a, F.lit("/series/"), c))
        .when(s == "odata", F.concat(b, F.lit("/"), c))
        .when(s == "keyed", F.concat(b, F.lit("/"), c, F.lit("/"), a))
    )
    params = (
        F.when(
            s == "paged",
            F.create_map(
                F.lit("format"), F.lit("json"),
                F.lit("date"), F.lit(f"{start}:{end}"),
                F.lit("per_page"), F.lit("500"),
            ),
        )
        .when(
            s == "odata",
            F.create_map(
                F.lit("$filter"), F.concat(F.lit("SpatialDim eq '"), a, F.lit("'"))
            ),
        )
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    return rows.select("dataset", "area_code", "code", "style", url.alias("url"), params.alias("params"))


def fetch_status(plan: DataFrame, series: DataFrame) -> DataFrame:
    """Per planned request: ``ok`` with its number of years with a value, else ``no data``.

    ``series`` holds the latest usable points, one row per request and year.
    Both sides have one row per request, so the join on the request is free
    of hot keys.
    """
    counts = (
        series.filter(F.col("value").isNotNull())
        .groupBy(*REQUEST)
        .agg(F.count_distinct("year").alias("n"))
    )
    out = plan.select(*REQUEST).join(counts, REQUEST, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        *REQUEST,
        F.when(n > 0, F.lit("ok")).otherwise(F.lit("no data")).alias("status"),
        n.alias("n_points"),
    )


def retry_schedule(
    responses: DataFrame,
    statuses: Sequence[int] = RETRY_STATUSES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Requests whose latest landed attempt failed in a retryable way.

    The latest row per request (greatest ``fetched_at``, then
    ``response_id``) comes from one partial aggregation, so refetch-heavy
    requests shrink map-side. Both times and ids are put into one number, by
    which rows are hashed and never sorted. A retry is due for a retryable status (or no
    response) below the last allowed attempt; the delay doubles per attempt
    from one second, capped at a minute, with up to 50% jitter.
    """
    order = F.unix_micros("fetched_at").cast("decimal(38,0)") * F.lit(SPACING) + F.col("response_id")
    rows = responses.select(*REQUEST, "fetched_at", "status", "attempt", order.cast("decimal(38,0)").alias("order"))
    last = rows.groupBy(*REQUEST).agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("status", "order").alias("status"),
        F.max_by("attempt", "order").alias("attempt"),
    )
    status, attempt = F.col("status"), F.col("attempt")
    due = (status.isNull() | status.isin(list(statuses))) & (attempt < max_attempts - 1)
    delay = F.least(F.pow(F.lit(2.0), attempt.cast("double")), F.lit(MAX_DELAY_S))
    not_before = F.timestamp_micros(
        F.unix_micros(F.col("fetched_at")) + (delay * F.lit(1_000_000)).cast("long")
    )
    return last.filter(due).select(
        *REQUEST,
        (attempt + 1).cast("int").alias("next_attempt"),
        delay.alias("min_delay_s"),
        (delay * F.lit(JITTER)).alias("max_delay_s"),
        not_before.alias("not_before"),
    )


def retry_rounds(
    responses: DataFrame,
    land: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Plan, land and plan again until no request is due; returns all landed rows.

    ``land`` takes a retry plan and returns the newly landed response rows
    (the fetcher itself lives outside Spark). Only each round's new rows are
    written to the shared folder and read back, so lineage stays short, a
    lost executor costs one round at most, and the landed table is never
    rewritten. Attempts are capped, so the loop ends; a round that lands
    nothing while requests are due is an error.
    """
    spark = responses.sparkSession
    landed = responses
    while not (plan := retry_schedule(landed)).isEmpty():
        path = run_folder(spark, "retry-round")
        land(plan).select(*responses.columns).write.parquet(path)
        new = spark.read.schema(responses.schema).parquet(path)
        if new.isEmpty():
            raise RuntimeError("requests are due, but the retry round landed no response")
        landed = landed.unionByName(new)
    return landed


def coverage_cube(series: DataFrame, catalog: DataFrame, endpoints: DataFrame, areas: DataFrame, first: int, last: int) -> DataFrame:
    """Expected and present values by area level, dataset and year, with every subtotal; summed columns are null.

    A value is expected for every area, every catalogued series whose dataset
    has an endpoint, and every year from ``first`` to ``last``. ``series`` has
    the present ones, a row per ``(dataset, area_code, code, year)``. Of rows
    that share an area code, the one with the greatest ``area_id`` counts.

    Values are counted per area before they are summed up, so an area's
    series enter the eight groupings as one row a dataset and year.
    """
    by = ["level", "dataset", "year"]
    listed = catalog.join(small_table(endpoints.select("dataset").distinct()), "dataset", "left_semi").select("dataset", "code").distinct()
    newest = areas.groupBy("area_code").agg(F.max(F.struct("area_id", "level"))["level"].alias("level"))
    years = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year")
    # A row per level, dataset and year: few, whatever the number of areas.
    expected = newest.groupBy("level").agg(F.count(F.lit(1)).alias("areas")).crossJoin(
        listed.groupBy("dataset").agg(F.count(F.lit(1)).alias("codes"))
    ).select("level", "dataset", (F.col("areas") * F.col("codes")).alias("n"), years)
    present = series.select("dataset", "area_code", "code", "year").filter(F.col("year").between(first, last))
    present = present.join(small_table(listed), ["dataset", "code"], "left_semi").join(newest, "area_code")
    present = present.groupBy(*by, "area_code").agg(F.count(F.lit(1)).alias("n"))

    def summed(rows: DataFrame, *sums) -> DataFrame:
        return rows.cube(*by).agg(F.grouping_id().alias("kind"), *sums)

    whole = summed(expected, F.sum("n").alias("n_expected"))
    have = summed(present, F.sum("n").alias("_n"), F.count_distinct("area_code").alias("_areas"))
    # The kind of total and its columns identify a row, null levels included.
    same = [whole[c].eqNullSafe(have[c]) for c in by] + [whole["kind"] == have["kind"]]
    n = F.coalesce("_n", F.lit(0))
    return whole.join(have, same, "left").select(
        *[whole[c] for c in by], "n_expected", n.alias("n_present"), (100 * n / F.col("n_expected")).alias("coverage_pct"),
        F.coalesce("_areas", F.lit(0)).alias("n_areas"),
    )


def reported_coverage(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued request: the years that its response lists, and how many of them have a value.

    Takes ``latest_responses`` with null points kept. A series that is null
    throughout has a row with no year with a value; one that lists nothing has none.
    """
    named = label_indicators(latest.filter(F.size("points") > 0), catalog)
    listed = F.array_distinct("points.year")
    valued = F.array_distinct(F.filter("points", lambda p: p["value"].isNotNull())["year"])
    return named.select(
        "dataset", "area_code", "code", "indicator",
        F.array_min(listed).alias("first_year"), F.array_max(listed).alias("last_year"),
        F.size(listed).cast("long").alias("years_listed"), F.size(valued).cast("long").alias("years_with_value"),
    )


def source_manifest(
    obs: DataFrame,
    areas: DataFrame,
    datasets: Sequence[str],
    run_stamp,
) -> DataFrame:
    """Per area and source: the number of years its wide table holds, 0 when empty.

    ``obs`` holds labelled points ``(dataset, area_code, year, ...)``. Every
    area gets a row for every source by exploding the (short) source list.
    """
    years = obs.groupBy("dataset", "area_code").agg(F.count_distinct("year").alias("n"))
    grid = areas.select(
        F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"), "area_code"
    )
    return grid.join(years, ["dataset", "area_code"], "left").select(
        "dataset",
        "area_code",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
        F.lit(run_stamp).cast("timestamp").alias("run_stamp"),
    )
