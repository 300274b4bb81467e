"""Landed API responses: reading, envelope checks and decoding.

A *request* is ``(dataset, area_code, code)``. Responses to one request can be
landed many times (retries, refetches, rows delivered twice). The jobs here
decode every body where it lies, in the scan stage, and only then shuffle
small per-request aggregates, so a request that was fetched thousands of
times (the nation's series) never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions import envelopes as env
from statpanel.session import small_table, spread

REQUEST = ["dataset", "area_code", "code"]

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Verdicts of the envelope check, in the order they are tested.
REASONS = (
    "no_response",
    "http_error",
    "unknown_dataset",
    "empty_body",
    "not_json",
    "wrong_shape",
    "bad_item",
    "ok",
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses with their declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def attach_style(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add each response's envelope ``style``; NULL when its dataset has no endpoint."""
    styles = small_table(endpoints.select("dataset", "style").dropDuplicates(["dataset"]))
    return responses.join(styles, "dataset", "left")


def _reason(status: Column, style: Column, body: Column, decoded: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(style.isNull(), F.lit("unknown_dataset"))
        .when(body.isNull() | body.rlike(r"(?U)^\s*$"), F.lit("empty_body"))
        .otherwise(decoded["reason"])
    )


def decode(
    responses: DataFrame, endpoints: DataFrame, spread_input: bool = True, keep_nulls: bool = False,
    path: str = "$.values",
) -> DataFrame:
    """Check and decode every landed response, one output row per input row.

    Adds ``style``, ``reason`` (one of ``REASONS``) and ``points`` (NULL
    unless the reason is ``ok``). The body is parsed once per row.
    ``spread_input`` spreads a scan of few splits over all cores first; pass
    False when the input was already spread. ``keep_nulls`` keeps the points of
    paged items without a value; ``path`` is where keyed bodies hold their entries.

    An object that repeats a key is valid JSON, and its last value holds.
    Spark rejects it unless the session allows it, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    styled = attach_style(spread(responses) if spread_input else responses, endpoints)
    cols = [c for c in styled.columns if c != "body"]
    parsed = styled.select(*cols, "body", env.parse(F.col("body")).alias("_v"))
    decoded = parsed.select(
        *cols, "body", env.by_style(F.col("style"), F.col("_v"), keep_nulls, path).alias("_d")
    )
    reason = _reason(F.col("status"), F.col("style"), F.col("body"), F.col("_d"))
    return decoded.select(
        *cols,
        "body",
        reason.alias("reason"),
        F.when(reason == "ok", F.col("_d")["points"]).alias("points"),
    )


def _restrict(responses: DataFrame, datasets: Iterable[str] | None) -> DataFrame:
    if datasets is None:
        return responses
    return responses.filter(F.col("dataset").isin(list(datasets)))


def decode_style(responses: DataFrame, endpoints: DataFrame, style: str, **options) -> DataFrame:
    """Points of the status-200 responses of one style, each response once.

    Output ``(response_id, dataset, area_code, code, pos, year, value)``. A
    response that fails its envelope check gives no rows. Rows delivered twice
    share ``response_id`` and are collapsed after decoding, on the small point
    rows rather than on the bodies. ``options`` are those of ``decode``.
    """
    chosen = endpoints.filter(F.col("style") == style)
    eligible = spread(responses.filter(F.col("status") == 200)).join(
        small_table(chosen.select("dataset")), "dataset", "left_semi"
    )
    decoded = decode(eligible, chosen, spread_input=False, **options)
    # ``points`` is NULL unless the body is usable, so exploding it drops the
    # rest without a filter on ``reason``. The outer form keeps the optimizer
    # from inferring a ``size(points) > 0`` filter below the decode, which
    # would evaluate the whole decode a second time.
    points = decoded.select(
        "response_id", "dataset", "area_code", "code", F.inline_outer("points")
    ).filter(F.col("pos").isNotNull())
    return points.dropDuplicates(["response_id", "pos"]).select(
        "response_id", "dataset", "area_code", "code", "pos", "year", "value"
    )


def decode_paged_json(responses: DataFrame, endpoints: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Points of paged array envelopes, key ``(response_id, pos)``; those without a value only on request."""
    return decode_style(responses, endpoints, "paged", keep_nulls=keep_nulls)


def decode_odata_json(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Points of OData object envelopes, key ``(response_id, pos)``; years may repeat."""
    return decode_style(responses, endpoints, "odata")


def decode_keyed_json(responses: DataFrame, endpoints: DataFrame, path: str = "$.values") -> DataFrame:
    """Points of keyed year-to-value envelopes, key ``(response_id, year)``; ``path`` leads to deeper entries."""
    return decode_style(responses, endpoints, "keyed", path=path).drop("pos")


def quarantine(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One reason per distinct ``response_id``: the first problem found, or ``ok``.

    The reason is computed where each row lies; only the narrow reason rows
    (no bodies) are shuffled to collapse rows delivered twice.
    """
    return response_reasons(decode(responses, endpoints))


def write_checked(responses: DataFrame, endpoints: DataFrame, path: str) -> DataFrame:
    """Check every landed row once and store it with its ``reason``.

    The table is partitioned by ``usable``. ``usable=false`` is the
    quarantine: rows as they landed. ``usable=true`` holds the rows passed on,
    already decoded: their ``points`` take the place of the body, which isn't
    written again. Returns the stored table.
    """
    ok = F.col("reason") == "ok"
    kept = [F.when(~ok, F.col("body")).alias("body") if c == "body" else c for c in responses.columns]
    checked = decode(responses, endpoints).select(*kept, "reason", "points", ok.alias("usable"))
    checked.write.partitionBy("usable").parquet(path)
    stored = responses.sparkSession.read.parquet(path)  # folder names come back as text
    return stored.withColumn("usable", F.col("usable").cast("boolean"))


def response_reasons(checked: DataFrame) -> DataFrame:
    """One reason per distinct ``response_id`` from a table of checked rows."""
    return checked.select(
        "response_id", "dataset", "area_code", "code", "fetched_at", "reason"
    ).dropDuplicates(["response_id"])


def latest_responses(
    responses: DataFrame,
    endpoints: DataFrame,
    datasets: Iterable[str] | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Each request's latest usable response: ``(request, fetched_at, response_id, points)``.

    Usable means status 200 and a body that passes its style's envelope
    check. Latest means greatest ``fetched_at``, then greatest
    ``response_id``; copies of a row count once. ``points`` is empty when that
    response has none; it still supersedes older ones.

    Superseded responses go before any point is unfolded: bodies are decoded
    in the scan stage and one partial-then-final aggregation per request keeps
    the winner, so a request fetched many times shrinks before the shuffle.
    """
    rows = _restrict(responses, datasets).filter(F.col("status") == 200)
    usable = F.when(F.col("points").isNotNull(), F.struct("fetched_at", "response_id", "points"))
    best = decode(rows, endpoints, keep_nulls=keep_nulls).groupBy(*REQUEST).agg(F.max(usable).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(*REQUEST, "b.*")


def latest_usable(
    responses: DataFrame,
    endpoints: DataFrame,
    datasets: Iterable[str] | None = None,
) -> DataFrame:
    """Per request, the points of its latest usable response, grouped by year.

    Output: one row per request and year of that response,
    ``(dataset, area_code, code, year, response_id, fetched_at, items)`` with
    ``items`` the ``(pos, value)`` pairs of that year in body order.
    """
    return points_by_year(latest_responses(responses, endpoints, datasets))


def points_by_year(latest: DataFrame) -> DataFrame:
    """One row per response and year from rows holding ``points``."""
    years = latest.select(
        *REQUEST, "response_id", "fetched_at", F.explode(env.group_by_year(F.col("points"))).alias("g")
    )
    return years.select(*REQUEST, "g.year", "response_id", "fetched_at", "g.items")


def latest_series(
    responses: DataFrame,
    endpoints: DataFrame,
    datasets: Iterable[str] | None = None,
) -> DataFrame:
    """Latest usable points per request and year, the year's items averaged.

    Output ``(dataset, area_code, code, year, value, n_items, response_id,
    fetched_at)``.
    """
    latest = latest_usable(responses, endpoints, datasets)
    return latest.select(
        *REQUEST,
        "year",
        env.items_mean(F.col("items")).alias("value"),
        F.size("items").cast("long").alias("n_items"),
        "response_id",
        "fetched_at",
    )
