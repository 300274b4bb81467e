"""How landed data changed over time, and where its sources disagree."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions import envelopes as env
from statpanel.operators.ordering import running_count
from statpanel.operators.requests import RETRY_STATUSES
from statpanel.session import run_folder
from statpanel.sources.responses import REQUEST, decode

DAY = 86_400_000_000
SAME = 1e-9


def _day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(DAY)).cast("int")


def usable_series(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """``(request, fetched_at, response_id, series)`` of every usable response, decoded once and stored.

    ``series`` holds a ``(year, value)`` for each year with a value, the
    year's values averaged. Copies of a response stay.
    """
    spark, path = responses.sparkSession, run_folder(responses.sparkSession, "usable-series")
    series = F.transform(
        env.group_by_year(F.col("points")),
        lambda g: F.struct(g["year"].alias("year"), env.items_mean(g["items"]).alias("value")),
    )
    usable = decode(responses.filter(F.col("status") == 200), endpoints)
    usable.select(*REQUEST, "fetched_at", "response_id", series.alias("series")).write.parquet(path)
    return spark.read.parquet(path).filter(F.col("series").isNotNull())


def series_revisions(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Every yearly value that changed between successive usable responses to a request.

    A year that only one of the two holds counts as changed and is null on the
    other side. Copies of a response equal each other, so they add nothing.

    A request that was fetched very often is compared day by day: within a day
    each response follows the one before, and a day's first one follows the
    last of the request's previous day. Decoded series are stored once for both.
    """
    rows = usable_series(responses, endpoints).select(
        *REQUEST, _day(F.col("fetched_at")).alias("day"), F.struct("fetched_at", "response_id", "series").alias("new")
    )
    last = rows.groupBy(*REQUEST, "day").agg(F.max("new").alias("last"))
    days = last.select(*REQUEST, "day", F.lag("last").over(Window.partitionBy(*REQUEST).orderBy("day")).alias("before"))
    earlier = F.lag("new").over(Window.partitionBy(*REQUEST, "day").orderBy("new"))
    pairs = rows.withColumn("earlier", earlier).join(days, [*REQUEST, "day"])
    pairs = pairs.select(*REQUEST, "new", F.coalesce("earlier", "before").alias("old")).filter(F.col("old").isNotNull())
    maps = pairs.select(
        *REQUEST, "old", "new",
        F.map_from_entries("old.series").alias("was"), F.map_from_entries("new.series").alias("now"),
    )
    year = F.explode(F.array_union(F.map_keys("was"), F.map_keys("now"))).alias("year")
    values = maps.select("*", year).withColumns({
        "old_value": F.try_element_at("was", F.col("year")), "new_value": F.try_element_at("now", F.col("year")),
    })
    a, b = F.col("old_value"), F.col("new_value")
    same = F.coalesce(F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return values.filter(~same).select(
        *REQUEST, "year", "old_value", "new_value",
        F.col("old.response_id").alias("old_response_id"), F.col("new.response_id").alias("new_response_id"),
        F.col("old.fetched_at").alias("old_fetched_at"), F.col("new.fetched_at").alias("new_fetched_at"),
    )


def _first_arrivals(deliveries: DataFrame) -> DataFrame:
    """``(response_id, arrived_at)``: a response arrives with its first delivery."""
    return deliveries.groupBy("response_id").agg(F.min("arrived_at").alias("arrived_at"))


def known_at(
    responses: DataFrame, deliveries: DataFrame, endpoints: DataFrame, moments: Sequence[datetime]
) -> DataFrame:
    """What was known of each requested series at each of some ``moments``: ``(request, moment, fetched_at,
    response_id, series)``.

    A request shows its newest usable response (by ``fetched_at``, then
    ``response_id``) among those that had arrived before the moment; until
    one has, it has no row. Responses that were never delivered don't count.
    ``inline`` the ``series`` for single points. Moments without a time zone
    are in UTC.

    Responses are reduced to the newest of each request and stretch between
    moments. The newest so far is then carried from stretch to stretch, so
    moments and responses are never paired.
    """
    ends = sorted({m if m.tzinfo else m.replace(tzinfo=timezone.utc) for m in moments})
    if not ends:
        raise ValueError("no moment is asked for")
    micros = F.array(*[F.lit(round(m.timestamp() * 1e6)).cast("long") for m in ends])
    # The first moment that comes after an arrival, counted from 0.
    slot = F.size(F.filter(micros, lambda m: m <= F.unix_micros("arrived_at"))).alias("slot")
    arrived = usable_series(responses, endpoints).join(_first_arrivals(deliveries), "response_id")
    newest = F.max(F.struct("fetched_at", "response_id", "series"))
    slots = arrived.select("*", slot).filter(F.col("slot") < len(ends)).groupBy(*REQUEST, "slot").agg(newest.alias("new"))
    by_slot = Window.partitionBy(*REQUEST).orderBy("slot")
    until = F.coalesce(F.lead("slot").over(by_slot), F.lit(len(ends))) - 1
    shown = slots.select(*REQUEST, F.max("new").over(by_slot).alias("new"), F.sequence("slot", until).alias("slots"))
    return shown.select(*REQUEST, F.explode("slots").alias("slot"), "new").select(
        *REQUEST, F.timestamp_micros(F.get(micros, F.col("slot"))).alias("moment"), "new.*"
    )


def series_as_of(responses: DataFrame, deliveries: DataFrame, endpoints: DataFrame) -> DataFrame:
    """What was known of each requested series at every month's end (UTC), in one row per request and month.

    Months run to the last one in which any response arrived. ``n_points``
    counts the years with a value; the last of them is shown.
    """
    landed = responses.select("response_id").join(_first_arrivals(deliveries), "response_id")
    first, last = landed.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    if first is None:
        first = last = 0
    first, last = (datetime.fromtimestamp(t // 1_000_000, timezone.utc) for t in (first, last))
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    ends = [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in months]
    latest = F.array_max("series")
    month = F.add_months(F.date_from_unix_date(_day(F.col("moment"))), -1)
    return known_at(responses, deliveries, endpoints, ends).select(
        *REQUEST, month.alias("month"), "response_id", "fetched_at", F.size("series").cast("long").alias("n_points"),
        latest["year"].alias("last_year"), latest["value"].alias("last_value"),
    )


def outage_impact(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs of two or more failed responses of a dataset, by time of fetching, and what they cost.

    An outage lasts until the dataset's next response that didn't fail.
    ``n_requests`` failed in it, ``n_unrecovered`` of them never got a status
    200 later on, and ``n_deliveries`` of the dataset still arrived meanwhile.

    All responses that follow the same number of successes form one run with
    the success that ends it, so one aggregation finds runs of any length.
    Deliveries are counted as the difference between two running counts, at
    an outage's start and at its end.
    """
    run = ["dataset", "before"]
    rows = responses.select(*REQUEST, "response_id", "fetched_at", "status").dropDuplicates(["response_id"])
    failed = F.col("status").isNull() | F.col("status").isin(list(RETRY_STATUSES))
    placed = running_count(rows.withColumn("good", ~failed), ["dataset", "fetched_at", "response_id"], "good")
    path = run_folder(responses.sparkSession, "response-runs")
    placed.write.parquet(path)
    placed = responses.sparkSession.read.parquet(path)

    bad = ~F.col("good")
    # Rows stand in order, so the least position marks a run's first failure.
    start = F.min(F.when(bad, F.struct("position", "response_id", "fetched_at")))
    runs = placed.groupBy(*run).agg(
        start.alias("first"), F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("ended_at"), F.count_if(bad).alias("n_failed")
    ).filter(F.col("n_failed") > 1)
    requests = placed.filter(bad).groupBy(*run, "area_code", "code").agg(F.max("position").alias("position"))
    mended = placed.filter(F.col("status") == 200).groupBy(*REQUEST).agg(F.max("position").alias("mended"))
    lost = F.coalesce(F.col("mended") < F.col("position"), F.lit(True))
    costs = requests.join(mended, REQUEST, "left").groupBy(*run).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(lost).alias("n_unrecovered")
    )
    outages = runs.join(costs, run).select(
        "dataset", F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
        "ended_at", "n_failed", "n_requests", "n_unrecovered",
    )
    path = run_folder(responses.sparkSession, "outages")
    outages.write.parquet(path)
    outages = responses.sparkSession.read.parquet(path)

    arrivals = deliveries.join(rows.select("response_id", "dataset"), "response_id")
    events = arrivals.select(
        "dataset", F.col("arrived_at").alias("at"), F.lit(True).alias("delivery"),
        F.lit(None).cast("long").alias("outage"), F.lit(0).alias("sign"),
    )
    for time, sign in (("started_at", -1), ("ended_at", 1)):
        events = events.union(outages.select("dataset", time, F.lit(False), "first_response_id", F.lit(sign)))
    # A moment comes before the deliveries of the same time; an open end comes last.
    counted = running_count(events, ["dataset", "at", "delivery"], "delivery").filter(~F.col("delivery"))
    during = counted.groupBy(F.col("outage").alias("first_response_id")).agg(F.sum(F.col("sign") * F.col("before")).alias("n_deliveries"))
    return outages.join(during, "first_response_id").select(
        "dataset", "first_response_id", "started_at", "ended_at", "n_failed", "n_requests", "n_unrecovered", "n_deliveries"
    )


def late_arrivals(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per dataset and UTC day of arrival: how many responses came, and how many after a newer one.

    A response arrives with its first delivery. It is late if a response to
    the same request with a greater ``fetched_at`` arrived strictly earlier;
    ``max_behind_s`` tells how far the latest one had moved on. The newest
    arrival so far is kept per day and then over days, so a request with very
    many responses is spread over its days.
    """
    landed = responses.select("response_id", *REQUEST, "fetched_at").dropDuplicates(["response_id"])
    rows = landed.join(_first_arrivals(deliveries), "response_id").select(
        *REQUEST, F.unix_micros("fetched_at").alias("fetched"), F.unix_micros("arrived_at").alias("arrived"),
        _day(F.col("arrived_at")).alias("day"),
    )
    by_day = rows.groupBy(*REQUEST, "day").agg(F.max("fetched").alias("newest"))
    past = Window.partitionBy(*REQUEST).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select(*REQUEST, "day", F.max("newest").over(past).alias("before"))
    today = Window.partitionBy(*REQUEST, "day").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("today", F.max("fetched").over(today)).join(before, [*REQUEST, "day"])
    behind = F.greatest("before", "today") - F.col("fetched")
    return seen.groupBy("dataset", F.date_from_unix_date("day").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(behind > 0).alias("n_late"),
        (F.max(F.when(behind > 0, behind)) / F.lit(1e6)).alias("max_behind_s"),
    )


def reconcile_sources(observations: DataFrame) -> DataFrame:
    """Where two or more sources report the same area, year and indicator: their range and its ends.

    Takes ``(source, area_code, year, indicator, value)``. Area codes compare
    without outer spaces and in upper case. Null, NaN and infinite values don't
    count. Different values of one source are averaged first.

    Cells of a single source, by far the most, go first. That takes one sort by
    cell, where an aggregation would hold every value in memory. The number of
    partitions is fixed, as adaptive execution would merge them by packed size.
    """
    finite = F.abs("value") < float("inf")
    cells = observations.filter(finite & ~F.isnan("value")).select(
        "source", F.upper(F.trim("area_code")).alias("area_code"), "year", "indicator", "value"
    )
    cell = ["area_code", "year", "indicator"]
    parts = int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = Window.partitionBy(*cell)
    shared = cells.repartition(parts, *cell).withColumns({"_a": F.min("source").over(here), "_b": F.max("source").over(here)})
    means = shared.filter("_a < _b").drop("_a", "_b").distinct().groupBy(*cell, "source").agg(F.avg("value").alias("value"))
    found = means.groupBy(*cell).agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.min(F.struct("value", "source")).alias("low"),
        F.max("value").alias("highest"),
        F.min(F.struct(-F.col("value"), "source"))["source"].alias("highest_source"),
    ).filter(F.col("n_sources") > 1)
    low, high = F.col("low.value"), F.col("highest")
    spread = F.coalesce(F.try_divide(100 * (high - low), F.greatest(F.abs(low), F.abs(high))), F.lit(0.0))
    return found.select(
        *cell, "n_sources", low.alias("lowest"), F.col("low.source").alias("lowest_source"), "highest",
        "highest_source", spread.alias("spread_pct"),
    )
