"""Estimates for every cell of a sparse panel, each from other cells only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.session import run_folder, small_table

# Areas are dealt into this many parts; an estimate from other areas leaves out the cell's own part.
PARTS = 16


def _others(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key, an array with the mean over all other parts for each part; null without any value there.

    The other parts are added up, instead of taking the own one off the total,
    so a cell's value can't show in its own estimate by rounding.
    """
    parts = rows.groupBy(*keys, "part").agg(F.sum("value").alias("s"), F.count("value").cast("double").alias("n"))
    sums = parts.groupBy(*keys).agg(*[F.map_from_entries(F.collect_list(F.struct("part", c))).alias(c) for c in ("s", "n")])
    every = F.sequence(F.lit(0), F.lit(PARTS - 1))

    def total(column: str, part: Column) -> Column:
        return F.aggregate(
            F.filter(every, lambda k: k != part), F.lit(0.0),
            lambda a, k: a + F.coalesce(F.try_element_at(F.col(column), k), F.lit(0.0)),
        )

    means = F.transform(every, lambda part: F.try_divide(total("s", part), total("n", part)))
    return sums.select(*keys, means.alias(name))


def complete_cells(series: DataFrame) -> DataFrame:
    """``(area_code, year, code, known, estimate)`` for every area and year with a value, and every code that has one.

    Takes one row per ``(area_code, code, year)`` with its ``value``. A cell
    lies on the line between the area's nearest other years with a value of
    that code, or equals the nearest one at either end. An area without any
    other value of the code takes the mean of other areas: in that year, else
    over all years. Where no other area reports the code either, all values of
    other areas count, and 0 if there are none. A cell's own value never
    takes part.

    Only known values are shuffled. The cells, many times as many, are made
    from one row per area that holds all its series.
    """
    part = F.pmod(F.xxhash64("area_code"), F.lit(PARTS)).cast("int").alias("part")
    # Stored, as several aggregations read it and it may be costly to decode.
    spark, path = series.sparkSession, run_folder(series.sparkSession, "known-cells")
    series.filter(F.abs("value") < float("inf")).select("area_code", "code", "year", "value", part).write.parquet(path)
    known = spark.read.parquet(path)
    points = known.groupBy("area_code", "part", "code").agg(F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points"))
    areas = points.groupBy("area_code", "part").agg(
        F.array_distinct(F.flatten(F.collect_list("points.year"))).alias("years"),
        F.map_from_entries(F.collect_list(F.struct("code", "points"))).alias("series"),
    )
    # The result has a row for each of these pairs and year; there are as many codes as the catalogue has.
    codes = small_table(_others(known, ["code"], "by_code").crossJoin(_others(known, [], "by_all")))
    rows = areas.crossJoin(codes).withColumn("points", F.try_element_at("series", F.col("code")))
    # Each year with the number of the series' points before it.
    years = F.transform("years", lambda y: F.struct(y.alias("year"), F.size(F.filter("points", lambda p: p["year"] < y)).alias("n")))
    cells = rows.select("area_code", "part", "code", "by_code", "by_all", "points", F.inline(years))

    n, here = F.col("n"), F.get("points", F.col("n"))
    known_here = F.when(here["year"] == F.col("year"), here["value"])
    a, b = F.get("points", n - 1), F.get("points", F.when(known_here.isNotNull(), n + 1).otherwise(n))
    line = a["value"] + (b["value"] - a["value"]) * (F.col("year") - a["year"]) / (b["year"] - a["year"])
    own = F.col("part")
    cells = cells.select(
        "area_code", "year", "code", "part", known_here.alias("known"), F.coalesce(line, a["value"], b["value"]).alias("near"),
        F.coalesce(F.get("by_code", own), F.get("by_all", own), F.lit(0.0)).alias("far"),
    )
    cells = cells.join(small_table(_others(known, ["code", "year"], "by_year")), ["code", "year"], "left")
    return cells.select(
        "area_code", "year", "code", "known", F.coalesce("near", F.get("by_year", own), "far").alias("estimate")
    )
