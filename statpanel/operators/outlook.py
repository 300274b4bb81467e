"""Panels that prediction work starts from, and a population forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.columns import col
from statpanel.operators.reshape import KEYS
from statpanel.operators.validate import Rule

# Years that a trend is learned from, and those that set its level.
TREND_YEARS = 15
LEVEL_YEARS = 5
# No area grows or shrinks by more than this share a year for long.
MAX_GROWTH = 0.1


def known_values(
    panel: DataFrame, rules: Sequence[Rule], first: int, last: int, keys: Sequence[str] = KEYS
) -> DataFrame:
    """One row per key with a year from ``first`` to ``last``, plausible values only.

    NaN, infinite values and values outside the bounds of a rule on their
    column count as missing. Where a key repeats, a column takes the mean of
    its different values, so repeated rows weigh nothing.
    """
    names = [c for c in panel.columns if c not in keys]

    def plausible(name: str) -> Column:
        value = col(name).cast("double")
        fits = F.abs(value) < float("inf")
        for rule in rules:
            if rule.column == name and rule.lo is not None:
                fits &= value >= rule.lo
            if rule.column == name and rule.hi is not None:
                fits &= value <= rule.hi
        return F.when(fits, value).alias(name)

    inside = panel.filter(col(keys[1]).between(first, last))
    # A key has few rows, so its different values are gathered, not told apart by a shuffle per column.
    seen = inside.select(*[col(k) for k in keys], *map(plausible, names)).groupBy(*[col(k) for k in keys]).agg(
        *[F.sort_array(F.collect_set(col(n))).alias(n) for n in names]
    )
    return seen.select(*[col(k) for k in keys], *[
        F.when(F.size(col(n)) > 0, F.aggregate(col(n), F.lit(0.0), lambda a, x: a + x) / F.size(col(n))).alias(n) for n in names
    ])


def prediction_panel(
    panel: DataFrame, rules: Sequence[Rule], first: int = 1950, last: int = 2025, keys: Sequence[str] = KEYS
) -> DataFrame:
    """``known_values`` with a row for every year between an area's first and last, inner gaps filled.

    A missing value between two known ones lies on the line between them;
    outside them it stays null. ``filled`` counts a row's interpolated values.
    The windows see one area's merged rows, at most one per year.
    """
    area, year = keys
    known = known_values(panel, rules, first, last, keys)
    names = [c for c in known.columns if c not in keys]
    by_year = Window.partitionBy(col(area)).orderBy(col(year))
    until = F.coalesce(F.lead(col(year)).over(by_year) - 1, col(year))
    grid = known.withColumn("_until", until).select(
        "*", F.explode(F.sequence(col(year), F.col("_until"))).alias("_year")
    ).select(
        col(area), F.col("_year").alias(year), *[F.when(F.col("_year") == col(year), col(n)).alias(n) for n in names]
    )
    so_far = by_year.rowsBetween(Window.unboundedPreceding, 0)
    from_here = by_year.rowsBetween(0, Window.unboundedFollowing)

    def between(name: str) -> Column:
        point = F.when(col(name).isNotNull(), F.struct(col(year).alias("year"), col(name).alias("value")))
        a, b = F.last(point, True).over(so_far), F.first(point, True).over(from_here)
        share = F.try_divide(col(year) - a["year"], b["year"] - a["year"])
        return F.coalesce(col(name), a["value"] + (b["value"] - a["value"]) * share)

    lines = grid.select("*", *[between(n).alias(f"_line_{i}") for i, n in enumerate(names)])
    drawn = [(col(n).isNull() & F.col(f"_line_{i}").isNotNull()).cast("int") for i, n in enumerate(names)]
    return lines.select(
        col(area), col(year), *[F.col(f"_line_{i}").alias(n) for i, n in enumerate(names)],
        sum(drawn, F.lit(0)).alias("filled"),
    )


def _median(values: Column) -> Column:
    s, n = F.sort_array(values), F.size(values)
    return (F.get(s, F.floor((n - 1) / 2).cast("int")) + F.get(s, F.floor(n / 2).cast("int"))) / 2


def forecast_growth(
    known: DataFrame, value: str, cutoff: int, years: int = 5, min_years: int = 10, keys: Sequence[str] = KEYS
) -> DataFrame:
    """``(area, year, forecast, actual)`` for the ``years`` after ``cutoff``.

    Takes one row per key. Areas with values in fewer than ``min_years``
    years up to the cutoff have no rows. Growth is the median slope between
    any two of an area's last ``TREND_YEARS`` values on a log scale, and the
    level is the median of its last ``LEVEL_YEARS`` values carried to the
    cutoff, so a mistyped value moves neither. Values below one count as one.
    Later values only show up in ``actual``.
    """
    area, year = keys
    point = F.struct(col(year).cast("int").alias("year"), col(value).alias("value"))
    points = known.filter(col(value).isNotNull()).groupBy(col(area)).agg(F.sort_array(F.collect_list(point)).alias("points"))
    past = F.filter("points", lambda p: p["year"] <= cutoff)
    rows = points.select(area, "points", past.alias("past")).filter(F.size("past") >= min_years)

    def recent(n: int) -> Column:
        return F.transform(
            F.slice("past", F.greatest(F.size("past") - (n - 1), F.lit(1)), n),
            lambda p: F.struct((p["year"] - cutoff).alias("t"), F.log(F.greatest(p["value"], F.lit(1.0))).alias("size")),
        )

    slopes = F.flatten(F.transform("trend", lambda a: F.transform(
        F.filter("trend", lambda b: b["t"] > a["t"]), lambda b: (b["size"] - a["size"]) / (b["t"] - a["t"])
    )))
    growth = F.greatest(F.least(_median(slopes), F.lit(MAX_GROWTH)), F.lit(-MAX_GROWTH))
    rows = rows.withColumn("trend", recent(TREND_YEARS)).withColumn("growth", growth)
    level = _median(F.transform(recent(LEVEL_YEARS), lambda p: p["size"] - F.col("growth") * p["t"]))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("ahead")
    later = F.filter("points", lambda p: p["year"] == F.col("ahead") + cutoff)
    return rows.select(area, "points", "growth", level.alias("level"), ahead).select(
        area, (F.col("ahead") + cutoff).alias(year),
        F.exp(F.col("level") + F.col("growth") * F.col("ahead")).alias("forecast"),
        F.get(later, 0)["value"].alias("actual"),
    )
