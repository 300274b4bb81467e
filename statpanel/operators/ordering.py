"""Ordering: numbered sorts, leading rows and latest-period rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.columns import clean, col
from statpanel.session import small_table

KEYS = ("area_code", "year")


def sort_columns(df: DataFrame, keys: Sequence[str] = KEYS) -> list[Column]:
    """Total order: ``keys`` first, then every other column in table order.

    All ascending with NULL (and NaN) last. Strings compare by code point.
    """
    dt = {f.name: f.dataType for f in df.schema.fields}
    order = list(keys) + [c for c in df.columns if c not in keys]
    return [clean(col(c), dt[c]).asc_nulls_last() for c in order]


def sort_panel(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every row with ``position``, its 1-based place in the total order.

    A distributed range sort; positions are then numbered without moving
    the rows to one task: each row carries its partition and its index
    within it (``monotonically_increasing_id``), the sorted result is
    checkpointed to the shared folder so those ids are stable, and a
    per-partition count (one row per partition) gives each partition's
    offset.
    """
    dt = {f.name: f.dataType for f in df.schema.fields}
    ordered = df.select(*[clean(col(c), dt[c]).alias(c) for c in df.columns]).orderBy(
        *sort_columns(df, keys)
    )
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_id"), 33)
    local = F.col("_id") - F.shiftleft(part, 33)
    sizes = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p",
        (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), part == F.col("_p"), "inner")
    position = (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long")
    return out.select(position.alias("position"), *[col(c) for c in df.columns])


# Rows of a total order that one task counts through.
RUN = 50_000


def running_count(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``sort_panel(df, keys)`` with ``before``: how many rows with a true ``flag`` come before each row.

    The order is cut into runs of equal length, so no task sees more than one
    run however the keys are spread. The runs' own counts, one row each, are
    summed first.
    """
    placed = sort_panel(df, keys).withColumn("_run", F.floor(F.col("position") / RUN))
    totals = placed.groupBy("_run").agg(F.count_if(col(flag)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("_run", F.coalesce(earlier, F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_run").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("_inside", F.coalesce(F.count_if(col(flag)).over(inside), F.lit(0)))
    out = counted.join(small_table(starts), "_run")
    return out.select("position", *[col(c) for c in df.columns], (F.col("_start") + F.col("_inside")).alias("before"))


def first_rows(df: DataFrame, n: int = 1000, keys: Sequence[str] = KEYS) -> DataFrame:
    """The first ``n`` rows in the total order, numbered from 1.

    Planned as a distributed top-k (``TakeOrderedAndProject``); only ``n``
    rows ever meet in one task.
    """
    dt = {f.name: f.dataType for f in df.schema.fields}
    top = df.select(*[clean(col(c), dt[c]).alias(c) for c in df.columns]).orderBy(
        *sort_columns(df, keys)
    ).limit(n)
    w = Window.orderBy(*sort_columns(df, keys))
    return top.select(F.row_number().over(w).cast("long").alias("position"), *[col(c) for c in df.columns])


def latest_period_rows(
    df: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Every row at its group's greatest period, ties and repeats kept.

    The greatest period per group is a partial aggregation; the rows are
    then matched on ``(*by, period)``, so a hot group is spread over its
    periods instead of landing in one window partition.
    """
    latest = df.groupBy(*[col(b) for b in by]).agg(F.max(col(period)).alias(period))
    dt = {f.name: f.dataType for f in df.schema.fields}
    rows = df.join(latest, [*by, period], "left_semi")
    return rows.select(*[clean(col(c), dt[c]).alias(c) for c in df.columns])
