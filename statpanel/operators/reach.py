"""How many areas and requests were refreshed over any span of days, from stored daily sketches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.session import run_folder
from statpanel.sources.responses import REQUEST

DAY = 86_400_000_000
# Sketches of 2^14 registers count within 5 % with near certainty, and small numbers almost exactly.
PRECISION = 14
COUNTED = ("requests", "areas")


def add_refreshes(responses: DataFrame, root: str) -> None:
    """Adds a summary of each day on which a response of ``responses`` with status 200 was fetched (UTC).

    Only these responses are read. Summaries merge, so a day may come in
    parts, and one that comes twice changes nothing.
    """
    good = responses.filter(F.col("status") == 200).select(
        F.floor(F.unix_micros("fetched_at") / DAY).cast("int").alias("day"),
        F.concat_ws("\0", *REQUEST).alias("request"), "area_code",
    )
    good.groupBy("day").agg(
        F.hll_sketch_agg("request", PRECISION).alias("requests"), F.hll_sketch_agg("area_code", PRECISION).alias("areas")
    ).write.parquet(f"{root}/part-{uuid.uuid4().hex}")


def _either(a: Column, b: Column) -> Column:
    """The union of two sketches, of which any may be missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.hll_union(a, b)).otherwise(F.coalesce(a, b))


def refresh_reach(spark: SparkSession, root: str, spans: Sequence[int]) -> DataFrame:
    """``(day, span_days, n_requests, n_areas)``: distinct requests and areas refreshed in the ``span_days`` up to a day.

    Days run from the first refresh to the last, days without any included.

    Summaries of 1, 2, 4, ... days up to each day are built from one another.
    A span is the union of two of them that may overlap, as what both hold
    counts once. So each number takes two sketches, however long its span.
    """
    parts = spark.read.schema("day int, requests binary, areas binary").option("recursiveFileLookup", "true").parquet(root)
    daily = parts.groupBy("day").agg(*[F.hll_union_agg(c).alias(c) for c in COUNTED])
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], "day date, span_days int, n_requests long, n_areas long")
    grid = spark.range(first, last + 1).select(F.col("id").cast("int").alias("day"))
    levels, found, size = grid.join(daily, "day", "left"), None, 1
    for span in sorted(set(spans)):
        levels = _written(levels, "reach") if found is None else levels
        while size * 2 <= span:
            levels, size = _written(_joined(levels, size), "reach"), size * 2
        both = _joined(levels, span - size) if span > size else levels
        numbers = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("long").alias(f"n_{c}") for c in COUNTED]
        rows = both.select(F.date_from_unix_date("day").alias("day"), F.lit(span).alias("span_days"), *numbers)
        found = rows if found is None else found.union(rows)
    return found


def _joined(levels: DataFrame, back: int) -> DataFrame:
    """Each day's summary with the one from ``back`` days before."""
    before = levels.select((F.col("day") + back).alias("day"), *[F.col(c).alias(f"_{c}") for c in COUNTED])
    return levels.join(before, "day", "left").select("day", *[_either(F.col(c), F.col(f"_{c}")).alias(c) for c in COUNTED])


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
