"""Areas that are alike: the nearest others by standardised features, through an index of cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.session import run_folder

# Areas of a cell, cells that an area's peers are sought in, cells that an area without all features stands in, and
# tasks that share a cell's questions.
CELL, VISITED, HOMES, TASKS = 2000, 12, 4, 8
BLOCK = 500
FOUND = "area_code string, peer_code string, distance double"


def standardised(series: DataFrame, codes: Sequence[str]) -> DataFrame:
    """``(area_code, v)``: each area's latest value of every code, less the mean, by the standard deviation.

    Mean and deviation are taken over the areas that have the code. A constant
    one becomes 0, and one that an area lacks NaN.
    """
    latest = series.filter(F.col("code").isin(list(codes))).groupBy("area_code").agg(*[
        F.max_by("value", F.when(F.col("code") == c, F.col("year"))).alias(f"f{k}") for k, c in enumerate(codes)
    ], *[F.count_if(F.col("code") == c).alias(f"n{k}") for k, c in enumerate(codes)])
    values = [F.when(F.col(f"n{k}") > 0, F.col(f"f{k}")) for k in range(len(codes))]
    facts = latest.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values], *[F.min(v) == F.max(v) for v in values]).first()
    mean, spread, same = (facts[k * len(codes) : (k + 1) * len(codes)] for k in range(3))
    scaled = [
        F.coalesce((v * 0 if flat else (v - F.lit(m)) / F.lit(s)), F.lit(float("nan"))) if m is not None else F.lit(float("nan"))
        for v, m, s, flat in zip(values, mean, spread, same)
    ]
    return latest.select("area_code", F.array(*scaled).alias("v"))


def distances(a: np.ndarray, b: np.ndarray, shared: int) -> np.ndarray:
    """Root of the mean squared difference over the features that both have; infinite if they share too few."""
    gap = a[:, None] - b[None]
    both = ~np.isnan(gap)
    count = both.sum(axis=2)
    total = np.where(both, gap, 0) ** 2
    return np.where(count >= shared, np.sqrt(total.sum(axis=2) / np.maximum(count, 1)), np.inf)


def similar_areas(vectors: DataFrame, peers: int = 5, shared: int = 4) -> DataFrame:
    """``FOUND``: for each area of ``(area_code, v)`` its ``peers`` nearest others; areas that share fewer than
    ``shared`` features aren't compared, and on equal distance the lesser code comes first.

    Areas fall into cells of about ``CELL``, by the nearest of some areas
    picked by hash. Each is compared with all areas of its ``VISITED`` nearest
    cells, so the work grows with the number of areas, not its square, and up
    to ``CELL * VISITED`` areas the result is exact. A cell that holds far more
    is dealt to several tasks.
    """
    spark, path = vectors.sparkSession, run_folder(vectors.sparkSession, "area-vectors")
    vectors.write.parquet(path)
    vectors = spark.read.parquet(path)
    count = -(-vectors.count() // CELL)
    picked = vectors.orderBy(F.xxhash64("area_code"), "area_code").limit(count).collect()
    middles = np.nan_to_num(np.array([r["v"] for r in picked], float))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch.column(1).to_pylist(), float)
            for low in range(0, len(points), BLOCK):
                some = points[low : low + BLOCK]
                far = distances(some, middles, 0)
                near = np.argsort(far, axis=1, kind="stable")[:, :VISITED]
                part = batch.slice(low, len(some))
                cells = pa.array(near.tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], names=["area_code", "v", "cells"])

    path = run_folder(spark, "area-cells")
    vectors.mapInArrow(place, "area_code string, v array<double>, cells array<int>").write.parquet(path)
    placed = spark.read.parquet(path)
    # An area that lacks a feature could lie anywhere along it, so it stands in several cells.
    homes = F.when(F.exists("v", F.isnan), F.slice("cells", 1, HOMES)).otherwise(F.slice("cells", 1, 1))
    members = placed.select("area_code", "v", F.explode(homes).alias("cell"))
    sizes = members.groupBy("cell").count()
    sizes = sizes.select("cell", F.ceil(F.col("count") / (2 * CELL)).cast("int").alias("parts"))
    members = members.join(sizes, "cell")
    members = members.select("cell", F.pmod(F.xxhash64("area_code"), F.col("parts")).cast("int").alias("part"), "area_code", "v")
    asked = placed.select("area_code", "v", F.explode("cells").alias("cell")).join(sizes, "cell")
    asked = asked.select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "area_code", "v")
    # Questions are dealt on, so that a cell with many of them isn't one task.
    deal = F.pmod(F.xxhash64("area_code", F.lit(1)), F.lit(TASKS)).cast("int").alias("deal")
    asked = asked.select("*", deal)
    members = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(TASKS - 1))).alias("deal"))
    members = members.toDF(*members.columns)  # columns of its own, apart from those of the questions

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            right = right.iloc[np.argsort([c.encode() for c in right["area_code"]], kind="stable")]
            codes, points = right["area_code"].to_numpy(), np.stack(right["v"])
            own, queries = left["area_code"].to_numpy(), np.stack(left["v"])
            for low in range(0, len(own), BLOCK):
                far = distances(queries[low : low + BLOCK], points, shared)
                far[own[low : low + BLOCK, None] == codes[None]] = np.inf
                best = np.argsort(far, axis=1, kind="stable")[:, :peers]
                for k, row in enumerate(best):
                    out += [(own[low + k], codes[j], far[k, j]) for j in row if far[k, j] < np.inf]
        return pd.DataFrame(out, columns=["area_code", "peer_code", "distance"])

    by = ["cell", "part", "deal"]
    found = asked.groupBy(*by).cogroup(members.groupBy(*by)).applyInPandas(compare, FOUND)
    # A handful from each cell visited.
    best = F.slice(F.sort_array(F.collect_set(F.struct("distance", "peer_code"))), 1, peers)
    chosen = found.groupBy("area_code").agg(best.alias("best")).select("area_code", F.inline("best"))
    return chosen.select("area_code", "peer_code", "distance")
