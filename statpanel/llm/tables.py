"""Reading named tables and storing intermediate ones where every executor finds them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.session import run_folder


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, on any file system Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps then start from files, so nothing is computed twice, a lost
    executor costs only its own tasks, and the planner knows the table's size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, each row's place from 0 in a total order.

    A range sort, stored with each row's partition and place in it. Only one
    row per partition is summed in a single task.
    """
    rows = store(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_id", 33)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    inside = F.col("_id").bitwiseAND((1 << 33) - 1)
    placed = rows.join(F.broadcast(starts), part == F.col("_part"))
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], (inside + F.col("_start")).alias("position"))


def keep_rows(docs: DataFrame, column: str, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` says yes to, given the values of ``column`` batch by batch.

    Columns are numbered on the way, so their names may hold dots.
    """
    at = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at)), pa.bool_()))

    plain = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
