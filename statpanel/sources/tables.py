"""Reading landed tables: Parquet by name, and whichever named sources exist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.session import path_exists
from statpanel.sinks.files import CSV_OPTIONS, MISSING_TOKENS, read_csv_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_available(
    spark: SparkSession, root: str, names: Sequence[str]
) -> list[tuple[str, int, DataFrame]]:
    """Load the named sources that exist, in order; skip the missing ones.

    Returns ``(name, position, frame)`` with the 1-based place in the
    request. Fails when none exists.
    """
    found = []
    for i, name in enumerate(names):
        path = table_path(root, name)
        if path_exists(spark, path):
            found.append((name, i + 1, spark.read.parquet(path)))
    if not found:
        raise FileNotFoundError(f"none of the sources exists: {list(names)}")
    return found


def source_sizes(found: list[tuple[str, int, DataFrame]]) -> DataFrame:
    """One row per loaded source: ``(source, position, rows, columns)``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"),
            F.lit(pos).alias("position"),
            F.col("rows").cast("long").alias("rows"),
            F.lit(len(df.columns)).alias("columns"),
        )
        for name, pos, df in found
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV folder with a header; empty, ``NA`` and ``NaN`` cells are missing.

    With ``schema`` the columns are matched by name and cast to it; without,
    the cells are read as text and each column takes the narrowest of int,
    double and string that holds all its present cells, found in one scan.
    """
    if schema is not None:
        return read_csv_table(spark, path, schema)
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    cells = {
        c: F.when(F.col(f"`{c}`").isin(list(MISSING_TOKENS)), F.lit(None)).otherwise(F.col(f"`{c}`"))
        for c in raw.columns
    }
    probe = raw.agg(
        *[
            F.bool_and(v.isNull() | v.try_cast("int").isNotNull()).alias(f"i{i}")
            for i, v in enumerate(cells.values())
        ],
        *[
            F.bool_and(v.isNull() | v.try_cast("double").isNotNull()).alias(f"d{i}")
            for i, v in enumerate(cells.values())
        ],
    ).first()
    out = []
    for i, (c, v) in enumerate(cells.items()):
        t = "int" if probe[f"i{i}"] else "double" if probe[f"d{i}"] else "string"
        out.append(v.cast(t).alias(c))
    return raw.select(*out)
