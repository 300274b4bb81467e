"""Sinks: CSV and JSON Lines folders, SQL insert scripts and the three-part bundle.

Every sink writes a folder of part files from the executors; nothing is
gathered on the driver. Each has a matching reader so a round trip can be
checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.columns import col, nan_to_null, sql_ident, sql_literal
from statpanel.operators.ordering import sort_panel
from statpanel.operators.profile import data_dictionary, infer_sql_schema, summary_statistics

# Cells read back as missing.
MISSING_TOKENS = ("", "NA", "NaN")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header; NULL and NaN as empty cells; replaces ``path``.

    Text is written as is (no trimming), quoted with double quotes when
    needed, inner quotes doubled.
    """
    nan_to_null(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV folder with a header into ``schema``, matching columns by name.

    Every cell is read as text first; cells equal to one of ``missing_tokens``
    become NULL, then each column is cast to its type. A folder that
    ``write_csv`` wrote has only empty cells for missing values: with ``[""]``
    as tokens, texts such as ``NA`` come back.
    Cells may hold line breaks; without ``multi_line`` they may not, and one
    large file can then be read by several tasks.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .option("inferSchema", "false")
        .option("multiLine", multi_line)
        .csv(path)
    )
    missing = set(f.name for f in schema.fields) - set(raw.columns)
    if missing:
        raise ValueError(f"CSV lacks columns: {sorted(missing)}")
    out = []
    for f in schema.fields:
        text = col(f.name)
        cell = F.when(text.isNull() | text.isin(list(missing_tokens)), F.lit(None)).otherwise(text)
        out.append(cell.cast(f.dataType).alias(f.name))
    return raw.select(*out)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines folder, every field present (NULL written as null); replaces ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def insert_statement(schema: T.StructType, table: str):
    """Column expression: the ``INSERT INTO`` statement of a row of ``schema``."""
    fields = schema.fields
    head = (
        f"INSERT INTO {sql_ident(table)} ("
        + ", ".join(sql_ident(f.name) for f in fields)
        + ") VALUES ("
    )
    values = F.concat_ws(", ", *[sql_literal(col(f.name), f.dataType) for f in fields])
    return F.concat(F.lit(head), values, F.lit(");"))


def sql_inserts(df: DataFrame, table: str) -> DataFrame:
    """Adds ``stmt``: one ``INSERT INTO`` statement per row with typed literals.

    NULL and NaN are ``NULL``; text is single-quoted with quotes doubled;
    integers are bare; doubles print in a form that reads back to the same
    double; identifiers are double-quoted.
    """
    return df.withColumn("stmt", insert_statement(df.schema, table))


def create_table_lines(
    schema_rows: Sequence, table: str
) -> list[str]:
    """``CREATE TABLE`` text with a leading identity column, from ``infer_sql_schema`` rows."""
    cols = [f'    "id" INTEGER PRIMARY KEY AUTOINCREMENT']
    for r in sorted(schema_rows, key=lambda r: r["position"]):
        cols.append(f"    {sql_ident(r['column_name'])} {r['sql_type']} {r['nullable']}")
    return [f"CREATE TABLE {sql_ident(table)} ("] + [
        c + ("," if i < len(cols) - 1 else "") for i, c in enumerate(cols)
    ] + [");"]


def sql_dump_lines(
    df: DataFrame,
    table: str,
    keys: Sequence[str] = ("area_code", "year"),
    source: str = "",
    run_stamp: str = "",
    type_map: Mapping[str, str] | None = None,
    max_rows: int | None = None,
) -> tuple[list[str], DataFrame]:
    """The script as (header and DDL lines, numbered insert lines).

    Inserts come in ``sort_panel`` order, numbered after the header. The
    column types come from one scan (``infer_sql_schema``); the schema rows
    are column-sized. No row cap unless ``max_rows`` is given.
    """
    schema_rows = infer_sql_schema(df, type_map).collect()
    head = [
        f"-- table: {table}",
        f"-- source: {source}",
        f"-- generated: {run_stamp}",
    ] + create_table_lines(schema_rows, table)
    ordered = sort_panel(df, keys)
    if max_rows is not None:
        ordered = ordered.filter(F.col("position") <= max_rows)
    numbered = ordered.select(
        (F.col("position") + F.lit(len(head))).cast("long").alias("line_no"),
        insert_statement(df.schema, table).alias("line"),
    )
    return head, numbered


def write_sql_dump(
    df: DataFrame,
    root: str,
    table: str,
    keys: Sequence[str] = ("area_code", "year"),
    source: str = "",
    run_stamp: str = "",
    type_map: Mapping[str, str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Write the script: ``schema/`` holds header and DDL, ``data/`` the inserts in key order.

    The insert files are range-sorted part files, so reading ``schema`` then
    ``data`` in file-name order replays the rows in key order. Returns the
    numbered lines ``(line_no, line)`` read back from what was written.
    """
    spark = df.sparkSession
    head, numbered = sql_dump_lines(df, table, keys, source, run_stamp, type_map, max_rows)
    head_df = spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(head)], "line_no long, line string"
    )
    head_df.coalesce(1).write.mode("overwrite").parquet(f"{root}/schema")
    numbered.write.mode("overwrite").parquet(f"{root}/data")
    head_df.select("line").coalesce(1).write.mode("overwrite").text(f"{root}/schema_sql")
    # ``numbered`` keeps the range-sorted partition order, so the text parts
    # replay the inserts in key order without another sort.
    numbered.select("line").write.mode("overwrite").text(f"{root}/data_sql")
    return spark.read.parquet(f"{root}/schema").unionByName(spark.read.parquet(f"{root}/data"))


def write_bundle(
    panel: DataFrame,
    root: str,
    notes: DataFrame | None = None,
    fmt: str = "parquet",
    by: Sequence[str] = ("area_code",),
) -> DataFrame:
    """Write ``data``, ``dictionary`` and ``statistics`` datasets under ``root``.

    The panel is persisted once and feeds all three writes. Statistics are
    whole-table (``by`` columns NULL) and are skipped when no column is
    numeric. Returns ``(dataset_name, rows)`` counted from what was written.
    """
    spark = panel.sparkSession
    data = nan_to_null(panel).persist()
    try:
        data.write.mode("overwrite").format(fmt).save(f"{root}/data")
        data_dictionary(data, notes).write.mode("overwrite").format(fmt).save(f"{root}/dictionary")
        names = ["data", "dictionary"]
        numeric = [f for f in data.schema.fields if f.name not in by and isinstance(
            f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))]
        if numeric:
            stats = summary_statistics(data.drop(*[b for b in by if b in data.columns]), by=())
            stats = stats.select(*[F.lit(None).cast("string").alias(b) for b in by], *stats.columns)
            stats.write.mode("overwrite").format(fmt).save(f"{root}/statistics")
            names.append("statistics")
    finally:
        data.unpersist()
    counts = [
        spark.read.format(fmt).load(f"{root}/{n}").select(
            F.lit(n).alias("dataset_name"), F.count(F.lit(1)).alias("rows")
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
