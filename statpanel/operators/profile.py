"""Profiling: completeness, data dictionary, series summaries, statistics.

Every profile is one aggregation over the panel (grouped by ``by``, or the
whole table when ``by`` is empty) whose per-column results are turned into
rows with ``inline`` of an array of uniform structs. Aggregations are
partial-then-final, so an area holding a third of all rows is reduced on the
map side instead of in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.columns import (
    clean,
    col,
    format_two_decimals,
    is_float,
    is_missing,
    is_numeric,
    is_present,
    nulls_last_key,
    percent,
    rint_round,
)
from statpanel.session import run_folder, small_table

QUANTILES = (0.25, 0.5, 0.75)


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*[col(b) for b in by])


def _by_cols(by: Sequence[str]) -> list[Column]:
    return [col(b) for b in by]


def completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and column (all columns, keys included): present values and share.

    Output ``(*by, column_name, position, rows, non_null_count, non_null_pct)``;
    NaN counts as missing; ``non_null_pct`` is unrounded and NULL for an
    empty table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_present(col(f.name), f.dataType)).alias(f"_n{i}")
        for i, f in enumerate(fields)
    ]
    agg = _group(df, by).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"_n{i}").cast("long").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(*_by_cols(by), F.col("_rows").alias("rows"), F.inline(cells)).select(
        *_by_cols(by),
        "column_name",
        "position",
        "rows",
        "non_null_count",
        percent(F.col("non_null_count"), F.col("rows")).alias("non_null_pct"),
    )


def completeness_tiers(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Grade completeness: ``OK`` above 80%, ``LOW`` above 50%, else ``VERY LOW``."""
    c = completeness(df, by)
    pct = F.col("non_null_pct")
    tier = F.when(pct > 80, "OK").when(pct > 50, "LOW").otherwise("VERY LOW")
    return c.select(*_by_cols(by), "column_name", "non_null_pct", tier.alias("tier"))


def type_name(dtype: T.DataType) -> str:
    """Short type name as a reader sees it: ``string``, ``int``, ``double``..."""
    return dtype.simpleString()


def describe_columns(
    spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], notes: DataFrame
) -> DataFrame:
    """One row per column of each table with its description by exact name.

    The column list is schema-sized; descriptions are joined from the notes
    table, ``""`` when a name has none.
    """
    rows = [
        (name, f.name, i + 1)
        for name, df in tables
        for i, f in enumerate(df.schema.fields)
    ]
    cols = spark.createDataFrame(
        rows, "table_name string, column_name string, position int"
    )
    return attach_descriptions(cols, notes)


def attach_descriptions(
    profile: DataFrame, notes: DataFrame, column: str = "column_name"
) -> DataFrame:
    """Left join descriptions by exact column name; ``""`` when there is none."""
    d = notes.select(
        F.col("column_name").alias("_dname"), F.col("description").alias("_desc")
    ).dropDuplicates(["_dname"])
    out = profile.join(small_table(d), profile[column] == F.col("_dname"), "left")
    return out.select(
        *[col(c) for c in profile.columns],
        F.coalesce(F.col("_desc"), F.lit("")).alias("description"),
    )


def data_dictionary(df: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """Per column: type, present count, null and non-null shares, description.

    ``null_pct`` is rounded to 2 places (0 for an empty table) and
    ``non_null_pct`` to 1 place, both half to even on the scaled double.
    """
    c = completeness(df)
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    dtype = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    share = F.try_divide(F.col("non_null_count").cast("double"), F.col("rows").cast("double"))
    null_pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        rint_round((F.lit(1.0) - share) * F.lit(100.0), 2)
    )
    out = c.select(
        "column_name",
        "position",
        dtype[F.col("column_name")].alias("dtype"),
        "non_null_count",
        null_pct.alias("null_pct"),
        rint_round(share * F.lit(100.0), 1).alias("non_null_pct"),
    )
    if notes is None:
        return out.withColumn("description", F.lit(""))
    return attach_descriptions(out, notes)


def _value_fields(df: DataFrame, by: Sequence[str], period: str) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in by and f.name != period]


def series_summary(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Per group and value column, over its present values: year span, count, latest value.

    ``latest_value`` is the value at ``max_year`` (the greatest one when
    several rows share that year). Columns without values give no row.

    Rows are first reduced to one per group and period, so that each buffer
    holds plain numbers and both aggregations hash instead of sorting.
    """
    fields = _value_fields(panel, by, period)
    values = [clean(col(f.name), f.dataType).cast("double") for f in fields]
    years = panel.groupBy(*[col(b) for b in by], col(period).alias("_p")).agg(
        *[F.max(v).alias(f"_v{i}") for i, v in enumerate(values)], *[F.count(v).alias(f"_c{i}") for i, v in enumerate(values)]
    )
    aggs = []
    for i in range(len(fields)):
        year = F.when(F.col(f"_c{i}") > 0, F.col("_p"))
        aggs += [
            F.min(year).alias(f"_lo{i}"), F.max(year).alias(f"_hi{i}"), F.sum(f"_c{i}").alias(f"_n{i}"),
            F.max_by(f"_v{i}", year).alias(f"_l{i}"),
        ]
    agg = _group(years, by).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("indicator"),
                F.col(f"_lo{i}").cast("int").alias("min_year"),
                F.col(f"_hi{i}").cast("int").alias("max_year"),
                F.col(f"_n{i}").cast("long").alias("count"),
                F.col(f"_l{i}").alias("latest_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(*_by_cols(by), F.inline(cells)).filter(F.col("count") > 0)


def table_overview(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Rows, columns (all, keys included), first and last period per group."""
    return _group(panel, by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(panel.columns)).alias("total_columns"),
        F.min(col(period)).cast("int").alias("min_year"),
        F.max(col(period)).cast("int").alias("max_year"),
    )


def _numeric_fields(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in by and is_numeric(f.dataType)]


def _numeric_long(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, column_name, v)``: every numeric cell as a double, NaN as NULL."""
    fields = _numeric_fields(df, by)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                clean(col(f.name), f.dataType).cast("double").alias("v"),
            )
            for f in fields
        ]
    )
    return df.select(*_by_cols(by), F.inline(cells))


def exact_quantiles(cells: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """``(key, q)``: interpolated quantiles of the non-null values ``v`` of each ``key``.

    Values are counted, and the counts sorted by range over all tasks, so even
    one key with most rows is split. A value's rank is its place within its
    range plus the sizes of the key's earlier ranges. The sorted counts are
    stored first: ranges then stay the same when a task is repeated.
    """
    spark, path = cells.sparkSession, run_folder(cells.sparkSession, "value-counts")
    counts = cells.where(F.col("v").isNotNull()).groupBy("key", "v").agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange("key", "v").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    sizes = counts.groupBy("key", "part").agg(F.sum("n").alias("size"))
    parts = Window.partitionBy("key").orderBy("part")
    before = F.sum("size").over(parts.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    total = F.sum("size").over(Window.partitionBy("key"))
    places = sizes.select("key", "part", before.alias("before"), total.alias("total"))
    upto = F.sum("n").over(Window.partitionBy("key", "part").orderBy("v"))
    ranked = counts.withColumn("upto", upto).join(places, ["key", "part"])
    end = F.col("before") + F.col("upto")

    def at(rank: Column) -> Column:
        return F.max(F.when((end - F.col("n") <= rank) & (rank < end), F.col("v")))

    place = [(F.col("total") - 1) * F.lit(q) for q in quantiles]
    found = ranked.groupBy("key").agg(
        F.array(*[F.max(p - F.floor(p)) for p in place]).alias("above"),
        F.array(*[at(F.floor(p)) for p in place]).alias("low"),
        F.array(*[at(F.ceil(p)) for p in place]).alias("high"),
    )
    low, high, above = ([F.col(c)[i] for i in range(len(place))] for c in ("low", "high", "above"))
    values = [F.when(a == b, a).otherwise((1 - w) * a + w * b) for a, b, w in zip(low, high, above)]
    return found.select("key", F.array(*values).alias("q"))


def summary_statistics(
    df: DataFrame, by: Sequence[str] = ("area_code",), digits: int | None = 4
) -> DataFrame:
    """Per group and numeric column: count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics, as 1, 2, 3, 10
    giving 1.75, 2.5, 4.75. All but ``count`` are rounded half to even to
    ``digits`` places. The cells are unpivoted first and one aggregation runs
    per ``(group, column)``, so the plan does not grow with the number of
    columns. The exact quartiles come from ``exact_quantiles``, which sorts
    across tasks; ``approx_summary_statistics`` needs no sort.
    """
    v = F.col("v")

    def r(c: Column) -> Column:
        return rint_round(c, digits) if digits is not None else c

    cells = _numeric_long(df, by).select(F.struct(*_by_cols(by), "column_name").alias("key"), "v")
    agg = cells.groupBy("key").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).join(exact_quantiles(cells, QUANTILES), "key", "left")
    return agg.select(
        "key.*",
        F.col("count").cast("long").alias("count"),
        r(F.col("mean")).alias("mean"),
        r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.col("q")[0]).alias("p25"),
        r(F.col("q")[1]).alias("p50"),
        r(F.col("q")[2]).alias("p75"),
        r(F.col("max")).alias("max"),
    )


def approx_summary_statistics(
    df: DataFrame, by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Exact count, mean, std, min and max with sketched quartiles.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most ``1 / accuracy`` of the count) and returns values that occur
    in the column, so it scales to groups of any size. Nothing is rounded.
    """
    v = F.col("v")
    agg = _numeric_long(df, by).groupBy(*_by_cols(by), "column_name").agg(
        F.count(v).cast("long").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile_approx(v, list(QUANTILES), accuracy).alias("_q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *_by_cols(by),
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


DEFAULT_SQL_TYPES: Mapping[str, str] = {
    "integer": "INTEGER",
    "floating": "DECIMAL(12,4)",
    "string": "TEXT",
}


def sql_type(dtype: T.DataType, type_map: Mapping[str, str] | None = None) -> str:
    """SQL column type for a Spark type; ``TEXT`` for anything unmapped."""
    m = dict(DEFAULT_SQL_TYPES)
    if type_map:
        m.update(type_map)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return m["integer"]
    if is_float(dtype) or isinstance(dtype, T.DecimalType):
        return m["floating"]
    if isinstance(dtype, T.StringType):
        return m["string"]
    return m.get(dtype.simpleString(), "TEXT")


def infer_sql_schema(df: DataFrame, type_map: Mapping[str, str] | None = None) -> DataFrame:
    """Per column: SQL type and ``NOT NULL`` exactly when no NULL or NaN occurs.

    One scan with one missing-value count per column.
    """
    fields = df.schema.fields
    agg = df.agg(
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(sql_type(f.dataType, type_map)).alias("sql_type"),
                F.when(F.col(f"_m{i}") == 0, F.lit("NOT NULL"))
                .otherwise(F.lit("NULL"))
                .alias("nullable"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(cells))


def _latest_key(panel: DataFrame, by: Sequence[str], period: str) -> Column:
    """``min`` of this struct picks the latest row: greatest period, then least row."""
    others = [f for f in panel.schema.fields if f.name not in by]
    return F.struct(
        (-col(period).cast("long")).alias("_neg"),
        *[nulls_last_key(col(f.name), f.dataType).alias(f"_k{i}") for i, f in enumerate(others)],
        F.struct(*[clean(col(f.name), f.dataType).alias(f.name) for f in others]).alias("row"),
    )


def latest_row(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Per group, the row at the greatest period; among several, the least row.

    Rows compare column by column in table order with missing values last.
    Whole rows are only compared within each group's greatest period. Output:
    the group columns plus ``_row``, a struct holding every other column by name.
    """
    last = _group(panel, by).agg(F.max(col(period))).toDF(*[f"_by{i}" for i in range(len(by))], "_last")
    same = [col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)] + [col(period).eqNullSafe(F.col("_last"))]
    rows = panel.join(small_table(last), same, "left_semi")
    return _group(rows, by).agg(F.min(_latest_key(rows, by, period))["row"].alias("_row"))


def summary_report(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Per group and value column: completeness (1 decimal) and latest-year value as text.

    The latest value comes from the row ``latest_row`` picks; it is written
    with two decimals, thousands commas and exact half-to-even rounding.
    """
    fields = _value_fields(panel, by, period)
    counts = _group(panel, by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_present(col(f.name), f.dataType)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    latest = latest_row(panel, by, period)
    latest = latest.toDF(*[f"_by{i}" for i in range(len(by))], "_row")
    same = [col(b).eqNullSafe(F.col(f"_by{i}")) for i, b in enumerate(by)]
    joined = counts.join(latest, same) if by else counts.crossJoin(latest)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                rint_round(percent(F.col(f"_n{i}"), F.col("_rows")), 1).alias("non_null_pct"),
                F.col(f"_row.{period}").cast("int").alias("latest_year"),
                F.col("_row")[f.name].cast("double").alias("_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    # Format after unpivoting: one copy of the formatting expression per row
    # instead of one per column keeps the generated code small.
    return joined.select(*_by_cols(by), F.inline(cells)).select(
        *_by_cols(by),
        "column_name",
        "non_null_pct",
        "latest_year",
        format_two_decimals(F.col("_value")).alias("latest_value"),
    )


def latest_snapshot(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year"
) -> DataFrame:
    """Per group, the present values of its latest row, one row per indicator.

    Never reaches back to an earlier period for a missing value.
    """
    fields = _value_fields(panel, by, period)
    latest = latest_row(panel, by, period)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("indicator"),
                F.col("_row")[f.name].cast("double").alias("value"),
            )
            for f in fields
        ]
    )
    return (
        latest.select(*_by_cols(by), F.col(f"_row.{period}").cast("int").alias(period), F.inline(cells))
        .filter(F.col("value").isNotNull())
        .withColumn("formatted", format_two_decimals(F.col("value")))
    )
