"""Panel shaping: labelling, long-to-wide alignment, merges, renames, slices.

A *panel* has one row per key (by default ``(area_code, year)``) and one
nullable double column per indicator; *observations* are the long form
``(keys..., indicator, value)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.columns import clean, col, is_numeric, nan_to_null
from statpanel.session import collect_small, small_table

KEYS = ("area_code", "year")


def label_indicators(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name decoded points from the catalog; uncatalogued ``(dataset, code)`` drop out.

    The catalog is configuration (a few hundred rows) and is broadcast after
    a size check, so the points are never shuffled for this join.
    """
    names = catalog.select(
        "dataset", "code", F.col("name").alias("indicator"), "position"
    ).dropDuplicates(["dataset", "code"])
    return points.join(small_table(names), ["dataset", "code"], "inner")


def mean_by_period(
    obs: DataFrame, keys: Sequence[str], value: str = "value"
) -> DataFrame:
    """Collapse repeated observations of a key to their unweighted mean and count.

    A plain hash aggregation: partial aggregates are combined map-side, so a
    hot key is reduced before the shuffle.
    """
    return obs.groupBy(*keys).agg(
        F.avg(value).alias(value), F.count(value).alias("n_items")
    )


def catalog_names(catalog: DataFrame, dataset: str) -> list[str]:
    """Indicator names of one dataset in catalog position order."""
    rows = collect_small(
        catalog.filter(F.col("dataset") == dataset).select("name", "position")
    )
    seen: list[str] = []
    for r in sorted(rows, key=lambda r: (r["position"], r["name"])):
        if r["name"] not in seen:
            seen.append(r["name"])
    return seen


def names_with_data(obs: DataFrame, indicator: str = "indicator") -> set[str]:
    """The indicator names that occur in ``obs`` (a catalog-sized result)."""
    return {r[0] for r in collect_small(obs.select(indicator).distinct())}


def align_series(
    obs: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = KEYS,
    indicator: str = "indicator",
    value: str = "value",
    unique: bool = True,
) -> DataFrame:
    """Long observations to one wide row per key, one column per name, in order.

    One conditional aggregation replaces the chain of N-1 full outer joins:
    a single shuffle on the key whatever the number of series. A row exists
    for every key where some named series has a non-null value. With
    ``unique`` a key holding two values of one series fails the job; else
    its values are averaged.

    The observations are shuffled as they are, before they are aggregated:
    a task would otherwise hold a wide row for nearly every key there is.
    """
    present = obs.filter(F.col(value).isNotNull() & F.col(indicator).isin(list(names)))
    aggs = []
    for n in names:
        own = F.when(F.col(indicator) == n, F.col(value))
        v = (F.max(own) if unique else F.avg(own)).cast("double")
        if unique:
            dup = F.count_if(F.col(indicator) == n) > 1
            v = F.when(
                dup,
                F.raise_error(F.lit(f"indicator {n} repeated for one key")).cast("double"),
            ).otherwise(v)
        aggs.append(v.alias(n))
    if not aggs:
        return present.select(*keys).distinct()
    return present.repartition(*[col(k) for k in keys]).groupBy(*keys).agg(*aggs)


def pivot_indicators(
    obs: DataFrame,
    keys: Sequence[str] = KEYS,
    names: Iterable[str] | None = None,
    indicator: str = "indicator",
    value: str = "value",
) -> DataFrame:
    """Long to wide with indicator columns in alphabetical order.

    Only indicators with data get a column (found with one small distinct
    query when ``names`` is not given). A repeated key and indicator is an
    error, never aggregated.
    """
    chosen = sorted(names) if names is not None else sorted(names_with_data(
        obs.filter(F.col(value).isNotNull()), indicator))
    return align_series(obs, chosen, keys, indicator, value, unique=True)


def unpivot_values(
    df: DataFrame, keys: Sequence[str], indicator: str = "indicator", value: str = "value"
) -> DataFrame:
    """Wide to long: one row per present (non-null, non-NaN) value cell."""
    fields = [f for f in df.schema.fields if f.name not in keys]
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias(indicator), clean(col(f.name), f.dataType).cast("double").alias(value))
            for f in fields
        ]
    )
    return (
        df.select(*[col(k) for k in keys], F.inline(cells))
        .filter(F.col(value).isNotNull())
    )


def stack_observations(
    sources: Sequence[tuple[str, DataFrame]], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Append wide tables as one long table tagged by source; repeats are kept."""
    parts = [
        unpivot_values(df, keys).select(
            F.lit(name).alias("source"), *[col(k) for k in keys], "indicator", "value"
        )
        for name, df in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_sources(
    base: DataFrame,
    others: Sequence[tuple[DataFrame, str]],
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Full outer join of wide tables, left to right, on ``keys``.

    An incoming column whose name the accumulated result already has gets
    the source's suffix; the earlier column keeps its name and values are
    never combined. Keys come from whichever side is present. Equal keys
    pair every row with every row, as a join does. A source that lacks a key
    column is skipped.
    """
    result = base
    for other, suffix in others:
        if any(k not in other.columns for k in keys):
            continue
        taken = set(result.columns)
        renamed = other.select(
            *[
                col(c).alias(c if c in keys or c not in taken else f"{c}{suffix}")
                for c in other.columns
            ]
        )
        result = result.join(renamed, list(keys), "full")
    return result


def period_spine(
    entities: DataFrame,
    start: int = 1960,
    end: int = 2024,
    key: str = "area_code",
    period: str = "year",
) -> DataFrame:
    """Dense grid of every entity and every period from ``start`` to ``end``.

    Generated per entity row with ``sequence``: no join and no shuffle.
    """
    if start > end:
        raise ValueError("start must not exceed end")
    return entities.select(
        col(key).alias(key), F.explode(F.sequence(F.lit(start), F.lit(end))).alias(period)
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], on_conflict: str = "error"
) -> DataFrame:
    """Rename columns all at once; names not present are ignored, order is kept.

    A new name equal to another existing column raises, unless
    ``on_conflict="keep_first"``, which then keeps the first column of each
    name (see ``dedupe_columns``).
    """
    old = df.columns
    new = [mapping.get(c, c) for c in old]
    if len(set(new)) != len(new):
        if on_conflict != "keep_first":
            dup = sorted({n for n in new if new.count(n) > 1})
            raise ValueError(f"renaming would repeat column names: {dup}")
        return dedupe_columns(df.toDF(*new))
    return df.toDF(*new)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, order preserved.

    Columns are addressed by position, so repeated names cause no ambiguity.
    """
    names = df.columns
    tmp = [f"_c{i}" for i in range(len(names))]
    keep, seen = [], set()
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(F.col(tmp[i]).alias(n))
    return df.toDF(*tmp).select(*keep)


def derive_product(panel: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Add ``left * right`` as a double; NULL when either is missing.

    Nothing is added when either input column is absent.
    """
    if left not in panel.columns or right not in panel.columns:
        return panel
    dt = dict((f.name, f.dataType) for f in panel.schema.fields)
    product = clean(col(left), dt[left]).cast("double") * clean(col(right), dt[right]).cast(
        "double"
    )
    return panel.withColumn(name, product)


def cast_period(df: DataFrame, period: str = "year") -> DataFrame:
    """Make the period an integer: fractions truncate toward zero.

    A NULL, empty or non-numeric period fails the job instead of dropping
    the row.
    """
    text = col(period).cast("string")
    number = F.trim(text).try_cast("double")
    value = F.when(
        number.isNull() | F.isnan(number),
        F.raise_error(F.concat(F.lit("period is not a number: "), F.coalesce(text, F.lit("NULL")))),
    ).otherwise(number)
    as_int = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("int")
    return df.select(
        *[as_int.alias(period) if c == period else col(c) for c in df.columns]
    )


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any named column is NULL or NaN."""
    dt = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull()
        if isinstance(dt[c], (T.FloatType, T.DoubleType)):
            cond = cond & ~F.isnan(col(c))
    return df.filter(cond)


def slice_observations(
    df: DataFrame,
    entities: DataFrame | Sequence[str] | None = None,
    start: int | None = None,
    end: int | None = None,
    key: str = "area_code",
    period: str = "year",
) -> DataFrame:
    """Keep the given entities and an inclusive period range.

    The range is a plain filter, pushed into the Parquet scan. Entities given
    as a DataFrame are applied with a left semi join, so the key list is never
    collected; adaptive execution broadcasts it when it is small.
    """
    out = df
    if start is not None:
        out = out.filter(col(period) >= start)
    if end is not None:
        out = out.filter(col(period) <= end)
    if entities is None:
        return out
    if isinstance(entities, DataFrame):
        keys = entities.select(col(key).alias(key)).distinct()
        return out.join(keys, key, "left_semi")
    return out.filter(col(key).isin(list(entities)))


def select_features(
    panel: DataFrame, columns: Sequence[str], since: int | None = None, period: str = "year"
) -> DataFrame:
    """The documented feature read: rows from ``since`` on, the chosen columns."""
    out = panel if since is None else panel.filter(col(period) >= since)
    return nan_to_null(out.select(*[col(c) for c in columns]))


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep the integer and floating-point columns, in table order."""
    return df.select(*[col(f.name) for f in df.schema.fields if is_numeric(f.dataType)])


def wide_from_long(
    long: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = KEYS,
    unique: bool = True,
) -> DataFrame:
    """Wide table of ``names`` (in that order) from ``(keys, indicator, value)`` rows."""
    return align_series(long, names, keys, unique=unique).select(
        *[col(k) for k in keys], *[col(n) for n in names]
    )


def ordered(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Reorder columns so ``first`` lead, the rest following in their order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[col(c) for c in list(first) + rest])


def rollup_to_parents(
    obs: DataFrame,
    areas: DataFrame,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Sum additive series of child areas up to their parent and set them beside
    the parent's own reported value.

    ``obs`` is long ``(area_code, year, indicator, value)``; ``areas`` gives
    ``(area_code, parent_code, level)``. Output per parent, child level, year
    and indicator: ``children_total``, ``n_children`` (children with a value),
    ``reported`` (the parent's own value, NULL when it has none) and
    ``gap = reported - children_total``. The child sums are a partial
    aggregation, so a parent with very many children is reduced map-side.
    """
    area, period = keys
    tree = areas.select(
        F.col("area_code").alias(area), F.col("parent_code").alias("_parent"), F.col("level").alias("child_level")
    ).filter(F.col("_parent").isNotNull())
    present = obs.filter(F.col("value").isNotNull())
    sums = (
        present.join(tree, area, "inner")
        .groupBy(F.col("_parent").alias(area), "child_level", period, "indicator")
        .agg(F.sum("value").alias("children_total"), F.count(F.lit(1)).alias("n_children"))
    )
    own = present.select(area, period, "indicator", F.col("value").alias("reported"))
    return sums.join(own, [area, period, "indicator"], "left").select(
        area,
        "child_level",
        period,
        "indicator",
        "children_total",
        "n_children",
        "reported",
        (F.col("reported") - F.col("children_total")).alias("gap"),
    )
