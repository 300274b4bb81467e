"""Validation: repeated keys, period bounds, sparse columns and value rules.

Findings are returned as rows, never raised. All checks of one group are
computed from one *check profile*: a first aggregation on ``(*by, period)``
counts rows, missing values and rule breaches per key, and a second on
``by`` folds the keys together. Both are partial-then-final, so one area
with a third of all rows is reduced map-side; no window and no per-check
scan is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.columns import clean, col, is_missing
from statpanel.session import collect_small


@dataclass(frozen=True)
class Rule:
    """A range rule: values below ``lo`` or above ``hi`` break it (NULL bound: open)."""

    rule: str
    column: str
    lo: float | None
    hi: float | None
    severity: str


def read_rules(rules: DataFrame) -> list[Rule]:
    """Rules from a ``(rule, column_name, lo, hi, severity)`` table; NaN bounds are open."""
    out = []
    for r in collect_small(rules.select("rule", "column_name", "lo", "hi", "severity")):
        lo = None if r["lo"] is None or r["lo"] != r["lo"] else float(r["lo"])
        hi = None if r["hi"] is None or r["hi"] != r["hi"] else float(r["hi"])
        out.append(Rule(r["rule"], r["column_name"], lo, hi, r["severity"]))
    return out


def applicable(rules: Sequence[Rule], df: DataFrame) -> list[Rule]:
    """The rules whose column exists in ``df`` (exact name)."""
    return [r for r in rules if r.column in df.columns]


def _breach(r: Rule, dtype: T.DataType) -> Column:
    v = clean(col(r.column), dtype).cast("double")
    cond = F.lit(False)
    if r.lo is not None:
        cond = cond | (v < F.lit(r.lo))
    if r.hi is not None:
        cond = cond | (v > F.lit(r.hi))
    return F.coalesce(cond, F.lit(False))


def check_profile(
    panel: DataFrame,
    by: Sequence[str] = ("area_code",),
    period: str = "year",
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Per group: rows, period span, repeated keys, missing counts, rule breaches.

    Columns: ``*by, rows, min_year, max_year, dup_keys, dup_rows`` then
    ``_null<i>`` per column of ``panel`` (table order) and ``_bad<j>`` per
    applicable rule (given order).
    """
    fields = panel.schema.fields
    dt = {f.name: f.dataType for f in fields}
    live = applicable(rules, panel)
    keys = [*by, period]
    per_key = panel.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"_null{i}") for i, f in enumerate(fields)],
        *[F.count_if(_breach(r, dt[r.column])).alias(f"_bad{j}") for j, r in enumerate(live)],
    )
    return per_key.groupBy(*[col(b) for b in by]).agg(
        F.sum("_n").alias("rows"),
        F.min(col(period)).cast("int").alias("min_year"),
        F.max(col(period)).cast("int").alias("max_year"),
        F.count_if(F.col("_n") > 1).alias("dup_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("dup_rows"),
        *[F.sum(f"_null{i}").alias(f"_null{i}") for i in range(len(fields))],
        *[F.sum(f"_bad{j}").alias(f"_bad{j}") for j in range(len(live))],
    )


def _finding(rule, severity, column, n_bad) -> Column:
    return F.struct(
        F.lit(rule).alias("rule") if isinstance(rule, str) else rule.alias("rule"),
        F.lit(severity).alias("severity"),
        (F.lit(column) if isinstance(column, str) or column is None else column)
        .cast("string")
        .alias("column_name"),
        n_bad.cast("long").alias("n_bad"),
    )


def _candidates(
    panel: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    period: str,
    lo: int,
    hi: int,
    max_null_pct: float,
) -> Column:
    """Array of the findings of one check-profile row (NULL where none)."""
    fields = panel.schema.fields
    live = applicable(rules, panel)
    cand = [
        F.when(F.col("dup_keys") > 0, _finding("duplicate_keys", "issue", period, F.col("dup_keys"))),
        F.when(F.col("min_year") < lo, _finding("year_low", "warning", period, F.lit(1))),
        F.when(F.col("max_year") > hi, _finding("year_high", "warning", period, F.lit(1))),
    ]
    for i, f in enumerate(fields):
        if f.name in by or f.name == period:
            continue
        nulls = F.col(f"_null{i}")
        cand.append(
            F.when(
                nulls * F.lit(100.0) > F.lit(float(max_null_pct)) * F.col("rows"),
                _finding("sparse_column", "warning", f.name, nulls),
            )
        )
    for j, r in enumerate(live):
        cand.append(
            F.when(F.col(f"_bad{j}") > 0, _finding(r.rule, r.severity, r.column, F.col(f"_bad{j}")))
        )
    return F.filter(F.array(*cand), lambda x: x.isNotNull())


def findings(
    panel: DataFrame,
    rules: Sequence[Rule] = (),
    by: Sequence[str] = ("area_code",),
    period: str = "year",
    lo: int = 1950,
    hi: int = 2025,
    max_null_pct: float = 50.0,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Every finding per group: ``(*by, rule, severity, column_name, n_bad)``.

    ``duplicate_keys`` (issue, n_bad = periods occurring more than once),
    ``year_low`` / ``year_high`` (warnings, n_bad 1; the bounds pass),
    ``sparse_column`` (warning, per non-key column strictly more than
    ``max_null_pct`` percent missing, n_bad = its missing count), and one
    finding per broken rule with the rule's severity. A clean group has no
    rows.
    """
    prof = profile if profile is not None else check_profile(panel, by, period, rules)
    cand = _candidates(panel, rules, by, period, lo, hi, max_null_pct)
    return prof.select(*[col(b) for b in by], F.explode(cand).alias("f")).select(
        *[col(b) for b in by], "f.rule", "f.severity", "f.column_name", "f.n_bad"
    )


def check_duplicate_keys(panel: DataFrame, keys: Sequence[str] = ("area_code", "year")) -> DataFrame:
    """One ``duplicate_keys`` issue when a key occurs twice: distinct keys and rows involved."""
    counts = panel.groupBy(*[col(k) for k in keys]).count().filter(F.col("count") > 1)
    agg = counts.agg(
        F.count(F.lit(1)).alias("n_bad"), F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows")
    )
    return agg.filter(F.col("n_bad") > 0).select(
        F.lit("duplicate_keys").alias("rule"),
        F.lit("issue").alias("severity"),
        F.col("n_bad").cast("long").alias("n_bad"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def check_period_bounds(
    panel: DataFrame,
    lo: int = 1950,
    hi: int = 2025,
    by: Sequence[str] = ("area_code",),
    period: str = "year",
) -> DataFrame:
    """Warnings per group whose first period is below ``lo`` or last above ``hi``."""
    agg = panel.groupBy(*[col(b) for b in by]).agg(
        F.min(col(period)).cast("int").alias("_lo"), F.max(col(period)).cast("int").alias("_hi")
    )
    cand = F.array(
        F.when(F.col("_lo") < lo, F.struct(F.lit("year_low").alias("rule"), F.col("_lo").alias("observed"))),
        F.when(F.col("_hi") > hi, F.struct(F.lit("year_high").alias("rule"), F.col("_hi").alias("observed"))),
    )
    return agg.select(
        *[col(b) for b in by], F.explode(F.filter(cand, lambda x: x.isNotNull())).alias("f")
    ).select(*[col(b) for b in by], "f.rule", F.lit("warning").alias("severity"), "f.observed")


def check_sparse_columns(
    panel: DataFrame,
    max_null_pct: float = 50.0,
    by: Sequence[str] = ("area_code",),
    period: str = "year",
) -> DataFrame:
    """A warning per group and non-key column more than ``max_null_pct`` percent missing."""
    fields = [f for f in panel.schema.fields if f.name not in by and f.name != period]
    agg = panel.groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("long").alias("n_bad"))
            for i, f in enumerate(fields)
        ]
    )
    out = agg.select(*[col(b) for b in by], "_rows", F.inline(cells)).withColumn(
        "null_pct", F.col("n_bad").cast("double") / F.col("_rows").cast("double") * F.lit(100.0)
    )
    return out.filter(F.col("n_bad") * F.lit(100.0) > F.lit(float(max_null_pct)) * F.col("_rows")).select(
        *[col(b) for b in by], "column_name", F.lit("warning").alias("severity"), "null_pct", "n_bad"
    )


def check_value_rules(
    panel: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ("area_code",)
) -> DataFrame:
    """One finding per group and broken rule, with the number of offending values.

    Rules on absent columns are skipped; NULL, NaN and the bounds pass.
    """
    live = applicable(rules, panel)
    dt = {f.name: f.dataType for f in panel.schema.fields}
    if not live:
        return panel.sparkSession.createDataFrame(
            [], T.StructType(
                [panel.schema[b] for b in by]
                + [T.StructField(n, T.StringType()) for n in ("rule", "column_name", "severity")]
                + [T.StructField("n_bad", T.LongType())]
            )
        )
    agg = panel.groupBy(*[col(b) for b in by]).agg(
        *[F.count_if(_breach(r, dt[r.column])).alias(f"_b{j}") for j, r in enumerate(live)]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(r.rule).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.severity).alias("severity"),
                F.col(f"_b{j}").cast("long").alias("n_bad"),
            )
            for j, r in enumerate(live)
        ]
    )
    return agg.select(*[col(b) for b in by], F.inline(cells)).filter(F.col("n_bad") > 0)


def validation_report(
    panel: DataFrame,
    rules: Sequence[Rule] = (),
    by: Sequence[str] = ("area_code",),
    period: str = "year",
    lo: int = 1950,
    hi: int = 2025,
    max_null_pct: float = 50.0,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Per group, clean ones included: size, period span, issue and warning counts.

    Findings are those of ``findings``, counted on each profile row: no
    extra shuffle or join.
    """
    prof = profile if profile is not None else check_profile(panel, by, period, rules)
    cand = _candidates(panel, rules, by, period, lo, hi, max_null_pct)

    def count(severity: str) -> Column:
        return F.size(F.filter(cand, lambda x: x["severity"] == severity)).cast("long")

    return prof.select(
        *[col(b) for b in by],
        F.col("rows").cast("long").alias("total_rows"),
        F.lit(len(panel.columns)).alias("total_columns"),
        "min_year",
        "max_year",
        count("issue").alias("issues"),
        count("warning").alias("warnings"),
    )


def stage_report(
    panel: DataFrame, by: Sequence[str] = ("area_code",), period: str = "year", min_pct: float = 50.0
) -> DataFrame:
    """The pipeline's per-group report: size, span, repeated periods, sparse columns.

    ``issues`` is 1 when some period repeats in the group; ``warnings``
    counts columns (keys included) whose present share is below ``min_pct``
    percent (exactly ``min_pct`` passes).
    """
    prof = check_profile(panel, by, period)
    n = len(panel.columns)
    sparse = F.lit(0)
    for i in range(n):
        present = F.col("rows") - F.col(f"_null{i}")
        sparse = sparse + F.when(present * F.lit(100.0) < F.lit(float(min_pct)) * F.col("rows"), 1).otherwise(0)
    return prof.select(
        *[col(b) for b in by],
        F.col("rows").cast("long").alias("rows"),
        F.lit(n).alias("columns"),
        "min_year",
        "max_year",
        F.when(F.col("dup_keys") > 0, 1).otherwise(0).alias("issues"),
        sparse.cast("int").alias("warnings"),
    )
