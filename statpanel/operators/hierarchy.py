"""Figures of an area tree made to add up: children to their parent, groups to the total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.session import run_folder, small_table

# Factors count as found when no group misses its total by more than this share of the parent's people.
CLOSE = 1e-12
MOST_TURNS = 200


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def area_tree(areas: DataFrame, root: str) -> list[DataFrame]:
    """``(area_code, parent_code)`` of all areas below ``root``, one table per level, the root's own first.

    Of rows that share a code, the one with the greatest ``area_id`` counts.
    """
    newest = areas.groupBy("area_code").agg(F.max(F.struct("area_id", "parent_code"))["parent_code"].alias("parent_code"))
    tree = _stored(newest, "area-parents")
    levels = [tree.filter(F.col("area_code") == root)]
    rest = tree.filter(F.col("area_code") != root)
    while levels[-1].take(1):
        above = levels[-1].select(F.col("area_code").alias("parent_code"))
        levels.append(_stored(rest.join(above, "parent_code", "left_semi"), "area-level"))
    return levels[:-1]


def every_year(points: Column, first: int, last: int) -> Column:
    """The values of ``points`` for each year from ``first`` to ``last``.

    ``points`` is an array of ``(year, value)``. Between known years values lie
    on a line; outside them the nearest known value holds.
    """
    known = F.sort_array(points)

    def value(year: Column) -> Column:
        before = F.try_element_at(F.filter(known, lambda p: p["year"] <= year), F.lit(-1))
        after = F.get(F.filter(known, lambda p: p["year"] >= year), 0)
        share = F.coalesce((year - before["year"]) / F.nullif(after["year"] - before["year"], F.lit(0)), F.lit(0.0))
        between = before["value"] + (after["value"] - before["value"]) * share
        return F.when(before.isNull(), after["value"]).when(after.isNull(), before["value"]).otherwise(between)

    return F.transform(F.sequence(F.lit(first), F.lit(last)), value)


def _yearly(series: DataFrame, codes: Sequence[str], first: int, last: int) -> DataFrame:
    """``(area_code, yearly)`` from ``(area_code, code, year, value)``: an array per code over the years, or null."""
    positive = series.filter((F.col("value") > 0) & F.col("code").isin(list(codes)))
    point = F.struct("year", "value")
    lists = positive.groupBy("area_code").agg(
        *[F.collect_list(F.when(F.col("code") == c, point)).alias(f"p{k}") for k, c in enumerate(codes)]
    )
    values = [F.when(F.size(f"p{k}") > 0, every_year(F.col(f"p{k}"), first, last)) for k in range(len(codes))]
    return lists.select("area_code", *[v.alias(f"v{k}") for k, v in enumerate(values)])


def _with_population(levels: list[DataFrame], yearly: DataFrame) -> list[DataFrame]:
    """Joins each level with its areas' figures; an area without a population takes its children's sum."""
    out: list[DataFrame] = []
    for level in reversed(levels):
        rows = level.join(yearly, "area_code", "left")
        if out:
            year = out[-1].filter(F.col("v0").isNotNull()).select("parent_code", F.posexplode("v0").alias("at", "people"))
            sums = year.groupBy("parent_code", "at").agg(F.sum("people").alias("people")).groupBy("parent_code").agg(
                F.sort_array(F.collect_list(F.struct("at", "people"))).alias("sums")
            )
            total = F.transform("sums", lambda s: s["people"])
            rows = rows.join(sums.withColumnRenamed("parent_code", "area_code"), "area_code", "left").withColumn(
                "v0", F.coalesce("v0", total)
            ).drop("sums")
        out.append(_stored(rows, "area-figures"))
    return out[::-1]


def _fit(children: DataFrame, totals: DataFrame, groups: int) -> DataFrame:
    """``(parent_code, year, g0, g1, ...)``: factors by which the children's groups sum to the parent's.

    ``children`` have a share ``r`` of the parent's people and group shares
    ``s0, s1, ...``. A child's people divide in proportion to ``s * g``. Each
    turn sums what the present factors give over all children, and moves every
    factor by what its group misses. Only sums per parent and year are moved,
    and families that are done rest.
    """
    names, wanted = [f"g{k}" for k in range(groups)], [F.col(f"t{k}") for k in range(groups)]
    state = _stored(totals.select("*", *[F.lit(1.0).alias(g) for g in names], F.lit(False).alias("done")), "group-factors")
    for _ in range(MOST_TURNS):
        if not state.filter(~F.col("done")).take(1):
            return state
        open_ = state.filter(~F.col("done")).select("parent_code", "year", *names)
        parts = [F.col(f"s{k}") * F.col(f"g{k}") for k in range(groups)]
        whole = sum(parts[1:], parts[0])
        sums = children.join(small_table(open_), ["parent_code", "year"]).groupBy("parent_code", "year").agg(
            *[F.sum(F.col("r") * p / whole).alias(f"x{k}") for k, p in enumerate(parts)]
        )
        shares = [t / sum(wanted[1:], wanted[0]) for t in wanted]
        miss = F.greatest(*[F.abs(F.col(f"x{k}") - s) for k, s in enumerate(shares)])
        moved = [F.when(F.col("x0").isNull(), F.col(g)).otherwise(F.col(g) * s / F.col(f"x{k}")).alias(g)
                 for k, (g, s) in enumerate(zip(names, shares))]
        state = _stored(state.join(sums, ["parent_code", "year"], "left").select(
            "parent_code", "year", *[f"t{k}" for k in range(groups)], *moved,
            (F.col("done") | F.coalesce(miss <= CLOSE, F.lit(True))).alias("done"),
        ), "group-factors")
    raise ValueError(f"group factors didn't settle in {MOST_TURNS} turns")


def reconcile_groups(
    series: DataFrame, areas: DataFrame, root: str, population: str, shares: dict[str, str], first: int, last: int
) -> DataFrame:
    """``(area_code, year, group, people)``: population by group, adding up over the whole tree below ``root``.

    ``series`` is ``(area_code, code, year, value)``; ``shares`` maps a group to
    its share's code. Values not above 0 are missing, and missing years are
    filled by ``every_year``. An area without a population takes its
    children's sum, or is left out if they have none. An area that lacks the
    series of any group takes its parent's shares; there are no rows if the
    root does.

    The root's people divide by its shares. Then each level down, children
    share their parent's people in proportion to their populations, and each
    group is multiplied by one factor per family so that it sums to the
    parent's.
    """
    groups = list(shares)
    count = len(groups)
    yearly = _stored(_yearly(series, [population, *shares.values()], first, last), "area-years")
    levels = _with_population(area_tree(areas, root), yearly)
    index = F.sequence(F.lit(0), F.lit(last - first))
    reported = F.lit(True)
    for k in range(count):
        reported = reported & F.col(f"v{k + 1}").isNotNull()
    done: list[DataFrame] = []
    for level in levels:
        own = F.struct(*[F.get(F.col(f"v{k + 1}"), F.col("i")).alias(f"s{k}") for k in range(count)])
        rows = level.filter(F.col("v0").isNotNull()).select("*", F.explode(index).alias("i")).select(
            "area_code", "parent_code", (F.col("i") + first).alias("year"), F.get("v0", F.col("i")).alias("people"),
            F.when(reported, own).alias("own"),
        )
        if done:
            above = done[-1].select(
                F.col("area_code").alias("parent_code"), "year", *[F.col(f"s{k}").alias(f"u{k}") for k in range(count)],
                *[F.col(f"n{k}").alias(f"t{k}") for k in range(count)],
            )
            family = rows.groupBy("parent_code", "year").agg(F.sum("people").alias("all"))
            totals = _stored(above.join(family, ["parent_code", "year"]), "families")
            children = _stored(rows.join(totals, ["parent_code", "year"]).select(
                "area_code", "parent_code", "year", (F.col("people") / F.col("all")).alias("r"),
                *[F.coalesce(F.col(f"own.s{k}"), F.col(f"u{k}")).alias(f"s{k}") for k in range(count)],
            ), "children")
            factors = _fit(children, totals.select("parent_code", "year", *[f"t{k}" for k in range(count)]), count)
            placed = children.join(factors, ["parent_code", "year"])
            total = sum((F.col(f"t{k}") for k in range(1, count)), F.col("t0")) * F.col("r")
        else:
            placed = rows.filter(F.col("own").isNotNull()).select("area_code", "year", F.col("people").alias("_all"), "own.*")
            placed = placed.select("*", *[F.lit(1.0).alias(f"g{k}") for k in range(count)])
            total = F.col("_all")
        parts = [F.col(f"s{k}") * F.col(f"g{k}") for k in range(count)]
        whole = sum(parts[1:], parts[0])
        done.append(_stored(placed.select(
            "area_code", "year", *[f"s{k}" for k in range(count)], *[(total * p / whole).alias(f"n{k}") for k, p in enumerate(parts)]
        ), "reconciled"))
    if not done:
        return series.sparkSession.createDataFrame([], "area_code string, year int, group string, people double")
    out = done[0]
    for level in done[1:]:
        out = out.union(level)
    people = F.array(*[F.struct(F.lit(g).alias("group"), F.col(f"n{k}").alias("people")) for k, g in enumerate(groups)])
    return out.select("area_code", F.col("year").cast("int").alias("year"), F.inline(people))
