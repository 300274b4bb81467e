"""Column expressions that decode landed statistics-API response bodies.

Three envelope styles are understood:

* ``paged``: a JSON array ``[meta, [{"date": ..., "value": ...}, ...]]``;
* ``odata``: an object ``{"value": [{"TimeDim": ..., "NumericValue": ...}]}``;
* ``keyed``: an object ``{"values": {"<year>": <value>, ...}}``.

Bodies are parsed once into a ``VARIANT`` with ``try_parse_json`` (invalid
JSON gives NULL instead of failing the task) and read with
``try_variant_get``. Everything runs in the JVM; no Python UDF is involved.

Each decoder yields a struct ``(reason string, points array<struct<pos int,
year int, value double>>)``. ``reason`` is ``ok`` for a usable body and
otherwise names the first problem found; ``points`` holds the data points
with a non-null value, in body order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.columns import DECIMAL_TEXT_RE, DIGITS_RE

POINT = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)
POINTS = T.ArrayType(POINT)

OK = "ok"
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"
BAD_ITEM = "bad_item"


def parse(body: Column) -> Column:
    """Parse text into a VARIANT; NULL when it is not valid JSON.

    The parser stops after the first complete value and would overlook text
    behind it. So the body is parsed as the first of two list elements, the
    second being its own hash: that stands in second place only if the body is
    exactly one value.
    """
    mark = F.xxhash64(body)
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant"))


def _digits(text: Column) -> Column:
    """True when ``text`` is only ASCII digits and fits an int."""
    return F.coalesce(text.rlike(DIGITS_RE) & text.try_cast("int").isNotNull(), F.lit(False))


def _result(reason: Column, points: Column) -> Column:
    return F.struct(reason.alias("reason"), points.alias("points"))


def paged(v: Column, keep_nulls: bool = False) -> Column:
    """Decode a paged array envelope held in VARIANT ``v``.

    The second element, when a list, gives the items. A missing, null or
    non-list second element means no data. One item whose ``date`` is not all
    digits makes the whole response unusable. With ``keep_nulls``, items without
    a value give points too, so that a listed series shows even if it is empty.
    """
    is_array = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    second = F.coalesce(
        F.try_variant_get(v, "$[1]", "array<variant>"), F.array().cast("array<variant>")
    )
    items = F.transform(
        second,
        lambda x, i: F.struct(
            i.alias("pos"),
            F.try_variant_get(x, "$.date", "string").alias("date"),
            F.try_variant_get(x, "$.value", "double").alias("value"),
        ),
    )
    bad = F.exists(items, lambda it: ~_digits(it["date"]))
    points = F.transform(
        items if keep_nulls else F.filter(items, lambda it: it["value"].isNotNull()),
        lambda it: F.struct(
            it["pos"].alias("pos"),
            it["date"].try_cast("int").alias("year"),
            it["value"].alias("value"),
        ),
    )
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~is_array, F.lit(WRONG_SHAPE))
        .when(bad, F.lit(BAD_ITEM))
        .otherwise(F.lit(OK))
    )
    return _result(reason, F.when(reason == OK, points).otherwise(F.lit(None).cast(POINTS)))


def odata(v: Column) -> Column:
    """Decode an OData object envelope held in VARIANT ``v``.

    Items without a non-null ``NumericValue`` are skipped. A kept item whose
    ``TimeDim`` is not an integer makes the whole response unusable.
    """
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    values = F.coalesce(
        F.try_variant_get(v, "$.value", "array<variant>"), F.array().cast("array<variant>")
    )
    items = F.transform(
        values,
        lambda x, i: F.struct(
            i.alias("pos"),
            F.try_variant_get(x, "$.TimeDim", "string").alias("td"),
            F.try_variant_get(x, "$.NumericValue", "double").alias("value"),
        ),
    )
    kept = F.filter(items, lambda it: it["value"].isNotNull())
    bad = F.exists(
        kept,
        lambda it: ~F.coalesce(
            it["td"].rlike("^-?[0-9]+$") & it["td"].try_cast("int").isNotNull(),
            F.lit(False),
        ),
    )
    points = F.transform(
        kept,
        lambda it: F.struct(
            it["pos"].alias("pos"),
            it["td"].try_cast("int").alias("year"),
            it["value"].alias("value"),
        ),
    )
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~is_object, F.lit(WRONG_SHAPE))
        .when(bad, F.lit(BAD_ITEM))
        .otherwise(F.lit(OK))
    )
    return _result(reason, F.when(reason == OK, points).otherwise(F.lit(None).cast(POINTS)))


def keyed(v: Column, path: str = "$.values") -> Column:
    """Decode a keyed year-to-value object envelope held in VARIANT ``v``.

    Entries are judged one at a time: a digit key with a JSON number, or a
    text that reads as a decimal number, gives a point; other entries (null,
    ``"n/a"``, a ``note`` key) are skipped and the rest of the body stays.
    ``path`` says where the entries lie, such as ``$.values.GDP.XX``.
    """
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    entries = F.map_entries(
        F.coalesce(
            F.try_variant_get(v, path, "map<string,variant>"),
            F.create_map().cast("map<string,variant>"),
        )
    )
    items = F.transform(
        entries,
        lambda e, i: F.struct(
            i.alias("pos"),
            e["key"].alias("key"),
            F.try_variant_get(e["value"], "$", "string").alias("text"),
        ),
    )
    kept = F.filter(
        items,
        lambda it: _digits(it["key"])
        & F.coalesce(it["text"].rlike(DECIMAL_TEXT_RE), F.lit(False)),
    )
    points = F.transform(
        kept,
        lambda it: F.struct(
            it["pos"].alias("pos"),
            it["key"].try_cast("int").alias("year"),
            F.trim(it["text"]).try_cast("double").alias("value"),
        ),
    )
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~is_object, F.lit(WRONG_SHAPE))
        .otherwise(F.lit(OK))
    )
    return _result(reason, F.when(reason == OK, points).otherwise(F.lit(None).cast(POINTS)))


def by_style(style: Column, v: Column, keep_nulls: bool = False, path: str = "$.values") -> Column:
    """Dispatch to the decoder of each row's style; NULL for an unknown style."""
    return (
        F.when(style == "paged", paged(v, keep_nulls))
        .when(style == "odata", odata(v))
        .when(style == "keyed", keyed(v, path))
    )


def group_by_year(points: Column) -> Column:
    """Group a response's points by year, inside the row, in first-seen order.

    Gives ``array<struct<year int, items array<struct<pos int, value double>>>>``
    without any shuffle: all points of one response live in one row.
    """
    years = F.array_distinct(F.transform(points, lambda p: p["year"]))
    return F.transform(
        years,
        lambda y: F.struct(
            y.alias("year"),
            F.transform(
                F.filter(points, lambda p: p["year"] == y),
                lambda p: F.struct(p["pos"].alias("pos"), p["value"].alias("value")),
            ).alias("items"),
        ),
    )


def items_mean(items: Column) -> Column:
    """Unweighted mean of the ``value`` fields of an items array."""
    total = F.aggregate(items, F.lit(0.0), lambda acc, it: acc + it["value"])
    return total / F.size(items)
