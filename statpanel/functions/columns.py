"""Column-expression helpers shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation and never call into Python.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def q(name: str) -> str:
    """Back-tick quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its exact name, dots included."""
    return F.col(q(name))


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def clean(c: Column, dtype: T.DataType) -> Column:
    """Missing-value normal form: NaN becomes NULL for floating columns."""
    if is_float(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for floating columns."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping order and names."""
    if not any(is_float(f.dataType) for f in df.schema.fields):
        return df
    return df.select(
        *[clean(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )


def rint_round(c: Column, digits: int) -> Column:
    """Round as NumPy does: scale in double, round half to even, scale back."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double, NULL when ``whole`` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


DIGITS_RE = "^[0-9]+$"
DECIMAL_TEXT_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


PART = 1_000_000_000  # parts of a long number hold nine digits


def _times(parts: Column, factor: Column) -> Column:
    """A number in ``PART``-sized pieces, the lowest first, times a factor of 2^30 at most."""
    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("done"))

    def step(state: Column, part: Column) -> Column:
        product = part * factor + state["carry"]
        return F.struct(
            F.call_function("div", product, F.lit(PART).cast("bigint")).alias("carry"),
            F.array_append(state["done"], product % PART).alias("done"),
        )

    return F.aggregate(parts, start, step, lambda s: F.when(s["carry"] > 0, F.array_append(s["done"], s["carry"])).otherwise(s["done"]))


def _long_number(mantissa: Column, power: Column) -> Column:
    """All digits of ``mantissa * 2^power``, with thousands commas."""
    low = F.array(mantissa % PART, F.call_function("div", mantissa, F.lit(PART).cast("bigint")))
    factors = F.array_append(
        F.array_repeat(F.lit(1 << 30).cast("bigint"), F.call_function("div", power, F.lit(30)).cast("int")),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), power % 30),
    )
    parts = F.aggregate(factors, low, _times)
    digits = F.array_join(F.reverse(F.transform(parts, lambda x: F.lpad(x.cast("string"), 9, "0"))), "")
    return F.regexp_replace(F.ltrim(digits, F.lit("0")), r"(?<=\d)(?=(\d{3})+$)", ",")


def format_two_decimals(v: Column) -> Column:
    """Text with two decimals, thousands commas and a leading minus.

    The rounding is exact on the binary value of the double, ties to even, as
    ``format(v, ',.2f')`` prints it. Spark's ``format_number`` rounds the
    shortest decimal form half-up instead (1234.505 would become 1,234.51), so
    the double is decomposed into an integer mantissa and a power of two and
    rounded with integer arithmetic. Values from 2^126 (8.5e37) on exceed
    Spark's decimals and are multiplied out in pieces.
    """
    a = F.abs(v)
    e0 = F.floor(F.log2(a)).cast("int")
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    mant = (a * F.pow(F.lit(2.0), F.lit(52) - e)).cast("long")  # in [2^52, 2^53)
    sh = F.lit(52) - e
    m100 = mant * F.lit(100)
    quo = F.call_function("shiftright", m100, sh)
    rem = m100 - F.call_function("shiftleft", quo, sh)
    half = F.call_function("shiftleft", F.lit(1).cast("long"), sh - 1)
    rounded_small = (
        F.when(rem > half, quo + 1)
        .when(rem < half, quo)
        .otherwise(quo + (quo % 2))
    )
    # From 2^52 on there is no fraction; two factors keep each power within a long.
    high = F.greatest(e - 114, F.lit(0))
    big = mant.cast("decimal(38,0)")
    for power in (e - 52 - high, high):
        big = big * F.call_function("shiftleft", F.lit(1).cast("long"), power).cast("decimal(38,0)")
    hundredths = F.when((a == 0) | (sh > 62), F.lit(0).cast("long")).otherwise(rounded_small)
    small = (a == 0) | (sh > 0)
    units = F.call_function("div", hundredths, F.lit(100).cast("long"))
    whole = F.format_number(F.when(small, units.cast("decimal(38,0)")).otherwise(big.cast("decimal(38,0)")), 0)
    frac = F.when(small, F.lpad((hundredths % F.lit(100)).cast("string"), 2, "0")).otherwise("00")
    negative = (v < 0) | ((v == 0) & (v.cast("string") == F.lit("-0.0")))
    exact = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), whole, F.lit("."), frac)
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
        .when(F.abs(v) == F.lit(float("inf")), F.lit(None).cast("string"))
        .when(e > 125, F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), _long_number(mant, e - 52), F.lit(".00")))
        .otherwise(exact)
    )


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """SQL literal text of a value: NULL, quoted text, bare numbers, TRUE/FALSE."""
    if isinstance(dtype, T.StringType):
        lit = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        lit = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif is_float(dtype):
        lit = (
            F.when(c == F.lit(float("inf")), F.lit("9e999"))
            .when(c == F.lit(float("-inf")), F.lit("-9e999"))
            .otherwise(c.cast("double").cast("string"))
        )
    elif is_numeric(dtype):
        lit = c.cast("string")
    else:
        lit = F.concat(
            F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'")
        )
    return F.when(is_missing(c, dtype), F.lit("NULL")).otherwise(lit)


def sql_ident(name: str) -> str:
    """Double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def nulls_last_key(c: Column, dtype: T.DataType) -> Column:
    """Sort key struct that orders NULL (and NaN) after every value."""
    cleaned = clean(c, dtype)
    return F.struct(cleaned.isNull().alias("n"), cleaned.alias("v"))
