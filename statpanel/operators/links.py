"""Link filtering and resolution for harvested office pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mark a link as pointing at data, matched case-insensitively as
# substrings of the raw href or the anchor text.
DATA_KEYWORDS = (
    "excel",
    "download",
    "pdf",
    "statist",
    "household",
    "population",
    "census",
    "survey",
    "data",
    "table",
)


def filter_links(links: DataFrame, keywords: Sequence[str] = DATA_KEYWORDS) -> DataFrame:
    """Keep links whose lower-cased href or text contains any keyword."""
    words = F.array(*[F.lit(k.lower()) for k in keywords])
    href = F.lower(F.coalesce(F.col("href"), F.lit("")))
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    hit = F.exists(words, lambda k: F.contains(href, k) | F.contains(text, k))
    return links.filter(hit)


def resolve_url(href: Column, base: Column) -> Column:
    """``href`` unchanged when it starts with lower-case ``http``, else ``base + href``."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(base, href))


def resolve_links(links: DataFrame, base: Column | str) -> DataFrame:
    """Add ``url``: plain concatenation of the base and relative hrefs."""
    b = F.col(base) if isinstance(base, str) else base
    return links.withColumn("url", resolve_url(F.col("href"), b))
