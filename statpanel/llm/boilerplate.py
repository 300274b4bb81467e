"""Line deduplication within a site.

A line that stands on a large share of a site's pages is navigation, a notice
or an advertisement, not content. Pages are counted per site and line, and
lines above the ratio are dropped from every page of that site. Every site is
taken to have some more pages without the line, so that chance repeats on a few
pages don't count; on a large site they hardly matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.tables import store
from statpanel.llm.words import bind
from statpanel.session import small_table

RATIO = 0.1
# Pages without the line that every site has besides its own. At 26, the smallest
# sites that lose a line have three pages, and all three must share it.
UNSEEN = 26
# Line hashes, 8 bytes each, that may be sent to every executor.
MOST_SENT = 2_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """A line's 64-bit hash without outer blanks; 0 for a blank line."""
    bare = F.trim(line)
    return F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, unseen: int = UNSEEN
) -> DataFrame:
    """``(site, marks)``: hashes of the lines on over ``ratio`` of the site's pages and ``unseen`` further ones.

    Pages with the same text count as one, so copies of a page don't turn its
    content into boilerplate. A site can't have more such lines than its
    pages have lines on average, divided by ``ratio``; the arrays stay small.
    """
    marks = F.array_distinct(F.transform(_lines(F.col(text)), _mark))
    page = docs.select(F.col(site).alias("site"), F.xxhash64(F.col(text)).alias("page"), marks.alias("marks"))
    page = store(page.where(F.col("marks").isNotNull()), "page-lines")
    once = page.groupBy("site", "page").agg(F.first("marks").alias("marks"))
    once = store(once.select("site", "marks"), "distinct-pages")
    total = once.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    seen = once.select("site", F.explode("marks").alias("mark")).where("mark != 0")
    seen = seen.groupBy("site", "mark").agg(F.count(F.lit(1)).alias("n"))
    # A site has at least the n pages of its line: rarer lines can't pass.
    seen = seen.where(F.col("n") > ratio * (F.col("n") + unseen))
    common = seen.join(small_table(total.withColumnRenamed("site", "_site")), F.col("site").eqNullSafe(F.col("_site")))
    common = common.where(F.col("n") > ratio * (F.col("total") + unseen))
    return common.groupBy("site").agg(F.collect_list("mark").alias("marks"))


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, unseen: int = UNSEEN
) -> DataFrame:
    """``docs`` as the struct ``doc``, the remaining text as ``kept`` and the number of lines ``dropped``.

    Blank lines stay. Documents without a site form a site of their own. A null
    text stays null; a text of boilerplate alone becomes empty, and its row stays.
    The hashes are broadcast if they are few; otherwise the planner chooses the join.
    """
    common = store(boilerplate_lines(docs, site, text, ratio, unseen), "boilerplate")
    if (common.agg(F.sum(F.size("marks"))).first()[0] or 0) <= MOST_SENT:
        common = F.broadcast(common)
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(common, F.col(f"doc.`{site}`").eqNullSafe(F.col("site")), "left")
    value = F.col(f"doc.`{text}`")
    kept = F.when(F.col("marks").isNull(), _lines(value)).otherwise(
        bind(F.col("marks"), lambda marks: F.filter(_lines(value), lambda x: ~F.array_contains(marks, _mark(x))))
    )
    out = rows.select("doc", kept.alias("lines"), (F.size(_lines(value)) - F.size("lines")).alias("dropped"))
    return out.select("doc", F.array_join("lines", "\n").alias("kept"), F.coalesce("dropped", F.lit(0)).alias("dropped"))


def clean_lines(docs: DataFrame, site: str = "source", text: str = "text", **settings) -> DataFrame:
    """``docs`` with boilerplate lines taken out of their texts; rows and columns stay."""
    found = drop_boilerplate(docs, site, text, **settings)
    return found.select(
        *[(F.col("kept") if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    )
