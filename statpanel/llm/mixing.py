"""Mixing sources to target weights by repeating documents.

Each source's words are counted, its share of the mix becomes a repetition
rate, and every document is taken ``floor(rate)`` times plus once more with
the rate's fraction as probability. The draw is a hash of the document's id,
so a rerun takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.tables import store
from statpanel.llm.words import word_count
from statpanel.operators.ordering import sort_panel
from statpanel.session import small_table

DRAW_BITS = 14


def source_sizes(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``(source, size)``: words per source, null being a source of its own."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(F.col(text))).alias("size"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds ``weight``: 1, 2, ..., ``cycle`` and again from 1, in source order, null last."""
    placed = sort_panel(sizes, ("source",))
    return placed.select("source", "size", ((F.col("position") - 1) % cycle + 1).alias("weight"))


def source_targets(weighted: DataFrame, ceiling: int = 3) -> DataFrame:
    """Adds ``target``: the words to take from each ``(source, size, weight)``.

    The targets share all words by weight. None exceeds ``ceiling`` times its
    source's size; what is cut off goes to the other sources by weight, until
    no target is above its ceiling. Each pass sums one row per source.
    """
    total = weighted.agg(F.sum("size")).first()[0] or 0
    level = None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= ceiling * F.col("size")
        free, held = weighted.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, F.col("size")))
        ).first()
        raised = (total - ceiling * (held or 0)) / free if free else level
        if raised is None or raised == level:
            break
        level = raised
    target = F.least(F.col("weight") * F.lit(float(level or 0)), (ceiling * F.col("size")).cast("double"))
    return weighted.withColumn("target", target)


def _draw(key: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string")), 64 - DRAW_BITS).cast("int")


def mix_rates(
    docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0
) -> DataFrame:
    """One row per source with ``times`` and ``below``: a document is taken
    ``times`` times, and once more if its draw is less than ``below``.

    ``below`` lies where the words drawn come nearest to the fraction of the
    source's words. That is the fraction itself but for chance, and a few very
    long documents can't carry the source off its target.
    """
    drawn = docs.groupBy(F.col(source).alias("s"), _draw(F.col(key), seed).alias("draw")).agg(
        F.sum(word_count(F.col(text))).alias("words")
    )
    wanted = targets.withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0))
    wanted = wanted.withColumn("times", F.floor("rate").cast("int")).withColumn(
        "extra", (F.col("rate") - F.floor("rate")) * F.col("size")
    )
    upto = F.sum("words").over(Window.partitionBy("s").orderBy("draw"))
    steps = drawn.select("s", (F.col("draw") + 1).alias("below"), upto.alias("upto"))
    near = (
        steps.join(small_table(wanted.select("source", "extra")), F.col("s").eqNullSafe(F.col("source")))
        .withColumn("miss", F.abs(F.col("upto") - F.col("extra")))
        .where(F.col("miss") < F.col("extra"))
        .groupBy(F.col("s"))
        .agg(F.min(F.struct("miss", "below"))["below"].alias("below"))
    )
    out = wanted.join(near, F.col("s").eqNullSafe(F.col("source")), "left")
    return out.select("source", "size", "target", "times", F.coalesce("below", F.lit(0)).alias("below"))


def with_copies(
    docs: DataFrame, rates: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 0
) -> DataFrame:
    """``docs`` as the struct ``doc``, its source's ``size`` and ``target``, and ``copies``: how often the mix takes it.

    Rows with equal ids are drawn alike; a null id is drawn as one value.
    """
    r = small_table(rates.withColumnsRenamed({"source": "_source"}))
    rows = docs.select(F.struct("*").alias("doc"))
    out = rows.join(r, F.col(f"doc.`{source}`").eqNullSafe(F.col("_source")), "left")
    extra = (_draw(F.col(f"doc.`{key}`"), seed) < F.col("below")).cast("int")
    return out.select("doc", "size", "target", (F.col("times") + extra).alias("copies"))


def plan_mix(docs: DataFrame, weighted: DataFrame, ceiling: int = 3, **names) -> DataFrame:
    """Targets and stored repetition rates of every source of ``docs``."""
    return store(mix_rates(docs, source_targets(weighted, ceiling), **names), "mix-rates")


def mix_sources(docs: DataFrame, cycle: int = 3, ceiling: int = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    weighted = store(cyclic_weights(store(source_sizes(docs), "source-sizes"), cycle), "source-weights")
    taken = with_copies(docs, plan_mix(docs, weighted, ceiling))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
