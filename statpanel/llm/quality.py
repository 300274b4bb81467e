"""Quality rules judged per document and per host.

Each document is measured against simple rules. How often a host's documents
fail is shrunk towards the rate of all hosts, and a host that surely fails far
more often than the others takes all its documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.shrinkage import RATIO, counts, lower_bound, prior_weight, rate_limit, shrunk
from statpanel.llm.tables import store
from statpanel.llm.words import WORD, bind, word_list
from statpanel.session import small_table

SYMBOLS = "#*$%&|<>"
SPAN = 5
SHORTEST, LONGEST = 2, 10  # mean characters a word
# Scripts written without blanks, where the length of a word says nothing.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def repeated_words(words: Column, span: int = SPAN) -> Column:
    """How many words lie in a run of ``span`` words that the text has twice or more, the first included.

    Runs are compared by 64-bit hashes. They are sorted with their places, so
    that equal ones are neighbours; the work grows with n log n for n words.
    """

    def covered(places: Column) -> Column:
        # Places in order: each run adds its words up to the next repeated run.
        return bind(places, lambda p: F.aggregate(
            p, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda s, x: F.struct(
                (s["n"] + x + span - F.greatest(s["upto"], x)).alias("n"), (x + span).alias("upto")
            ), lambda s: s["n"],
        ))

    def places(runs: Column) -> Column:
        order = F.array_sort(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return bind(order, lambda o: F.array_sort(F.filter(
            F.transform(o, lambda x, k: F.when(
                (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"]), x["k"])),
            lambda k: k.isNotNull(),
        )))

    def count(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - span), lambda k: F.xxhash64(*[F.get(w, k + j) for j in range(span)])
        )
        return F.when(F.size(w) <= span, 0).otherwise(
            bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(places(r))))
        )

    return bind(words, count)


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use, all 0 for a null text."""
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = {
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_lines": F.when(text.isNotNull(), F.size(filled)),
    }
    return {name: F.coalesce(c, F.lit(0)).cast("long") for name, c in found.items()}


def measure(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """``(id, host, n_words, ...)`` with the measures, ``base_failed`` and ``failed`` of each document.

    A document fails the base rules with under 10 words, or with over a fifth
    of its words in repeated runs. It also fails with over one symbol per ten
    words, with words of under 2 or over 10 characters on average, or if over
    three tenths of its lines repeat others. Symbols that stand alone, such as
    the bars of a table, bullets and operators, count neither as symbols nor as
    words there.
    """
    value = F.col(text).cast("string")
    rows = docs.select(
        F.col(key).alias("id"), F.col(host).alias("host"), *[c.alias(n) for n, c in measures(value).items()],
        bind(word_list(value), lambda w: F.struct(
            F.size(w).alias("n"), repeated_words(w).alias("repeated"),
            F.size(F.filter(w, lambda x: x.isin(*SYMBOLS))).alias("alone"))).alias("w"),
        value.rlike(UNSPACED).alias("unspaced"),
    )
    n = F.greatest(F.coalesce(F.col("w.n"), F.lit(0)), F.lit(0)).cast("long")
    repeated = F.coalesce(F.col("w.repeated"), F.lit(0)).cast("long")
    alone = F.coalesce(F.col("w.alone"), F.lit(0))
    plain, chars = n - alone, F.col("word_chars") - alone
    odd = (
        (10 * (F.col("n_symbols") - alone) > plain)
        | (chars < SHORTEST * plain) | ((chars > LONGEST * plain) & ~F.coalesce("unspaced", F.lit(False)))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    )
    judged = rows.select("*", n.alias("n_words"), repeated.alias("n_repeat_words"), odd.alias("odd")).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    return judged.withColumn("failed", F.col("base_failed") | F.col("odd")).drop("w", "odd", "unspaced")


def host_verdicts(measured: DataFrame, ratio: float = RATIO, deviations: float = 2.0) -> DataFrame:
    """``(host, fail_rate, rejected)``: hosts whose documents surely fail over ``ratio`` times as often as all, or over half the time."""
    rows = measured.select("host", F.col("failed").cast("int").alias("failed"), F.lit(1).alias("total"))
    hosts = store(counts(rows, ["host"]), "host-failures")
    failed, total = hosts.agg(F.sum("failed"), F.sum("total")).first()
    overall = failed / total if total else 0.0
    weight = prior_weight(hosts, [])
    rated = hosts.withColumn("fail_rate", shrunk(F.lit(overall), weight))
    rejected = lower_bound(F.col("fail_rate"), weight, deviations) > rate_limit(overall, ratio)
    return rated.select("host", "fail_rate", rejected.alias("rejected"))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """The measures of every document, its host's ``fail_rate``, and ``kept``.

    Rows are judged one by one, repeated ids included. Documents without a host share one verdict.
    """
    measured = store(measure(docs, key, host, text), "measures")
    verdicts = small_table(host_verdicts(measured).withColumnRenamed("host", "_host"))
    judged = measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
    return judged.withColumn("kept", ~F.col("failed") & ~F.col("rejected")).drop("failed", "rejected")
