"""URL filters: fixed rules first, then the reputation of the host.

Labelled page outcomes (good or bad) are counted per host. A host's bad rate
is shrunk towards its registered domain's, that towards its suffix's, and that
towards the rate of all pages. A host is blocked when even the lower bound of
its posterior rate is above three times the rate of all pages, or above a half,
so a few bad pages on a small host don't condemn it, but a bad domain does
condemn its new hosts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.quality import measure
from statpanel.llm.shrinkage import RATIO, counts, lower_bound, prior_weight, rate_limit, shrunk
from statpanel.llm.tables import store

# Public suffixes of two labels, where registered domains have three.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
    "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk",
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, below a path: ``example.com/en/``."""

    where: str
    allow: bool


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.where)):
        name, _, below = rule.where.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        out = F.when(fits, rule.where).otherwise(out)
    return out


def host_suffix(host: Column) -> Column:
    """The public suffix: the last label, or the last two where those are one. A numeric address is its own."""
    last_two = F.substring_index(host, ".", -2)
    return (
        F.when(host.rlike(r"^[0-9.]+(:[0-9]+)?$|^\["), host)
        .when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two)
        .otherwise(F.substring_index(host, ".", -1))
    )


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it."""
    before = F.left(host, F.greatest(F.length(host) - F.length(suffix) - 1, F.lit(0)))
    return F.when(before == "", host).otherwise(F.concat(F.substring_index(before, ".", -1), F.lit("."), suffix))


def host_reputation(outcomes: DataFrame, ratio: float = RATIO, deviations: float = 2.0) -> DataFrame:
    """``(host, total, bad_rate, bad_bound, blocked)`` from outcomes ``(host, failed)``, ``failed`` being 0 or 1.

    A host is blocked if ``bad_bound`` is over ``ratio`` times the rate of all pages, or over a half.
    Null outcomes aren't counted. Every level of the hierarchy is counted from the one below it.
    """
    known = outcomes.where(F.col("failed").isNotNull()).select("host", "failed", F.lit(1).alias("total"))
    suffix = host_suffix(F.col("host"))
    hosts = store(
        counts(known, ["host"]).withColumn("suffix", suffix).withColumn(
            "domain", registered_domain(F.col("host"), F.col("suffix"))
        ), "host-outcomes",
    )
    domains = store(counts(hosts, ["suffix", "domain"]), "domain-outcomes")
    suffixes = counts(domains, ["suffix"])
    failed, total = suffixes.agg(F.sum("failed"), F.sum("total")).first()
    overall = failed / total if total else 0.0
    top, middle, low = (
        prior_weight(suffixes, []), prior_weight(domains, ["suffix"]), prior_weight(hosts, ["domain"])
    )

    def prior(above: Column, weight: float) -> Column:
        # Without the group's own rows, which would count again at every level.
        rest = F.col("all_failed") - F.col("failed") + above * weight
        return rest / (F.col("all_total") - F.col("total") + weight)

    sums = F.col("failed").alias("all_failed"), F.col("total").alias("all_total")
    rated = domains.join(suffixes.select("suffix", *sums), "suffix").withColumn("above", prior(F.lit(overall), top))
    rated = hosts.join(rated.select("domain", "above", *sums), "domain").withColumn(
        "bad_rate", shrunk(prior(F.col("above"), middle), low)
    )
    bound = lower_bound(F.col("bad_rate"), low, deviations)
    return rated.select("host", "total", "bad_rate", bound.alias("bad_bound")).withColumn(
        "blocked", F.col("bad_bound") > rate_limit(overall, ratio)
    )


def judge_urls(
    pages: DataFrame, reputation: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict, bad_rate)`` per page; the verdict is ``allow`` or ``block``.

    A rule that fits decides; else the host's reputation does. A null url or
    one without ``://`` has an empty host, which has a reputation like any
    other. A host without known outcomes is allowed.
    """
    address = F.col(url).cast("string")
    found = pages.select(F.col(key).alias(key), url_host(address).alias("host"), url_path(address).alias("path"))
    found = found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rated = found.join(reputation.select("host", "bad_rate", "blocked"), "host", "left")
    allowed = [r.where for r in rules if r.allow]
    by_rule = F.when(F.col("rule").isin(*allowed), "allow").otherwise("block")
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_host)
    return rated.select(key, "host", "path", "rule", verdict.alias("verdict"), "bad_rate")


def page_text(html: Column) -> Column:
    """What a page shows: without comments, scripts, styles and tags. Tags part lines; entities stay as written."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(shown, "<[A-Za-z/!][^>]*>", "\n")


def page_outcomes(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, failed)`` for each page: whether its text fails the quality rules for documents. Pages without html have none."""
    shown = pages.where(F.col(html).isNotNull()).select(
        url_host(F.col(url).cast("string")).alias("host"), page_text(F.col(html)).alias("text")
    )
    judged = measure(shown, key="host", host="host")
    return judged.select("host", F.col("failed").cast("int").alias("failed"))
