"""Filtering of urls by curated rules and by the reputation of their hosts.

Some pages have a known outcome, good or bad. A host's share of good pages is estimated by empirical Bayes: its own
outcomes are weighed against a beta prior around the share of its registered domain, that against one around its suffix,
and that against all pages. How strongly each level holds on to its parent is fitted to how much its members differ. A
host is blocked only if even the upper bound of its share is too low, so a few bad pages do not condemn it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Suffixes of several labels under which domains are registered; any other host's suffix is its last label.
SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br", "example.com", "example.net", "example.org")

#: Hosts whose share of good pages is surely below this are blocked; `Z` sets how sure (1.645: 95 %).
LEAST_GOOD = 0.5
Z = 1.645


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; '' without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; '' without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the start of a path, and fits subdomains as well."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """The domain under which a host is registered, and that domain's suffix. A suffix alone is its own domain."""
    host = F.regexp_replace(host, r":\d*$", "")
    domain, suffix = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    for known in sorted(suffixes, key=len):
        under, labels = (host == known) | host.endswith("." + known), known.count(".") + 1
        domain = F.when(under, F.substring_index(host, ".", -labels - 1)).otherwise(domain)
        suffix = F.when(under, known).otherwise(suffix)
    return domain, suffix


def _strength(groups: DataFrame) -> float:
    """Pages that the parent's share is worth, from how much the shares of its groups differ beyond chance."""
    n, prior = F.col("n"), F.col("prior")
    chance = prior * (1 - prior)
    row = groups.where("n > 1").agg(F.sum(chance * (n - 1)), F.sum(n * (F.col("good") / n - prior) ** 2 - chance)).first()
    if not row[0] or row[1] is None or row[1] <= 0:
        return 1000.0
    between = row[1] / row[0]  # 1 / (strength + 1)
    return min(max(1 / between - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(host, domain, suffix, n, good, share, low, high) for every host of `outcomes` (host, good); null outcomes add no page.

    `share` is the posterior mean of the host's share of good pages, `low` and `high` its bounds.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"))
    hosts = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good").checkpoint()
    n, good = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    # With half a page of either kind added, no share is ever 0 or 1.
    prior = F.lit((good + 0.5) / (n + 1))
    levels = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", prior)
    for level, members in (("suffix", ["suffix", "domain"]), ("domain", ["domain", "host"]), ("host", None)):
        strength = _strength(levels)
        mean = (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)
        if members is None:
            spread = Z * F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
            return levels.select("host", "domain", "suffix", "n", "good", mean.alias("share"), (mean - spread).alias("low"), (mean + spread).alias("high"))
        parents = levels.select(level, mean.alias("prior"))
        below = hosts if members[1] == "host" else hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        levels = below.join(parents, level)
    raise AssertionError


def judge_urls(pages: DataFrame, block: Sequence[str] = (), allow: Sequence[str] = (), least_good: float = LEAST_GOOD,
               suffixes: Sequence[str] = SUFFIXES, id_col: str = "page_id", url_col: str = "url", good_col: str = "good") -> DataFrame:
    """One row per page: the id column, host, path, rule, verdict, and the host's share and high bound.

    `good_col` holds a page's known outcome, true, false or null. The longest rule that fits decides; without one the verdict
    is 'block' if the host's upper bound is below `least_good`, else 'allow'. A null url, or one without ://, has the
    empty host, which is judged by its outcomes like any other.
    """
    url = F.col(url_col)
    named = pages.select(F.col(id_col).alias("_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(good_col).cast("boolean").alias("good"))
    hosts = host_reputation(named.select("host", "good"), suffixes).select("host", "share", "high")
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    verdict = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow").when(F.col("high") < least_good, "block").otherwise("allow")
    return named.join(hosts, "host").withColumn("rule", rule).select(F.col("_id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "share", "high")
