"""URL filtering by written rules and by the reputation of hosts.

A host's share of good pages is estimated from labelled page outcomes.  Few pages say little,
so each estimate is pulled towards that of the registered domain, which is pulled towards that
of the suffix, which is pulled towards the share over all pages.  How strongly each level pulls
is fitted from how much its groups differ (a beta-binomial prior).  A page is blocked only if
its host's share is low beyond reasonable doubt: the upper posterior bound is under a limit.
Hosts without labelled pages take the estimate of the closest level that has some.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.runtime import checkpoint_dir

#: Second labels that registries sell names under, as in ``co.uk``.
SHARED_SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; else empty text."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix(host: Column) -> Column:
    """The last label, with the one before it if names are sold under both."""
    second = "|".join(SHARED_SECOND_LABELS)
    return F.regexp_extract(host, rf"((?:(?<=\.)(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    second = "|".join(SHARED_SECOND_LABELS)
    return F.regexp_extract(host, rf"([^.]*\.(?:(?:{second})\.[a-z]{{2}}|[^.]*)|[^.]*)$", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule such as ``example.net/en/`` fits its host and all subdomains, where the path starts
    with the rule's.  Rules are written by hand, so they are few; hosts that are known by their
    pages belong in the outcomes instead.
    """
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return found, verdict


def prior_strength(groups: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """How many pages the prior of a level is worth, by the method of moments.

    ``groups`` has ``good`` and ``n`` of each group.  Groups that differ no more than chance
    explains give ``most``; groups without pages say nothing.
    """
    share = F.col("good") / F.col("n")
    s = groups.where("n > 0").agg(
        F.sum("good").alias("good"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
        F.var_pop(share).alias("spread"), F.avg(1 / F.col("n")).alias("inverse"),
    ).first()
    if not s["groups"] or s["groups"] < 2:
        return least
    mean = s["good"] / s["n"]
    chance = mean * (1 - mean)
    extra = s["spread"] - chance * s["inverse"]
    return min(most, max(least, (chance - s["spread"]) / extra)) if extra > 0 else most


def host_reputation(outcomes: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Posterior ``mean`` and ``weight`` (pages, prior included) of each host's share of good pages.

    ``outcomes`` has ``host`` and ``good`` (0 or 1); rows with a null in either are left out.
    ``others`` has more values of ``host`` to estimate.  Those without outcomes count no pages, so
    they get the mean of their domain, else of their suffix, else of all pages.
    Counts are aggregated before anything is joined, so a host with a large share of all pages
    is one row from then on.  These counts are stored once, because fitting reads them often.
    """
    checkpoint_dir(outcomes.sparkSession)
    known = outcomes.where(F.col("good").isin(0, 1) & F.col("host").isNotNull())
    counted = known.select("host", F.col("good").cast("double").alias("good"), F.lit(1.0).alias("n"))
    if others is not None:
        none = F.lit(0.0)
        counted = counted.unionByName(others.where("host IS NOT NULL").select("host", none.alias("good"), none.alias("n")))
    hosts = counted.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).select(
        "host", "good", "n", registered_domain(F.col("host")).alias("domain"), suffix(F.col("host")).alias("suffix")
    ).checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    by_host, by_domain, by_suffix = (prior_strength(x) for x in (hosts, domains, suffixes))

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    suffix_mean = suffixes.select("suffix", shrunk(F.lit(overall), by_suffix).alias("suffix_mean"))
    domain_mean = domains.join(suffix_mean, "suffix").select(
        "domain", shrunk(F.col("suffix_mean"), by_domain).alias("domain_mean")
    )
    return hosts.join(domain_mean, "domain").select(
        "host",
        shrunk(F.col("domain_mean"), by_host).alias("mean"),
        (F.col("n") + by_host).alias("weight"),
    )


def upper_bound(mean: Column, weight: Column, deviations: float = 2.0) -> Column:
    """Upper end of the posterior interval, in standard deviations of the beta distribution."""
    return mean + deviations * F.sqrt(mean * (1 - mean) / (weight + 1))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    url: str = "url",
    least_good: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest fitting rule decides; without one, the host's reputation does, which comes from
    its domain, suffix or all pages if no labelled page has the host.  Null urls and urls without ``://`` have an empty host.
    Columns of ``pages`` with the new names are replaced.
    """
    where = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    doubtful = (
        host_reputation(outcomes, where.select("host"))
        .where(upper_bound(F.col("mean"), F.col("weight")) < least_good)
        .select(F.col("host").alias("__blocked_host"))
    )
    rule, ruled = rule_for(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("__blocked_host").isNull(), "allow").otherwise("block")
    return (
        where.join(doubtful, F.col("host") == F.col("__blocked_host"), "left")
        .withColumns({"rule": rule, "verdict": F.coalesce(ruled, judged)})
        .drop("__blocked_host")
    )
