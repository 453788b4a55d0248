"""URL filtering by listed rules and by the reputation of hosts.

A host's share of bad pages is estimated from labelled pages.  Few labels say little, so the
estimate is drawn towards that of the host's registered domain, which is drawn towards that of
its public suffix, which is drawn towards the overall share.  How strongly is learned from the
spread of the shares at each level (beta-binomial priors fitted by moments).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.frames import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level names under which countries register domains, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """The last label, or the last two where a country registers under a second level."""
    second = "|".join(SECOND_LEVEL)
    return F.regexp_extract(host, rf"((?:(?:^|(?<=\.))(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it."""
    second = "|".join(SECOND_LEVEL)
    return F.regexp_extract(host, rf"((?:[^.]+\.)?(?:(?:{second})\.[a-z]{{2}}|[^.]*))$", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest (host, path, verdict) rule that fits, null without one.

    A rule fits its host and every subdomain, where the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_host, own_path, own_verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        name = F.when(fits, F.lit(own_host + own_path)).otherwise(name)
        verdict = F.when(fits, F.lit(own_verdict)).otherwise(verdict)
    return name, verdict


def _strength(groups: DataFrame) -> float:
    """Labels that a prior is worth, from groups (n, bad, prior): by how much more the groups'
    shares differ from their priors than chance alone explains."""
    share, spread = F.col("bad") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.col("n") * (share - F.col("prior")) ** 2).alias("seen"), F.sum(spread).alias("chance"),
        F.sum((F.col("n") - 1) * spread).alias("room")).first()
    if not row["room"]:
        return 1.0
    # Each group's squared deviation times n is expected to be spread * (1 + (n - 1) / (strength + 1)).
    alike = (row["seen"] - row["chance"]) / row["room"]
    return min(max(1 / max(alike, 1e-9) - 1, 1.0), 1000.0)


def host_reputation(pages: DataFrame, deviations: float = 1.0) -> DataFrame:
    """(host, labelled, bad, share, bound) for every host of ``pages`` (host, bad).

    ``bad`` is 1 for a bad page, 0 for a good one and null without a label.  ``share`` is the
    posterior mean of the host's share of bad pages; ``bound`` lies ``deviations`` posterior
    standard deviations below it, so a host with few labels is not judged by them alone.
    A host without labels has its domain's share; without any labels all shares are 0.
    """
    # All levels and priors are worked out from these counts, so the pages are read for them once.
    hosts = cut(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    hosts = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = float(total["bad"]) / total["n"] if total["n"] else 0.0

    def shrunk(groups: DataFrame) -> tuple[DataFrame, float]:
        strength = _strength(groups)
        mean = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        return groups.withColumn("share", mean), strength

    suffixes, _ = shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains, _ = shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts, strength = shrunk(hosts.join(domains.select("domain", "suffix", F.col("share").alias("prior")),
                                        ["domain", "suffix"]))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "bad", "share",
                        (F.col("share") - deviations * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], limit: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, share, bound, verdict) for every row of ``pages`` (page_id, url, bad).

    The longest rule that fits decides; without one, pages of hosts whose bound is above
    ``limit`` are blocked and all others allowed.  A url that is null or has no :// has empty
    host and path, and shares the reputation of all such urls.  Repeated rows are judged
    alike, each counting as a page.  Other columns are ignored; no rows give no rows.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    reputation = host_reputation(parts).select("host", "share", "bound")
    return parts.join(reputation, "host").select(
        "page_id", "host", "path", rule.alias("rule"), "share", "bound",
        F.coalesce(verdict, F.when(F.col("bound") > limit, "block").otherwise("allow")).alias("verdict"))
