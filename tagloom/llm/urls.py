"""Filtering web pages by address rules and by the reputation of their hosts.

Address rules come first.  Pages without one are judged by how labelled pages of
the same host turned out.  Few hosts have many labels, so their shares of good
pages are shrunk (empirical Bayes): a suffix such as ``com`` or ``co.uk`` starts from
the overall share, a registered domain from its suffix, and a host from its domain.
Each level's beta prior weighs as many pages as the spread between its groups
suggests.  A page is blocked when even the upper bound of its host's share of
good pages is below ``MIN_GOOD``; hosts without labels inherit their domain's share.

Labels are reduced to one row per host before anything is joined, and pages meet
their host's row in a join that splits very common hosts.

Defined cases: an address that is null or has no ``://`` has an empty host and path,
and such pages share one reputation.  Labels of null are ignored, and so are
outcomes of unknown pages.  Without any label every page is allowed.  Repeated pages
are judged alike; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.materialize import materialize
from tagloom.plans.skew import salted_join

MIN_GOOD = 0.5
BOUND_SIGMAS = 1.64  # one-sided 95 %
# Limits of the estimated correlation of pages in one group; a prior weighs 1 / rho - 1 pages.
RHO_LIMITS = (0.001, 0.5)

# Suffixes of two parts under which anyone can register a domain, by country.
SECOND_LEVELS = {
    "ac co gov ltd me net nhs org plc sch": "uk", "asn com edu gov id net org": "au",
    "ac ad co ed go gr lg ne or": "jp", "ac co geek gen govt net org school": "nz", "ac co gov net org web": "za",
    "ac co edu firm gen gov ind net org res": "in", "ac co go ne or pe re": "kr", "ac co go in mi net or": "th",
    "ac co go my net or sch web": "id", "ac co gov k12 muni net org": "il", "ac co go me ne or sc": "ke",
    "ac co gv or": "at", "com edu gob gov net org": "ar bo cl ec es gt mx pe sv uy ve",
    "com edu gov net org": "bd br cn co cy eg gh gr hk lb my ng np ph pk pl pt qa sa sg tr tw ua vn"}
PUBLIC_SUFFIXES = [f"{name}.{country}" for names, countries in SECOND_LEVELS.items()
                   for name in names.split() for country in countries.split()]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last test is made first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def shrink(groups: DataFrame, parent: Column) -> DataFrame:
    """Add ``mean`` and ``weight`` (in pages) of each group's share, given its ``parent`` share.

    ``groups`` has the counts ``n`` and ``good``.
    """
    n, spread = F.col("n"), F.col("p") * (1 - F.col("p"))
    groups = groups.withColumn("p", parent)
    excess, pairs = groups.where("n > 0").agg(
        F.sum(n * (F.col("good") / n - F.col("p")) ** 2 - spread), F.sum((n - 1) * spread)).first()
    rho = min(max((excess or 0.0) / pairs, RHO_LIMITS[0]), RHO_LIMITS[1]) if pairs else RHO_LIMITS[1]
    prior = 1 / rho - 1
    return (groups.withColumn("mean", (F.col("good") + prior * F.col("p")) / (n + prior))
            .withColumn("weight", n + prior).drop("p"))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host`` and the ``mean`` and ``upper`` bound of its share of good pages.

    ``pages`` has ``page_id`` and ``host``, ``outcomes`` has ``page_id`` and ``good`` (0 or 1).
    """
    labelled = pages.join(outcomes.where("good IS NOT NULL"), "page_id", "left")
    last_two = F.substring_index("host", ".", -2)
    is_suffix = last_two.isin(PUBLIC_SUFFIXES)
    hosts = materialize(
        labelled.groupBy("host").agg(F.count("good").alias("n"),
                                     F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", F.when(is_suffix, F.substring_index("host", ".", -3)).otherwise(last_two))
        .withColumn("suffix", F.when(is_suffix, last_two).otherwise(F.substring_index("host", ".", -1))),
        "host-outcomes")
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    n, good = hosts.agg(*counts).first()
    overall = good / n if n else 1.0
    suffixes = shrink(hosts.groupBy("suffix").agg(*counts), F.lit(overall))
    domains = hosts.groupBy("suffix", "domain").agg(*counts).join(
        suffixes.select("suffix", F.col("mean").alias("above")), "suffix")
    domains = materialize(shrink(domains, F.col("above")), "domain-outcomes")
    ranked = shrink(hosts.join(domains.select("domain", F.col("mean").alias("above")), "domain"),
                    F.col("above"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return ranked.select("host", "mean", (F.col("mean") + BOUND_SIGMAS * deviation).alias("upper"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that applies, ``verdict`` (allow or block)
    and the ``upper`` bound for every page; ``rules`` maps ``host/path`` to a verdict."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputation = materialize(host_reputation(parts.select("page_id", "host"), outcomes), "hosts")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    judged = salted_join(parts, reputation, "host", "left", spread_by="page_id").withColumn("rule", rule)
    verdict = F.when(F.col("upper") < MIN_GOOD, "block").otherwise("allow")
    for text, decision in rules.items():
        verdict = F.when(F.col("rule") == text, decision).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "upper")
