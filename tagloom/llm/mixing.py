"""Mixing documents so that their domains reach target shares of all tokens.

A document rarely belongs to one domain only.  A classifier learned from a table
of labelled documents gives each document a probability for every domain, and the
document counts towards all of them.  The mix is a rate per document: how often it
should appear.  The rates are the non-negative ones nearest to 1 whose expected
tokens per domain match the targets, found by projected gradient descent on the
squared differences.

A rate depends on its document only through the probabilities and on all others
through one number per domain.  The driver holds those numbers; every step is one
aggregation over (tokens, probabilities), never over texts.

The classifier is naive Bayes over distinct words and runs of punctuation that tell
domains apart.  It is learned from about ``MAX_LABELLED`` labelled documents at most, chosen
by a hash of their ids; their labels are broadcast, so that no text is shuffled.  The
vocabulary ends at ``MAX_TERMS`` terms, those with most evidence, and is broadcast too.

Shares of unwanted domains can be upper limits: such a domain is thinned out when it has
more, and however little of it there is, the others are not reduced to match.

Targets that no rates can reach are approached as far as possible.

Defined cases: a null or empty text has no tokens, the labelled domains' overall
probabilities and no influence.  Labels of null, and labelled ids without a document,
are ignored; without any label, all rates are 1.  Rows that repeat id and text share one
rate.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.columns import row_key, unused_name
from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize

MAX_LABELLED = 200_000
MAX_TERMS = 50_000
MIN_TERM_DOCS = 5
MIN_SIGMAS = 4.0  # how unevenly a term must be spread over the domains to count
STEPS = 60
TOLERANCE = 0.001  # of a domain's tokens
SETTLED = 0.0001  # targets out of reach: the gaps change by no more in a step

TERM = r"\p{L}{2,}|[^\p{L}\p{N}\s]+"


def terms(text: Column) -> Column:
    """The distinct words (with their case) and runs of punctuation of a text."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), F.lit(0)))


def learn_domains(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """The vocabulary (``term`` and one log-likelihood column ``w0``, ``w1``, ... per domain) and the
    share of every domain, from ``labelled`` (``doc_id``, ``domain``)."""
    labelled = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").distinct()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    labelled = F.broadcast(labelled.where(chance < MAX_LABELLED / max(labelled.count(), 1)))
    sizes = {r["domain"]: r["count"] for r in labelled.join(docs.select("doc_id"), "doc_id")
             .groupBy("domain").count().orderBy("domain").collect()}
    total = sum(sizes.values())
    seen = (docs.select("doc_id", "text").join(labelled, "doc_id")
            .select("domain", F.explode(terms(F.col("text"))).alias("term")))
    counts = seen.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(sizes)])
    n = F.col("n")
    evidence = F.greatest(F.lit(0.0), F.lit(0.0), *[
        F.abs(F.col(f"n{i}") - n * size / total) / F.sqrt(n * size / total * (1 - size / total) + 0.1)
        for i, size in enumerate(sizes.values())])
    weights = [F.log((F.col(f"n{i}") + n / total) / (size + n)).alias(f"w{i}")
               for i, size in enumerate(sizes.values())]
    vocabulary = (counts.withColumn("evidence", evidence)
                  .where((n >= MIN_TERM_DOCS) & (F.col("evidence") >= MIN_SIGMAS))
                  .orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).select("term", *weights))
    return materialize(vocabulary, "domain-terms"), {d: size / total for d, size in sizes.items()}


def domain_posteriors(docs: DataFrame, vocabulary: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``doc`` (see :func:`row_key`), ``tokens`` and one probability ``p0``, ``p1``, ... per domain."""
    text = F.coalesce("text", F.lit(""))
    # The key and the count come before the explosion, so that they are computed once per text.
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"),
                        F.regexp_count(text, F.lit(r"\S+")).cast("bigint").alias("tokens"),
                        terms(F.col("text")).alias("terms"))
    keyed = keyed.select("doc", "tokens", F.explode_outer("terms").alias("term"))
    scored = keyed.join(F.broadcast(vocabulary), "term", "left").groupBy("doc").agg(
        F.max("tokens").alias("tokens"),
        *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(len(shares))])
    logs = [F.col(f"s{i}") + math.log(share) for i, share in enumerate(shares.values())]
    highest = F.greatest(*logs) if len(logs) > 1 else logs[0]
    scored = scored.select("doc", "tokens", *[F.exp(x - highest).alias(f"e{i}") for i, x in enumerate(logs)])
    total = sum((F.col(f"e{i}") for i in range(len(logs))), F.lit(0.0))
    return scored.select("doc", "tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in range(len(logs))])


def fit_rates(posteriors: DataFrame, targets: list[float], limits: Collection[int] = ()) -> Column:
    """The rate of a row of ``posteriors``: nearest to 1, with ``targets`` expected tokens per domain,
    or at most as many for the domains whose numbers are in ``limits``."""
    k = len(targets)
    prices = [0.0] * k

    def rate() -> Column:
        return F.greatest(F.lit(0.0), 1 - sum((F.col(f"p{i}") * prices[i] for i in range(k)), F.lit(0.0)))

    present = posteriors.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col(f"p{i}")), F.lit(0.0))
                               for i in range(k)]).first()
    last = [math.inf] * k
    for _ in range(STEPS):
        mixed = posteriors.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col(f"p{i}") * rate()), F.lit(0.0))
                                 for i in range(k)]).first()
        gaps = [(m - t) / max(p, 1.0) for m, t, p in zip(mixed, targets, present, strict=True)]
        # The price of a limit is never negative: it holds tokens back, and adds none.
        gaps = [max(gap, -prices[i]) if i in limits else gap for i, gap in enumerate(gaps)]
        moved = max(abs(gap - before) for gap, before in zip(gaps, last, strict=True))
        if max(map(abs, gaps)) <= TOLERANCE or moved <= SETTLED:
            break
        prices, last = [price + gap for price, gap in zip(prices, gaps, strict=True)], gaps
    return rate()


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float],
                 headroom: float = 0.0, unwanted: Collection[str] = ()) -> DataFrame:
    """``doc``, ``tokens``, the domains' probabilities and the ``rate`` of every document.

    ``shares`` maps domains to parts of the mix, 1 in total.  The mix is as large as it can be
    without repeating a domain, times 1 + ``headroom``.  The shares of ``unwanted`` domains are
    upper limits and do not bound its size, unless no other domain is labelled.
    """
    vocabulary, known = learn_domains(docs, labelled)
    if not known:
        return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"),
                           F.lit(1.0).alias("rate")).distinct()
    posteriors = materialize(domain_posteriors(docs, vocabulary, known), "domain-posteriors")
    present = posteriors.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col(f"p{i}")), F.lit(0.0))
                               for i in range(len(known))]).first()
    wanted = [shares.get(d, 0.0) for d in known]
    sizes = {d: p / s for d, p, s in zip(known, present, wanted, strict=True) if s > 0}
    size = min((x for d, x in sizes.items() if d not in unwanted), default=max(sizes.values(), default=0.0))
    targets = [s * size * (1 + headroom) for s in wanted]
    limits = [i for i, d in enumerate(known) if d in unwanted]
    named = [F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(known)]
    return posteriors.select("doc", "tokens", *named, fit_rates(posteriors, targets, limits).alias("rate"))


def copy_count(rate: Column, doc: Column) -> Column:
    """How often a document appears: its rate, rounded up or down by a hash of the document so
    that the expected number is the rate."""
    chance = F.pmod(F.xxhash64(doc), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + chance).cast("bigint")


def keep_mixed(docs: DataFrame, labelled: DataFrame, shares: dict[str, float],
               headroom: float = 0.0, unwanted: Collection[str] = ()) -> DataFrame:
    """The documents of the mix, each at most once, with all their columns."""
    rates = mixing_rates(docs, labelled, shares, headroom, unwanted)
    doc = unused_name(docs, "doc")
    gone = materialize(rates.where(copy_count(F.col("rate"), F.col("doc")) < 1)
                       .select(F.col("doc").alias(doc)), "left-out")
    keyed = docs.withColumn(doc, row_key(F.col("doc_id"), F.col("text")))
    return join_small(keyed, gone, doc, "left_anti").drop(doc)
