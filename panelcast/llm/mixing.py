"""Mixing a corpus to target domain weights with soft domain membership.

A word model fitted on labelled documents gives each document a posterior over domains.  Rates, the
number of times each document is to be seen, start at 1 and follow a projected gradient of the
squared distance between expected domain totals and their targets.  Documents of equal posterior
(to the hundredth) share a rate, so each step is one small aggregation.  Only the residual of each
step, one number a domain, comes back from the cluster; rates are recomputed from those, so a lost
executor costs nothing.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import materialized

BUCKETS = 4096  # hashed words; with the number of domains this bounds the broadcast model


def _words(text: str = "text") -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def _bucket(word: str = "word") -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int").alias("bucket")


# Words are exploded with explode_outer: for a plain explode Spark first filters on the array's size, which splits each text twice.
def fit_domains(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(bucket, weights): per hashed word its log probability in each domain.

    All of ``labelled`` (text, domain) is used.  A text counts once in a domain however often it is
    repeated there, so that copies do not make the domain's other words look rare.  Nulls and other
    domains are left out; unseen words weigh alike in every domain."""
    rows = labelled.select("text", "domain").where(F.col("text").isNotNull() & F.col("domain").isin(domains)).distinct()
    counts = (rows.select("domain", F.explode_outer(_words()).alias("word"))
              .where("word != ''").groupBy("domain", _bucket()).count())
    by_bucket = materialized(counts.groupBy("bucket").agg(*[
        F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)).alias(f"n{i}") for i, d in enumerate(domains)]))
    totals = by_bucket.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(domains))]).first()
    return by_bucket.select("bucket", F.array(*[
        F.log((F.col(f"n{i}") + 1.0) / (totals[f"t{i}"] + BUCKETS)) for i in range(len(domains))]).alias("weights"))


def domain_posteriors(docs: DataFrame, model: DataFrame, domains: int, evidence: int = 30) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) as (row_id, row_text, rows, tokens, membership), equal rows as one: the
    number of such rows, the words of each and a
    posterior over domains, in hundredths, from ``evidence`` words at the text's average rate.
    Texts without known words belong to all domains alike."""
    # The text is hashed before the explode; in one select with it, Spark would hash the whole text for each word.
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"), F.xxhash64("text").alias("row_text"),
                       F.array_remove(_words(), "").alias("words"))
    words = rows.select("row_id", "row_text", F.posexplode_outer("words").alias("place", "word"))
    weighed = (words.select("row_id", "row_text", "place", "word", _bucket()).join(F.broadcast(model), "bucket", "left")
               .groupBy("row_id", "row_text")
               .agg(F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"), F.count("word").alias("words"), F.greatest(F.lit(1), F.count("weights")).alias("known"),
                    *[F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"w{i}") for i in range(domains)]))
    sums = [F.col(f"w{i}") / F.col("known") * evidence for i in range(domains)]
    top = F.greatest(*sums) if domains > 1 else sums[0]
    raised = F.array(*[F.exp(s - top) for s in sums])
    whole = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return weighed.select("row_id", "row_text", "rows", F.expr("words div rows").alias("tokens"), F.transform(raised, lambda x: F.round(x / whole, 2)).alias("membership"))


@dataclass
class Rates:
    """Rates as the residuals of each step taken; ``of`` gives the rate for a membership."""
    steps: list[list[float]]
    least: float
    expected: list[float]
    targets: list[float]

    def of(self, membership: str = "membership") -> Column:
        if not self.steps:
            return F.lit(max(1.0, self.least))
        steps = F.array(*[F.array(*map(F.lit, s)) for s in self.steps])
        along = lambda g: F.aggregate(F.zip_with(g, membership, lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
        return F.aggregate(steps, F.lit(1.0), lambda r, g: F.greatest(F.lit(self.least), r - along(g)))


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0, steps: int = 30,
              tolerance: float = 1e-3) -> Rates:
    """Rates of at least ``least`` whose expected domain totals come closest to ``weights``.

    The corpus keeps its size if ``least`` is 0; otherwise it grows until the targets can be met
    without any rate below ``least``.  ``members`` has rows, tokens and membership."""
    kinds = materialized(members.groupBy("membership").agg(F.sum(F.col("rows") * F.col("tokens")).alias("tokens")))
    k, share = len(weights), [w / sum(weights) for w in weights]

    def totals(rate: Column) -> list[float]:
        each = F.col("tokens") * F.col("rate")
        row = kinds.withColumn("rate", rate).agg(*[F.sum(each * F.col("membership")[i]) for i in range(k)]).first()
        return [x or 0.0 for x in row]

    mass = totals(F.lit(1.0))
    size = max([sum(mass)] + [least * m / s for m, s in zip(mass, share) if least and s])
    rates = Rates([], least, mass, [size * s for s in share])
    for _ in range(steps):
        gaps = [(e - t) / m if m else 0.0 for e, t, m in zip(rates.expected, rates.targets, mass)]
        if max(map(abs, gaps)) <= tolerance:
            break
        rates.steps.append(gaps)
        rates.expected = totals(rates.of())
    else:
        warnings.warn(f"domain totals {rates.expected} have not reached their targets {rates.targets} in {steps} steps")
    return rates


def mixed_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Rate and number of copies for every row of ``docs`` (doc_id, text), to bring domain totals to ``targets``.

    Returns doc_id, tokens, membership (in the order of the sorted domain names), rate and copies: the
    whole part of the rate, and one more with the probability of the rest, decided by a hash of the row.
    Repeated rows share their figures; no rows give no rows."""
    domains = sorted(targets)
    model = materialized(fit_domains(labelled, domains))
    members = materialized(domain_posteriors(docs, model, len(domains)))
    rates = fit_rates(members, [targets[d] for d in domains], least)
    chance = F.pmod(F.xxhash64("row_id", "row_text", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"), F.xxhash64("text").alias("row_text"))
    return (rows.join(members, ["row_id", "row_text"])
            .withColumn("rate", rates.of())
            .select("doc_id", "row_text", "tokens", "membership", "rate",
                    (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0))
                    .cast("int").alias("copies")))
