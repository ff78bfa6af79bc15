"""Rates at which documents enter a training mix, so that domains reach their target weights.

The domains come from labelled documents: ``toxic``, ``poor`` (low quality) and ``good``. Words that
are much more frequent in a domain than elsewhere tell it. How many documents that takes follows from
the domain's size: of all words tested, about one at most may pass by chance. Words are compared in
lower case and without punctuation; runs of symbols count as words of their own. The labelled
documents with as many telling words of each kind say how probable each domain is for a document.
Projected-gradient
least squares then finds a rate between 0 and ``max_rate`` for each document, such that the
expected tokens of every domain match the targets. Documents with equal shares get equal rates,
so a step is one aggregation over the distinct shares; only one sum per domain reaches the driver.

The classifier learns from at most ``sample`` labelled documents and keeps at most ``vocabulary``
telling words for a domain. Everything else covers all documents. Defined results: a null or empty text
has no tokens and the shares of texts without telling words; without labels every document is
``good``.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

DOMAINS = ("good", "poor", "toxic")
TOLD = ("poor", "toxic")        # domains that are recognised by words of their own
_MOST_HITS = 4
_LETTERS = r"a-z0-9\p{L}\p{M}\p{N}"      # the plain ranges only make matching faster
TARGETS = {"good": 0.85, "poor": 0.15, "toxic": 0.0}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def _terms(text: Column) -> Column:
    """The lower-cased words and the runs of symbols of a text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(rf"[{_LETTERS}]++|[^{_LETTERS}\s]++"), F.lit(0))


def _telling_terms(terms: Column, telling: dict[str, list[str]]) -> Column:
    """The few of ``terms`` that tell any domain."""
    return F.array_intersect(terms, F.from_json(F.lit(json.dumps(sorted({w for d in TOLD for w in telling[d]}))), "array<string>"))


def _hits(words: Column, telling: dict[str, list[str]]) -> list[Column]:
    """How many telling words of each domain a document has, up to ``_MOST_HITS``."""
    texts = {d: F.from_json(F.lit(json.dumps(telling[d])), "array<string>") for d in TOLD}
    return [F.least(F.size(F.array_intersect(words, texts[d])), F.lit(_MOST_HITS)).alias(f"{d}_hits") for d in TOLD]


def learn_domains(docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 500,
                  min_odds: float = 5.0) -> dict:
    """The telling words of each domain, and the domains' shares by how many of them a text has."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good")
    labelled = labels.where("quality is not null or toxic is not null").select("doc_id", domain.alias("domain"))
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = stage_table(docs.join(chosen, "doc_id").select("domain", F.array_distinct(_terms(F.col("text"))).alias("words")),
                        "labelled-words")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    words = stage_table(known.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(d) for d in TOLD)).where("n > 1"), "word-domains")
    n_tested = words.count()
    telling = {}
    for d in TOLD:
        share = (sizes.get(d, 0) + 0.5) / (total + 1)
        inside, outside = F.col(d), F.col("n") - F.col(d)
        odds = (inside + 0.5) / (outside + 0.5) * (1 - share) / share
        # exp(-evidence) bounds the chance that an ordinary word is this frequent in the domain
        evidence = sum(F.coalesce(k * F.log(k / F.col("n") / usual), F.lit(0.0)) for k, usual in ((inside, share), (outside, 1 - share)))
        telling[d] = [r["word"] for r in words.where((odds >= min_odds) & (evidence >= math.log(max(1, n_tested))))
                      .orderBy(evidence.desc(), "word").limit(vocabulary).select("word").collect()]
    cells = known.select("domain", _telling_terms(F.col("words"), telling).alias("words")).select("domain", *_hits(F.col("words"), telling)).groupBy(*(f"{d}_hits" for d in TOLD)).agg(
        *(F.count_if(F.col("domain") == d).alias(d) for d in DOMAINS)).collect()
    prior = [(sizes.get(d, 0) + (d == "good")) / (total + 1) for d in DOMAINS]
    shares = {}
    for cell in cells:
        n = sum(cell[d] for d in DOMAINS)
        shares["-".join(str(cell[f"{d}_hits"]) for d in TOLD)] = [(cell[d] + p) / (n + 1) for d, p in zip(DOMAINS, prior)]
    return {"telling": telling, "shares": shares, "prior": prior}


def domain_shares(words: Column, model: dict) -> Column:
    """A document's share in each domain, from its words, as an array in the order of ``DOMAINS``."""
    shares = F.from_json(F.lit(json.dumps(model["shares"])), "map<string,array<double>>")
    cell = F.concat_ws("-", *(h.cast("string") for h in _hits(words, model["telling"])))
    return F.coalesce(F.try_element_at(shares, cell), F.array(*map(F.lit, model["prior"])))


def fit_rates(shares: DataFrame, targets: dict[str, float], max_rate: float = 1.0, steps: int = 30,
              tolerance: float = 0.002) -> Column:
    """The rate of each row of ``shares`` (tokens and one share per domain), as an expression.

    The mix is as large as it gets when the domain with the largest target is used up once.
    """
    groups = stage_table(shares.groupBy(*DOMAINS).agg(F.sum("tokens").alias("tokens")), "equal-shares")
    sums = lambda rate: groups.agg(*(F.coalesce(F.sum(rate * F.col(d) * F.col("tokens")), F.lit(0.0)).alias(d) for d in DOMAINS)).first()
    have = sums(F.lit(1.0))
    main = max(DOMAINS, key=targets.get)
    total = have[main] / targets[main]
    rate, before = F.lit(1.0), None
    for _ in range(steps):
        now = sums(rate)
        if before and all(abs(now[d] - before[d]) <= tolerance / 10 * total for d in DOMAINS):
            break
        before = now
        excess = {d: (now[d] - targets[d] * total) / have[d] if have[d] else 0.0 for d in DOMAINS}
        if max(map(abs, excess.values())) < tolerance:
            break
        slope = sum((F.col(d) * excess[d] for d in DOMAINS), F.lit(0.0))
        rate = F.least(F.greatest(rate - slope, F.lit(0.0)), F.lit(max_rate))
    return rate


def document_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, max_rate: float = 1.0) -> DataFrame:
    """doc_id, tokens, the share in each domain and the rate of every document."""
    model = learn_domains(docs, labels)
    words = docs.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("tokens"),
                        _telling_terms(_terms(F.col("text")), model["telling"]).alias("terms"))
    shares = stage_table(words.select("doc_id", "tokens", domain_shares(F.col("terms"), model).alias("shares"))
                         .select("doc_id", "tokens", *(F.col("shares")[i].alias(d) for i, d in enumerate(DOMAINS))), "domain-shares")
    return shares.withColumn("rate", fit_rates(shares, targets, max_rate))


def drawn(rates: DataFrame) -> DataFrame:
    """``doc_id`` of the documents that a mix at these rates (up to 1) holds; the same in every run."""
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return rates.where(F.col("rate") > chance).select("doc_id").distinct()


def mixing_rates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain shares and its rate in the training mix."""
    return document_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
