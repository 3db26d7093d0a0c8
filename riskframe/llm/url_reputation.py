"""URL filter: written rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes (bad or not) are counted by host. A host's bad rate is shrunk towards its
registered domain, that towards its suffix, and that towards the whole corpus; how strongly is
estimated at each level from how much the rates differ there (beta-binomial moments). A page is
blocked when even the lower posterior bound of its host's bad rate is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.joins import join_spread
from riskframe.session import cut_lineage
from riskframe.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior ``rate`` and ``weight`` of groups with counts ``n``, ``bad`` and a ``prior`` rate each."""
    spread = F.col("prior") * (1 - F.col("prior"))
    total = groups.agg(F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread).alias("excess"),
                       F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("pairs")).first()
    correlation = min(max((total["excess"] or 0) / (total["pairs"] or 1), 1e-3), 0.99)
    strength = (1 - correlation) / correlation
    return groups.withColumn("weight", F.col("n") + strength).withColumn(
        "rate", (F.col("bad") + F.col("prior") * strength) / F.col("weight"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> tuple[DataFrame, float]:
    """Posterior bad rate of every host in ``outcomes`` (host, n, bad), and the corpus rate for others.

    Returns ``host``, ``rate`` and ``lower``, the posterior mean less ``z`` posterior deviations.
    The suffix is the last label of a host, the registered domain its last two.
    """
    hosts = cut_lineage(outcomes.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                        .withColumn("domain", F.substring_index("host", ".", -2))
                        .withColumn("suffix", F.substring_index("host", ".", -1)))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    corpus = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(corpus)))
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    domains = _shrunk(join_spread(domains, suffixes.select("suffix", F.col("rate").alias("prior")), ["suffix"], "domain"))
    hosts = _shrunk(join_spread(hosts, domains.select("domain", F.col("rate").alias("prior")), ["domain"], "host"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return hosts.select("host", "rate", (F.col("rate") - z * deviation).alias("lower")), corpus


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = RULES, most_bad: float = 0.3) -> DataFrame:
    """A verdict for each page URL: its longest rule's, else by its host's reputation.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``bad`` (0 or 1, null:
    unknown). Hosts without a labelled page are allowed. Null URLs have an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = split.join(outcomes.dropna().groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id")
    reputation, corpus = host_reputation(labelled.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")))
    judged = join_spread(split, reputation, ["host"], "page_id")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lower") > most_bad, "block").otherwise("allow")
    return (judged.withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", own).alias("verdict"),
                    F.coalesce("rate", F.lit(corpus)).alias("bad_rate")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every crawled page; a page is bad if the document cut from it is toxic or of low quality.

    The document's id is the number that ends the page's path.
    """
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    bad = labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    number = F.regexp_extract(url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    made = pages.select("page_id", number.try_cast("long").alias("doc_id")).dropna()
    return judge_urls(pages, made.join(bad, "doc_id").select("page_id", "bad"))
