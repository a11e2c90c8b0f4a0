"""URL filters: rules for hosts and paths, and trust propagated along links for the rest.

Where no rule speaks, the company a host keeps does.  Trust spreads from hosts whose pages
the rules allow along links, as personalised PageRank, and counts as a share of what spreads
from all hosts: having many links makes no host better.  Linking to bad hosts is a bad sign, so
distrust is the share of a host's links that lead to pages the rules block, directly or over
other hosts; it does not matter how many others link there too.  A host whose distrust exceeds
its trust by a threshold is blocked.  Links within a host say nothing about its company.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...], attribute: str) -> Column:
    """``attribute`` of the longest rule that fits, or null."""
    return F.coalesce(*(F.when(r.fits(host, path), F.lit(getattr(r, attribute)))
                        for r in sorted(rules, key=lambda r: -len(r.text))), F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``from_host``, ``to_host`` and ``n``, the links between different hosts in all pages (``host``, ``html``).

    A link without a host of its own stays on the page's host and does not count.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""), F.lit(1))
    per_page = pages.select(F.col("host").alias("from_host"), F.explode(targets).alias("target"))
    absolute = F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).otherwise(F.col("target"))
    return (per_page.select("from_host", url_host(absolute).alias("to_host"))
            .where("from_host != '' and to_host != '' and from_host != to_host")
            .groupBy("from_host", "to_host").agg(F.count("*").alias("n")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from 0 to 1, of every host in ``links`` or ``seeds``.

    ``seeds`` gives a host's own ``trust`` and ``distrust``.  In each round a host passes its
    trust on to the hosts it links to, in proportion to the number of links; ``rank`` spreads
    alike, but from every host.  A host's trust is its own, and for the rest the share of trust
    in the rank it received.  Its distrust is its own, and for the rest the mean over its links.
    Rounds end when no score changes by more than ``tolerance``, trust being measured against rank.
    """
    hosts = (links.select(F.col("from_host").alias("host")).union(links.select("to_host"))
             .union(seeds.select("host")).distinct())
    own = stored(hosts.join(seeds, "host", "left").select(
        "host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")), "seeds")
    out = links.groupBy("from_host").agg(F.sum("n").alias("out"))
    # One row for each way that a score can take: trust forwards, distrust backwards.
    shares = links.join(out, "from_host").withColumn("share", F.col("n") / F.col("out"))
    ways = stored(
        shares.select(F.col("from_host").alias("source"), F.col("to_host").alias("host"), F.col("share").alias("t"), F.lit(0.0).alias("d"))
        .union(shares.select("to_host", "from_host", F.lit(0.0), "share"))
        .groupBy("source", "host").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), "link-shares")
    scores = own.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("rank"), F.lit(0.0).alias("distrust"))
    changed = lambda name: F.abs(F.col(name) - F.coalesce(f"last_{name}", F.lit(0.0)))
    while True:
        last = scores.select("host", *(F.col(c).alias(f"last_{c}") for c in ("trust", "rank", "distrust")))
        weigh = lambda way, score: F.sum(F.col(way) * F.col(f"last_{score}"))
        received = (ways.join(last.withColumnRenamed("host", "source"), "source").groupBy("host").agg(
            weigh("t", "trust").alias("to_trust"), weigh("t", "rank").alias("to_rank"), weigh("d", "distrust").alias("to_distrust")))
        got = lambda name: damping * F.coalesce(f"to_{name}", F.lit(0.0))
        scores = stored(own.withColumnRenamed("trust", "own_trust").withColumnRenamed("distrust", "own_distrust")
                        .join(received, "host", "left").join(last, "host").select(
            "host", "own_trust", ((1 - damping) * F.col("own_trust") + got("trust")).alias("trust"), (1 - damping + got("rank")).alias("rank"),
            (F.col("own_distrust") + (1 - F.col("own_distrust")) * got("distrust")).alias("distrust"),
            "last_trust", "last_rank", "last_distrust"), "host-scores")
        change = scores.agg(F.max(F.greatest(changed("trust") / F.col("rank"), changed("rank") / F.col("rank"), changed("distrust")))).first()[0]
        if (change or 0) <= tolerance:
            break
    from_others = (F.col("trust") - (1 - damping) * F.col("own_trust")) / (F.col("rank") - (1 - damping))
    share = F.when(F.col("rank") > 1 - damping + 1e-9, from_others).otherwise(0.0)
    return scores.select("host", (F.col("own_trust") + (1 - F.col("own_trust")) * share).alias("trust"), "distrust")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, damping: float = 0.85, tolerance: float = 1e-3,
                threshold: float = 0.5) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``; others ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict`` (``allow`` or ``block``), and the host's ``trust`` and ``distrust``.  A host's
    own trust and distrust are the shares of its pages that the rules allow and block.  A url
    that is null or has no ``://`` has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged one by one, though each counts for its host.
    """
    host, path = F.col("host"), F.col("path")
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = split.select("page_id", "host", "path", matched_rule(host, path, rules, "text").alias("rule"),
                          matched_rule(host, path, rules, "verdict").alias("ruled"))
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("distrust"))
    scores = propagate(stored(host_links(split), "host-links"), seeds, damping, tolerance)
    blocked = F.coalesce(F.col("distrust") - F.col("trust") > threshold, F.lit(False))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
