"""Allow or block web pages by URL rules, and by the link graph where no rule fits.

Trust starts at hosts whose pages an allow rule fits and follows links. Distrust starts at hosts
whose pages a block rule fits and follows links backwards, to those who link there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.storage import materialize

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Share of a host's rank that links pass on, and the change of every rank below which rounds end.
DAMPING = 0.85
SETTLED = 1e-4


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def link_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from ``pages`` (host, html)."""
    targets = F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))
    found = pages.filter("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    found = found.withColumn("target", _lower(F.col("target")))
    return found.filter("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread_rank(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank: (host, rank) from ``seeds`` (host, seed) along ``edges`` (source, target, links).

    A host keeps ``1 - DAMPING`` of its seed and passes DAMPING of its rank on, by links. Ranks are
    in parts of what a seed of 1 keeps, so a host that no link reaches has its own seed. Rounds end
    when no rank changes by more than SETTLED; what is passed on shrinks by DAMPING in each.
    """
    total = edges.groupBy("source").agg(F.sum("links").alias("total"))
    shares = materialize(edges.join(total, "source").select("source", "target", (F.col("links") / F.col("total") * DAMPING).alias("share")), "link-shares")
    rank = seeds.select("host", F.col("seed").alias("rank"))
    if shares.isEmpty():
        return rank
    start, moved = seeds.select("host", F.col("seed").alias("more")), rank
    while True:  # add what the last round's gain passes on
        moved = materialize(
            moved.join(shares, F.col("host") == F.col("source")).groupBy("target").agg(F.sum(F.col("rank") * F.col("share")).alias("rank")).withColumnRenamed("target", "host"),
            "moved-rank",
        )
        start = start.union(moved.withColumnRenamed("rank", "more"))
        if not (moved.agg(F.max("rank")).first()[0] or 0.0) > SETTLED:
            break
    return start.groupBy("host").agg(F.sum("more").alias("rank"))


def filter_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html); other columns are ignored.

    The host is what follows the first ``://``, with A-Z as a-z, and the path what follows it up to
    ``?`` or ``#``; both are empty for a null URL or one without ``://``. The longest rule that fits
    decides. Otherwise the host's links do: it is blocked if its distrust exceeds its trust by more
    than ``threshold``, where a host has as much of either at the start as the share of its pages
    that block or allow rules fit. So a host without evidence is allowed. Returns page_id, host,
    path, rule (null where none fits), verdict, trust and distrust. ``rules`` is a short list.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name))

    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col("url").cast("string"), _URL, k), F.lit(""))

    def pick(value: Callable[[Rule], object]) -> Column:
        return reduce(lambda c, r: c.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))), ordered, F.when(F.lit(False), None))

    def share(wanted: bool) -> Column:
        return F.avg(F.when(F.col("allow") == wanted, 1.0).otherwise(0.0))

    judged = pages.select("page_id", _lower(part(1)).alias("host"), part(2).alias("path"), F.col("html").cast("string").alias("html"))
    judged = judged.withColumn("rule", pick(lambda r: r.name).cast("string")).withColumn("allow", pick(lambda r: r.allow).cast("boolean"))
    hosts = materialize(judged.groupBy("host").agg(share(True).alias("allowed"), share(False).alias("blocked")), "judged-hosts")
    edges = materialize(link_edges(judged), "host-links")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread_rank(hosts.filter("allowed > 0").select("host", F.col("allowed").alias("seed")), edges).withColumnRenamed("rank", "trust")
    distrust = spread_rank(hosts.filter("blocked > 0").select("host", F.col("blocked").alias("seed")), back).withColumnRenamed("rank", "distrust")
    ranks = materialize(
        hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left").select("host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")),
        "host-ranks",
    )
    blocked = F.coalesce(~F.col("allow"), F.col("distrust") - F.col("trust") > threshold)
    return judged.drop("html").join(ranks, "host").select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "trust", "distrust"
    )
