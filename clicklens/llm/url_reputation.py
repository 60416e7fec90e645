"""URL filter: exact rules first, then an empirical-Bayes reputation of the host.

Labelled pages are counted per host, registered domain and suffix.  Each
level's share of good pages is a beta-binomial posterior whose prior is centred
on the level above, so a host with few labels is judged mostly by its domain.
A host is blocked only if even the upper bound of its share is low.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Second-level labels under which these countries register domains, as ``bbc`` under ``co.uk``; other suffixes have one label.
SECOND_LEVELS = {
    "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov idv net org", "il": "ac co gov net org", "in": "ac co edu firm gen gov ind net org", "jp": "ac ad co ed go gr lg ne or",
    "kr": "ac co go ne or re", "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co geek gen govt net org school",
    "sg": "com edu gov net org", "tr": "com edu gov net org", "tw": "com edu gov idv net org", "uk": "ac co gov ltd me net nhs org plc",
    "za": "ac co gov net org web",
}
LONG_SUFFIXES = [f"{label}.{country}" for country, labels in SECOND_LEVELS.items() for label in labels.split()]
#: Levels from the widest; a host's registered domain is its suffix and the label before.
LEVELS = ("everything", "suffix", "domain", "host")
#: A host is blocked if its share of good pages is below this, ``DEVIATIONS`` standard deviations up included.
MIN_GOOD_SHARE = 0.5
DEVIATIONS = 2.0
#: Bounds of the prior's weight in pages.
MIN_WEIGHT, MAX_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host``, its letters A-Z in lower case, and ``path`` of ``url``; both are empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, UPPER.lower()), "path": part(2)})


def matching_rule(rules: list[Rule]) -> Column:
    """The text and verdict of the longest rule that fits ``host`` and ``path``, else null."""
    fits = lambda rule: ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
    return F.coalesce(
        *[
            F.when(fits(rule), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda rule: -len(rule.text))
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _at_levels(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    last = lambda count: F.array_join(F.slice(labels, -F.least(F.size(labels), count), count), ".")
    size = F.when(last(F.lit(2)).isin(LONG_SUFFIXES), 2).otherwise(1)
    return hosts.withColumns({"everything": F.lit(""), "suffix": last(size), "domain": last(size + 1)})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior ``share`` of good pages and its standard ``deviation`` at every level.

    ``outcomes`` has ``host`` and ``good`` (0 or 1; others are ignored) for every labelled
    page.  Returns ``level``, ``name``, ``share`` and ``deviation``; the prior's weight is
    found by the method of moments from how much shares differ below one parent.
    """
    counted = _at_levels(outcomes.where("good in (0, 1)").groupBy("host").agg(F.count("*").alias("pages"), F.sum("good").alias("good")))
    known = (
        counted.groupBy("everything")
        .agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        .select("everything", ((F.col("good") + 1) / (F.col("pages") + 2)).alias("share"), (F.col("pages") + 2).alias("size"))
    )
    found = [known.withColumns({"level": F.lit("everything"), "name": F.col("everything")})]
    for parent, level in zip(LEVELS, LEVELS[1:], strict=False):
        keys = dict.fromkeys([parent, level])
        totals = counted.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        joined = totals.join(known.select(parent, F.col("share").alias("prior")), parent)
        between = F.sum(F.pow(F.col("good") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * F.col("prior") * (1 - F.col("prior")))
        most = F.sum(F.col("pages") * (F.col("pages") - 1) * F.col("prior") * (1 - F.col("prior")))
        likeness = F.greatest(between / F.nullif(most, F.lit(0.0)), F.lit(1 / (MAX_WEIGHT + 1)))
        weights = joined.groupBy(F.lit(level).alias("level")).agg(
            F.least(F.greatest(F.coalesce(1 / likeness - 1, F.lit(MAX_WEIGHT)), F.lit(MIN_WEIGHT)), F.lit(MAX_WEIGHT)).alias("weight")
        )
        size = F.col("pages") + F.col("weight")
        known = joined.withColumn("level", F.lit(level)).join(F.broadcast(weights), "level").select(
            level, ((F.col("good") + F.col("weight") * F.col("prior")) / size).alias("share"), size.alias("size")
        )
        found.append(known.withColumns({"level": F.lit(level), "name": F.col(level)}))
    columns = ["level", "name", "share", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1)).alias("deviation")]
    return reduce(DataFrame.unionByName, [frame.select(*columns) for frame in found])


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``good_share`` to every row of ``pages``.

    The longest fitting rule decides; else the host's posterior, or that of the
    nearest level that has labels.  Without any labels pages are allowed.  Columns of
    these names in ``pages`` are replaced; null, empty and repeated urls are judged like others.
    """
    judged = _at_levels(with_host_and_path(pages.drop("rule", "verdict", "good_share", *LEVELS[:3])))
    reputation = host_reputation(outcomes).checkpoint()
    hosts = judged.select(*LEVELS).distinct()
    for level in LEVELS:
        part = reputation.where(F.col("level") == level)
        hosts = hosts.join(part.select(F.col("name").alias(level), F.struct("share", "deviation").alias(f"at_{level}")), level, "left")
    best = F.coalesce(*[F.col(f"at_{level}") for level in reversed(LEVELS)])
    hosts = hosts.select("host", best.share.alias("good_share"), (best.share + DEVIATIONS * best.deviation).alias("bound"))
    found = F.when(F.col("bound") < MIN_GOOD_SHARE, "block").otherwise("allow")
    return (
        judged.join(hosts, "host", "left")
        .withColumn("fit", matching_rule(rules))
        .withColumns({"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", found)})
        .drop("fit", "bound", *LEVELS[:3])
    )
