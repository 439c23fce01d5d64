"""Judging web pages by url: written rules first, then the reputation of their host.

Labelled pages tell how often a host's pages are bad.  Most hosts have few labels, so each
host's share is shrunk towards that of its registered domain, that towards its suffix, and
that towards the whole table, by beta-binomial priors whose weight is estimated from the
spread at each level.  A page without a rule is blocked if its host's share of bad pages is
above a limit with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed

LEVELS = ("host", "domain", "suffix")
BAD_SHARE = 0.5
DEVIATIONS = 1.645
"""The bound lies so many standard deviations below the posterior mean: 95 % on one side."""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``(action, rule)`` that fits, as a struct; null if none does.

    A rule such as ``example.com/en/`` fits its host and all subdomains, where the path starts
    with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for action, rule in sorted(rules, key=lambda item: len(item[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(action).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _parent(level: str, name: Column) -> Column:
    """The registered domain (the last two labels) of a host, or the suffix of a domain."""
    return F.substring_index(name, ".", -2 if level == "host" else -1)


def _weight(groups: DataFrame) -> float:
    """How many pages a parent's share counts for: from the spread between its children."""
    n, bad, share = F.col("n"), F.col("bad"), F.col("parent_share")
    row = groups.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(n * n).alias("squares"),
        F.sum(n * (bad / n - share) ** 2).alias("between"),
        F.sum(n * share * (1 - share)).alias("within")).first()
    if row["groups"] < 2 or not row["within"]:
        return 10.0
    variance, size = row["within"] / row["n"], row["n"] - row["squares"] / row["n"]
    excess = max(row["between"] - (row["groups"] - 1) * variance, 0.0)
    alike = min(max(excess / max(size * variance, 1e-9), 1e-3), 0.5)
    return (1 - alike) / alike


def reputations(outcomes: DataFrame) -> DataFrame:
    """``host, share, bound`` from one row a page: ``host`` and ``bad`` (null: not labelled).

    ``share`` is the posterior mean share of bad pages, ``bound`` its lower bound.  Hosts
    without labels get what their domain, suffix or the whole table suggests.
    """
    counts = {"host": checkpointed(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad")))}
    for child, level in zip(LEVELS, LEVELS[1:]):
        counts[level] = (counts[child].groupBy(_parent(child, F.col(child)).alias(level))
                         .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    total = counts["suffix"].agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    known = F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2))
    above = None
    for level in reversed(LEVELS):
        groups = counts[level]
        if above is None:
            groups = groups.withColumn("parent_share", known)
        else:
            parent = LEVELS[LEVELS.index(level) + 1]
            groups = (groups.withColumn(parent, _parent(level, F.col(level)))
                      .join(above.select(parent, F.col("share").alias("parent_share")), parent))
        groups = checkpointed(groups)
        weight = _weight(groups)
        above = groups.withColumn("weight", F.col("n") + weight).withColumn(
            "share", (F.col("bad") + weight * F.col("parent_share")) / F.col("weight"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return above.select("host", "share", (F.col("share") - DEVIATIONS * deviation).alias("bound"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages``.

    ``bad`` tells whether a page turned out bad, null where nobody looked.  A url that is null or
    has no ``://`` has an empty host and path, no rule, and shares its reputation with the
    others of its kind.
    """
    parts = pages.select("page_id", url_host(pages["url"]).alias("host"),
                         url_path(pages["url"]).alias("path"), bad.alias("bad"))
    scores = checkpointed(reputations(parts))
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("bound") > BAD_SHARE, "block").otherwise("allow")
    return found.join(scores, "host").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), F.col("share").alias("bad_share"))
