"""Distinct counts, quantiles and frequent words with stated error bounds.

Where few groups hold very many distinct values (people per month) a
HyperLogLog++ sketch per group bounds memory.  Where many small groups each
hold few values (commenters per story) an exact two-step distinct count is
cheaper than a sketch per group and trivially within the bound.  Quantiles
use Spark's Greenwald-Khanna summaries, whose rank error is ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain, keep_http_links
from threadlens.functions.text import default_stop_words, tokens
from threadlens.operators.cleaning import clean_stories, drop_dead, drop_placeholder, usable_stories
from threadlens.operators.threads import comments_on
from threadlens.plans.reports import comments_per_story


def approx_distinct_commenters(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct non-null commenter names per clean story with direct comments.

    Counted exactly in two aggregation steps: clean comments are reduced to
    distinct (parent, commenter) pairs before the join (a partial aggregate,
    and the hot story's rows spread over many such keys), the pairs on clean
    stories are kept, then counted per story.
    """
    per_name = comments_per_story(comments, ["author"])
    return (comments_on(per_name, usable_stories(stories)).groupBy(F.col("parent").alias("id"))
            .agg(F.count("author").cast("long").alias("commenters")))


def approx_monthly_active_users(stories: DataFrame, comments: DataFrame,
                                rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors of clean stories and clean comments per month (UTC).

    Copies of a row don't change a distinct count, so they stay.
    """
    s = usable_stories(stories).select("author", "time")
    c = drop_placeholder(drop_dead(comments), "text").select("author", "time")
    items = s.unionByName(c).where(F.col("time").isNotNull())
    cal = calendar_parts("time")
    return (items.groupBy(cal["year"].alias("year"), cal["month"].alias("month"))
            .agg(F.approx_count_distinct("author", rsd).cast("long").alias("users")))


def approx_domain_score_quantiles(stories: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of score per link domain, with the exact count."""
    rows = keep_http_links(clean_stories(stories, ["url", "score"])).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = (rows.groupBy(domain("url").alias("domain"))
           .agg(F.count(F.lit(1)).alias("stories"), q.alias("_q")))
    return agg.select("domain", "stories", F.col("_q")[0].cast("long").alias("median"),
                      F.col("_q")[1].cast("long").alias("p90"))


def approx_top_title_words(stories: DataFrame, share: float = 0.0015) -> DataFrame:
    """Title words held by at least ``share`` of clean stories, with their story counts.

    Counts are exact: a distributed, spillable aggregation per word (partial
    aggregates absorb frequent words), so no task holds more than its share.
    """
    clean = clean_stories(stories, ["title"])
    total = clean.count()
    words = clean.select(F.explode_outer(F.array_distinct(tokens("title"))).alias("word"))
    words = words.where(F.col("word").isNotNull() & ~F.col("word").isin(list(default_stop_words())))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share * total))
