"""Further score analyses: trends over time, per-domain and per-author breakdowns,
top-k lists per period, pooled phrases, and comment activity per story.

Everything is an aggregation with partial aggregates before the shuffle;
top-k lists rank already-aggregated rows per period, and Spark's window group
limit keeps at most k rows per period and task before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.buckets import score_bucket
from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain, keep_http_links
from threadlens.functions.text import default_stop_words, text_trigrams, tokens
from threadlens.operators.cleaning import clean_comments, clean_stories
from threadlens.operators.running import PART, in_ranges, number_within
from threadlens.operators.stats import group_stats, top_n_per_group
from threadlens.plans.foundations import story_comment_pairs
from threadlens.plans.reports import comments_per_story
from threadlens.session import materialized


def _domains(stories: DataFrame, columns: list[str]) -> DataFrame:
    clean = clean_stories(stories, ["url", *columns])
    return keep_http_links(clean).withColumn("domain", domain("url"))


def _title_words(stories: DataFrame, columns: list[str]) -> DataFrame:
    clean = clean_stories(stories, ["title", "score", *columns]).where(F.col("score").isNotNull())
    words = clean.select(*columns, "score",
                         F.explode_outer(F.array_distinct(tokens("title"))).alias("word"))
    return words.where(F.col("word").isNotNull() & ~F.col("word").isin(list(default_stop_words())))


def word_year_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per distinct non-stop title word and year of posting (UTC)."""
    words = _title_words(stories, ["time"]).where(F.col("time").isNotNull())
    obs = words.select("word", calendar_parts("time")["year"].alias("year"), "score")
    return group_stats(obs, ["word", "year"], "score")


def top_title_words_per_year(stories: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` title words of each year with the most stories, with their mean score."""
    per_year = word_year_scores(stories)
    ranked = top_n_per_group(per_year, ["year"], [F.desc("count"), F.asc("word")], n)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "word", "count", "mean")


def domain_year_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per link domain and year of posting (UTC)."""
    rows = _domains(stories, ["score", "time"]).where(F.col("time").isNotNull())
    obs = rows.select("domain", calendar_parts("time")["year"].alias("year"), "score")
    return group_stats(obs, ["domain", "year"], "score")


def domain_score_buckets(stories: DataFrame) -> DataFrame:
    """Number of each domain's stories in each score range (null score: null range)."""
    rows = _domains(stories, ["score"])
    return (rows.groupBy("domain", score_bucket("score").alias("score_bucket"))
            .agg(F.count(F.lit(1)).alias("stories")))


def author_domain_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per story author (null is a group) and link domain."""
    rows = _domains(stories, ["author", "score"])
    return group_stats(rows.select("author", "domain", "score"), ["author", "domain"], "score")


def top_domains_per_month(stories: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most linked domains of each calendar month (UTC), rank 1 the most linked."""
    rows = _domains(stories, ["time"]).where(F.col("time").isNotNull())
    cal = calendar_parts("time")
    counts = (rows.groupBy(cal["year"].alias("year"), cal["month"].alias("month"), "domain")
              .agg(F.count(F.lit(1)).alias("stories")))
    ranked = top_n_per_group(counts, ["year", "month"], [F.desc("stories"), F.asc("domain")], n)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "domain",
                         "stories")


def commenter_author_pairs(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Per commenter and story author: direct comments and distinct stories commented on.

    Comments are counted per (story, commenter) before the join, so each
    joined row is one distinct story of a pair and no set of ids is kept.
    """
    per = comments_per_story(comments, ["author"]).where(F.col("author").isNotNull())
    story_rows = clean_stories(stories, ["author"]).where(F.col("author").isNotNull())
    joined = story_rows.join(per.withColumnRenamed("author", "commenter"),
                             story_rows["id"] == per["parent"])
    return (joined.groupBy("commenter", "author")
            .agg(F.sum("comments").cast("long").alias("comments"),
                 F.count(F.lit(1)).alias("stories")))


def all_text_trigram_scores(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Score statistics per trigram pooled over titles, bodies and direct comments.

    Runs never cross from one field or comment into another: each field's
    trigrams are built from its own tokens, then concatenated per story.
    """
    clean = clean_stories(stories, ["title", "text", "score"]).where(F.col("score").isNotNull())
    none = F.array().cast("array<string>")
    story_obs = clean.select(
        F.explode(F.concat(
            F.coalesce(text_trigrams("title"), none),
            F.when(F.col("text") != "", text_trigrams("text")).otherwise(none),
        )).alias("trigram"),
        F.col("score").alias("value"))
    pairs = story_comment_pairs(stories, comments, ["score"], ["text"])
    comment_obs = pairs.where(F.col("score").isNotNull() & (F.col("text_1") != "")).select(
        F.explode(text_trigrams("text_1")).alias("trigram"), F.col("score").alias("value"))
    return group_stats(story_obs.unionByName(comment_obs), ["trigram"], "value")


def direct_comment_counts(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Each clean story's number of clean direct comments next to its stored count.

    Comments are counted per parent before the join (a partial aggregate
    absorbs a mega-thread), so the join is one-to-one on story id.
    """
    clean = clean_stories(stories, ["descendants"])
    counts = comments_per_story(comments)
    return clean.join(counts, clean["id"] == counts["parent"], "left").select(
        "id", F.coalesce(F.col("comments"), F.lit(0)).cast("long").alias("direct_comments"),
        "descendants")


def first_comment_delay(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Statistics of the seconds to a story's first direct comment, per score range."""
    firsts = (clean_comments(comments, ["parent", "time"]).where(F.col("time").isNotNull())
              .groupBy("parent").agg(F.min("time").alias("_first")))
    story_rows = clean_stories(stories, ["score", "time"]).where(F.col("time").isNotNull())
    joined = story_rows.join(firsts, story_rows["id"] == firsts["parent"])
    obs = joined.select(score_bucket("score").alias("score_bucket"),
                        (F.col("_first") - F.col("time")).alias("delay"))
    return group_stats(obs, ["score_bucket"], "delay")


def date_scores(stories: DataFrame) -> DataFrame:
    """Story count and score statistics per calendar date (UTC)."""
    clean = clean_stories(stories, ["time", "score"]).where(F.col("time").isNotNull())
    obs = clean.select(calendar_parts("time")["date"].alias("date"), "score")
    return group_stats(obs, ["date"], "score")


def weekday_hour_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per weekday (Monday = 1) and hour of posting (UTC)."""
    clean = clean_stories(stories, ["time", "score"]).where(F.col("time").isNotNull())
    cal = calendar_parts("time")
    obs = clean.select(cal["weekday"].alias("weekday"), cal["hour"].alias("hour"), "score")
    return group_stats(obs, ["weekday", "hour"], "score")


def title_length_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per number of title tokens: do short titles score better?"""
    clean = clean_stories(stories, ["title", "score"]).where(F.col("score").isNotNull())
    obs = clean.select(F.size(tokens("title")).cast("int").alias("tokens"), "score")
    return group_stats(obs, ["tokens"], "score").orderBy("tokens")


def domain_growth(stories: DataFrame) -> DataFrame:
    """Per domain and year: stories and mean score, next to the domain's previous year present.

    The window runs over one row per (domain, year), so a partition holds at
    most the years of one domain.
    """
    rows = _domains(stories, ["score", "time"]).where(F.col("time").isNotNull())
    per_year = group_stats(rows.select("domain", calendar_parts("time")["year"].alias("year"),
                                       "score"), ["domain", "year"], "score")
    per_year = per_year.select("domain", "year", F.col("count").alias("stories"), "mean")
    w = Window.partitionBy("domain").orderBy("year")
    return per_year.select(
        "domain", "year", "stories", "mean",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("stories").over(w).alias("previous_stories"),
        F.lag("mean").over(w).alias("previous_mean"),
        (F.col("mean") - F.lag("mean").over(w)).alias("mean_change"))


def commenter_reach(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Per commenter: direct comments on clean stories, distinct named story authors
    answered, and the share of all their comments going to the most-answered named
    author (null when no story they answered has an author)."""
    per = comments_per_story(comments, ["author"]).where(F.col("author").isNotNull())
    story_rows = clean_stories(stories, ["author"])
    joined = story_rows.join(per.withColumnRenamed("author", "commenter"),
                             story_rows["id"] == per["parent"])
    per_author = (joined.groupBy("commenter", F.col("author").alias("story_author"))
                  .agg(F.sum("comments").alias("n")))
    reach = per_author.groupBy("commenter").agg(
        F.sum("n").cast("long").alias("comments"),
        F.count("story_author").cast("long").alias("authors"),
        F.max(F.when(F.col("story_author").isNotNull(), F.col("n"))).alias("_top"))
    return reach.select("commenter", "comments", "authors",
                        (F.col("_top") / F.col("comments")).alias("top_author_share"))


def site_scores(stories: DataFrame) -> DataFrame:
    """Score statistics per site: the link domain lower-cased, with a leading ``www.`` of
    any case removed, so spellings of one site (``CodeHarbor.example``,
    ``codeharbor.example``, ``WWW.codeharbor.example``) pool together."""
    rows = _domains(stories, ["score"])
    site = F.regexp_replace(F.lower(F.col("domain")), r"^www\.", "")
    obs = rows.select(site.alias("site"), "score")
    return group_stats(obs, ["site"], "score").orderBy(F.desc("mean"), F.asc("site"))


def commenter_sessions(comments: DataFrame, silence: int = 3600) -> DataFrame:
    """Per commenter, bursts of comments with at least ``silence`` seconds between two bursts.

    Comments of one author and second are counted first.  Parts hold ranges of author and time, so
    the busiest commenter lies in many of them.  Bursts are found within each part; only the first
    and last of an author within a part can go on in a neighbouring one, and these are joined up.
    """
    moments = (clean_comments(comments, ["author", "time"])
               .where("author is not null and time is not null")
               .groupBy(F.col("author").alias("commenter"), "time").agg(F.count("*").alias("comments")))
    moments = (in_ranges(moments, ["commenter"], [F.asc("time")])
               .select(PART, "commenter", F.col("time").alias("started"), F.col("time").alias("ended"), "comments"))
    bursts = materialized(_joined_up(moments, [PART, "commenter"], silence))
    within = Window.partitionBy(PART, "commenter")
    edge = (F.col("started") == F.min("started").over(within)) | (F.col("started") == F.max("started").over(within))
    # Authors in several parts: at most one more than there are parts.
    spread = (bursts.groupBy("commenter").agg(F.min(PART).alias("_from"), F.max(PART).alias("_to"))
              .where("_from < _to").select("commenter"))
    marked = (bursts.withColumn("_edge", edge)
              .join(F.broadcast(spread.withColumn("_spread", F.lit(True))), "commenter", "left")
              .withColumn("_open", F.col("_edge") & F.coalesce("_spread", F.lit(False))))
    columns = ["commenter", "started", "ended", "comments"]
    return (marked.where("not _open").select(columns)
            .unionByName(_joined_up(marked.where("_open"), ["commenter"], silence).select(columns)))


def _joined_up(bursts: DataFrame, keys: list[str], silence: int) -> DataFrame:
    """Neighbouring bursts of the same ``keys`` as one where less than ``silence`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("started")
    opens = F.coalesce(F.col("started") - F.lag("ended").over(order) >= silence, F.lit(True)).cast("int")
    return (bursts.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(order))
            .groupBy(*keys, "_burst")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("comments").alias("comments"))
            .drop("_burst"))


def repost_scores(stories: DataFrame) -> DataFrame:
    """Whether posting a link again pays: score statistics by how often it had been posted before.

    ``posting`` is 1 for a link's first story, 2 for the next and so on; links posted once are left
    out.  ``http://``, ``https://`` and one ``www.`` in front make no difference to a link.  Stories
    of one link are numbered across tasks, however many there are.
    """
    posted = keep_http_links(clean_stories(stories, ["url", "time", "score"]).where(F.col("time").isNotNull()))
    link = F.regexp_replace(F.regexp_replace("url", "^https?://", ""), r"^www\.", "")
    numbered = materialized(number_within(posted.select(link.alias("link"), "time", "id", "score"), ["link"],
                                          [F.asc("time"), F.asc("id")], "posting"))
    # A link that was posted again has a second story; its later ones need no look-up.
    again = numbered.where("posting = 2").select("link")
    firsts = numbered.where("posting = 1").join(again, "link", "left_semi")
    obs = numbered.where("posting > 1").unionByName(firsts).select(F.col("posting").cast("int").alias("posting"), "score")
    return group_stats(obs, ["posting"], "score").orderBy("posting")


def title_word_trends(stories: DataFrame, months: int = 12) -> DataFrame:
    """Which title words rise or fade: stories per word and month, next to what was to be expected.

    ``expected`` is what the month would have if the word kept its share of the ``months`` calendar
    months before, months without stories included; it is null where these hold no story at all.
    Windows run over counts per month, never over stories.
    """
    calendar = calendar_parts("time")
    at = (calendar["year"] * 12 + calendar["month"] - 1).alias("at")
    clean = clean_stories(stories, ["title", "time"]).select("title", at).where("at is not null")
    totals = clean.groupBy("at").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("at").rangeBetween(-months, -1))
    totals = totals.withColumn("earlier", earlier)
    words = clean.select("at", F.explode(F.array_distinct(tokens("title"))).alias("word"))
    counts = (words.where(~F.col("word").isin(list(default_stop_words())))
              .groupBy("word", "at").agg(F.count("*").alias("stories")))
    before = F.sum("stories").over(Window.partitionBy("word").orderBy("at").rangeBetween(-months, -1))
    expected = F.col("n") * F.coalesce("before", F.lit(0)) / F.col("earlier")
    return counts.withColumn("before", before).join(totals, "at").select(
        "word", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.pmod("at", F.lit(12)) + 1).alias("month"),
        "stories", expected.alias("expected"))
