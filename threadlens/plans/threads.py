"""Whole comment trees: the root story of every comment, thread sizes and depths.

The root of each comment is found by pointer jumping
(:func:`threadlens.operators.trees.resolve_roots`), a logarithmic number of
joins however deep the threads are.  Sizes and depths are then plain
aggregates over the resolved comments, partially aggregated before the
shuffle so a mega-thread costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.buckets import score_bucket
from threadlens.functions.calendar import calendar_parts
from threadlens.functions.text import default_stop_words, tokens
from threadlens.operators.cleaning import clean_comments, clean_stories, usable_stories
from threadlens.operators.stats import group_stats, top_n_per_group
from threadlens.operators.trees import reading_order, resolve_roots
from threadlens.session import materialized


def comment_root_story(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """``id, root_id, depth`` for every distinct comment; null where the walk breaks."""
    return resolve_roots(comments, stories)


def thread_sizes(comments: DataFrame, stories: DataFrame,
                 roots: DataFrame | None = None) -> DataFrame:
    """Per story: comments anywhere in its tree, the deepest level, and the stored count."""
    roots = comment_root_story(comments, stories) if roots is None else roots
    per_root = (roots.where(F.col("root_id").isNotNull()).groupBy("root_id")
                .agg(F.count(F.lit(1)).alias("thread_comments"), F.max("depth").alias("max_depth")))
    story_rows = stories.select("id", "descendants").distinct()
    joined = story_rows.join(per_root, story_rows["id"] == per_root["root_id"], "left")
    return joined.select(
        "id",
        F.coalesce(F.col("thread_comments"), F.lit(0)).cast("long").alias("thread_comments"),
        F.col("max_depth").cast("int").alias("max_depth"),
        "descendants")


def thread_depth_scores(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Score statistics of clean stories by how deep their discussion goes (0: none)."""
    sizes = thread_sizes(comments, stories).select("id", "max_depth")
    clean = clean_stories(stories, ["score"]).where(F.col("score").isNotNull())
    obs = clean.join(sizes, "id", "left").select(
        F.coalesce(F.col("max_depth"), F.lit(0)).cast("int").alias("depth"), "score")
    return group_stats(obs, ["depth"], "score").orderBy("depth")


def thread_reply_delays(comments: DataFrame, stories: DataFrame,
                        roots: DataFrame | None = None) -> DataFrame:
    """Statistics of the seconds between a comment and the item it replies to, per depth.

    Every distinct comment with a resolved root, a time, and a parent with a
    time counts once; depth 1 are direct replies to stories.  Parent times come
    from one table of (id, time) for stories and comments, joined on the parent
    id (each id once, so the join is many-to-one without duplication).
    """
    roots = comment_root_story(comments, stories) if roots is None else roots
    items = (stories.select("id", "time").distinct()
             .unionByName(comments.select("id", "time").distinct())
             .select(F.col("id").alias("_pid"), F.col("time").alias("_ptime")))
    rows = comments.select("id", "parent", "time").distinct().join(
        roots.where(F.col("depth").isNotNull()).select("id", "depth"), "id")
    joined = rows.join(items, rows["parent"] == items["_pid"]).where(
        F.col("time").isNotNull() & F.col("_ptime").isNotNull())
    obs = joined.select("depth", (F.col("time") - F.col("_ptime")).alias("delay"))
    return group_stats(obs, ["depth"], "delay").orderBy("depth")


def story_lifetime(comments: DataFrame, stories: DataFrame,
                   roots: DataFrame | None = None) -> DataFrame:
    """How long discussions last: per score range, statistics of the seconds from a clean
    story's posting to the latest comment anywhere in its thread.

    Latest comment times are aggregated per root story (a partial aggregate
    absorbs a mega-thread) before the one-to-one join with stories.
    """
    roots = comment_root_story(comments, stories) if roots is None else roots
    times = comments.select("id", "time").distinct()
    last = (roots.where(F.col("root_id").isNotNull()).join(times, "id")
            .where(F.col("time").isNotNull())
            .groupBy("root_id").agg(F.max("time").alias("_last")))
    story_rows = clean_stories(stories, ["score", "time"]).where(F.col("time").isNotNull())
    joined = story_rows.join(last, story_rows["id"] == last["root_id"])
    obs = joined.select(score_bucket("score").alias("score_bucket"),
                        (F.col("_last") - F.col("time")).alias("lifetime"))
    return group_stats(obs, ["score_bucket"], "lifetime")


def thread_reading_order(comments: DataFrame, stories: DataFrame,
                         roots: DataFrame | None = None) -> DataFrame:
    """Every story's discussion as a forum page shows it: each comment followed by its replies.

    ``position`` numbers the comments of a story from 1.  Siblings come by ``ranking``, those
    without one last, then by id.  Dead and deleted comments keep their place, so that replies
    to them keep theirs; comments that lead to no story are left out.
    """
    roots = comment_root_story(comments, stories) if roots is None else roots
    rooted = roots.where("root_id is not null")
    links = comments.select("id", "parent", "ranking").distinct()
    nodes = links.join(rooted, "id").select("id", "parent", "ranking", "root_id", "depth")
    positions = reading_order(nodes, [F.asc_nulls_last("ranking"), F.asc("id")])
    shown = comments.select("id", "author", "text").distinct()
    return (rooted.join(positions, "id").join(shown, "id")
            .select("id", "root_id", "position", "depth", "author", "text"))


def daily_digest(comments: DataFrame, stories: DataFrame, n: int = 10,
                 roots: DataFrame | None = None) -> DataFrame:
    """The ``n`` clean stories that drew the most clean comments on each day (UTC), at any depth.

    A comment counts on the day it was posted, however old its story is.  Comments are counted for
    each day and story before stories are looked up, and equal counts rank by story id.
    """
    roots = comment_root_story(comments, stories) if roots is None else roots
    posted = clean_comments(comments, ["time"]).select("id", calendar_parts("time")["date"].alias("date"))
    counts = (posted.where("date is not null").join(roots.where("root_id is not null").select("id", "root_id"), "id")
              .groupBy("date", "root_id").agg(F.count("*").alias("comments")))
    drawn = counts.join(clean_stories(stories, ["title", "url"]), F.col("root_id") == F.col("id"))
    ranked = top_n_per_group(drawn, ["date"], [F.desc("comments"), F.asc("id")], n)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "id", "title", "url", "comments")


def discussion_keywords(comments: DataFrame, stories: DataFrame, n: int = 10,
                        roots: DataFrame | None = None) -> DataFrame:
    """The ``n`` words that set the clean comments of each clean story's thread apart from all others.

    A word weighs the more, the more comments of the thread hold it and the rarer it is elsewhere;
    words no more frequent than elsewhere are left out.  Repeats within a comment do not count.
    Words are counted for each thread first, and the counts are written down, so that a word found
    nearly everywhere can be split when its total is joined to them.
    """
    roots = comment_root_story(comments, stories) if roots is None else roots
    of_clean = roots.where("root_id is not null").join(
        usable_stories(stories).select(F.col("id").alias("root_id")), "root_id", "left_semi")
    texts = clean_comments(comments, ["text"]).join(of_clean.select("id", "root_id"), "id")
    # The empty word stands for the comment itself, so that one pass counts both.
    words = F.array_append(F.array_except(tokens("text"), F.array(*map(F.lit, default_stop_words()))), F.lit(""))
    counts = materialized(texts.select("root_id", F.explode(words).alias("word"))
                          .groupBy("root_id", "word").agg(F.count("*").alias("comments")))
    sizes = materialized(counts.where("word = ''").select("root_id", F.col("comments").alias("size")))
    everything = sizes.agg(F.sum("size")).first()[0] or 0
    totals = materialized(counts.where("word != ''").groupBy("word").agg(F.sum("comments").alias("total")))
    share = F.col("comments").cast("decimal(19,0)") * F.lit(everything)
    expected = F.col("total").cast("decimal(19,0)") * F.col("size")
    weighted = (counts.join(totals, "word").join(sizes, "root_id").where(share > expected)
                .withColumn("weight", F.col("comments") * F.log(share.cast("double") / expected.cast("double"))))
    # Weights that are equal but for rounding are ties.
    ranked = top_n_per_group(weighted, ["root_id"], [F.desc(F.round("weight", 9)), F.asc("word")], n)
    return ranked.select(F.col("root_id").alias("id"), F.col("rank").cast("int").alias("rank"), "word", "comments",
                         "weight")
