"""The forum's users: what they do, who has influence, and who stays."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import with_domain
from threadlens.operators.cleaning import clean_comments, clean_stories, usable_comments, usable_stories
from threadlens.session import materialized

STEPS = 6
"""Steps of the influence between two written tables."""


def reply_counts(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """``source, target, replies``: how often one user has answered another's stories or comments.

    Answers are counted for each item and user before the item's author is looked up, so an item
    with very many answers stays small.
    """
    answers = (clean_comments(comments, ["parent", "author"]).where("author is not null and parent is not null")
               .groupBy("parent", F.col("author").alias("source")).agg(F.count("*").alias("n")))
    items = (usable_stories(stories).select("id", "author")
             .unionByName(usable_comments(comments).select("id", "author"))
             .where("author is not null").distinct())
    return (answers.join(items, F.col("parent") == F.col("id")).where("source != author")
            .groupBy("source", F.col("author").alias("target")).agg(F.sum("n").alias("replies")))


def weighted_rank(users: DataFrame, links: DataFrame, passed_on: float = 0.85, precision: float = 1e-11) -> DataFrame:
    """``author, influence`` of all ``users``, which sums to 1.

    A user hands the share ``passed_on`` of their influence to those they answer, in proportion to
    ``weight`` in ``links`` (``source, target, weight``); the rest, and all of that of users who
    answer nobody, is spread evenly.

    What is spread evenly only scales the result, so it is left out until the end.  Steps are
    repeated until the last one changes no value by more than ``precision`` of itself.  After every
    ``STEPS`` steps the values go on from the mix of them that changes least, which saves most steps
    where groups of users answer hardly anyone else.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select(
        "source", "target", (F.lit(passed_on) * F.col("weight") / F.col("total")).alias("share"), F.lit(0.0).alias("own"))
    # A row of each user for themselves carries their values through a step.
    shares = materialized(shares.unionByName(users.select(
        F.col("author").alias("source"), F.col("author").alias("target"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own"))))
    shares = shares.repartition("source").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = users.select("author", F.lit(1.0).alias("value"))
    changes = [(F.col(f"value{step + 1}") - F.col(f"value{step}")) / F.col(f"value{STEPS}") for step in range(STEPS)]
    products = [F.sum(one * other) for one in changes for other in changes]
    try:
        while True:
            ranks = ranks.withColumnRenamed("value", "value0")
            for step in range(STEPS):
                kept = [f"value{number}" for number in range(step + 1)]
                ranks = (shares.join(ranks, F.col("source") == F.col("author")).groupBy(F.col("target").alias("author"))
                         .agg(*(F.sum(F.col("own") * F.col(name)).alias(name) for name in kept),
                              (F.sum(F.col("share") * F.col(kept[-1])) + 1).alias(f"value{step + 1}")))
            ranks = materialized(ranks)
            change, *found = ranks.agg(F.max(F.abs(changes[-1])), *products).first()
            if change is None or change <= precision:
                break
            mix = _least_change(np.array(found).reshape(STEPS, STEPS))
            mixed = sum((F.col(f"value{step + 1}") * float(part) for step, part in enumerate(mix)), F.lit(0.0))
            # No value of the solution lies below 1, what everyone is given.
            ranks = ranks.select("author", F.greatest(mixed, F.lit(1.0)).alias("value"))
    finally:
        shares.unpersist()
    last = F.col(f"value{STEPS}")
    everything = ranks.agg(F.sum(last)).first()[0] or 1.0
    return ranks.select("author", (last / everything).alias("influence"))


def _least_change(products: np.ndarray) -> np.ndarray:
    """Parts that sum to 1 of the changes with these scalar products, so that their mix is shortest."""
    scale = np.sqrt(np.maximum(products.diagonal(), 1e-300))
    parts = np.linalg.lstsq(products / np.outer(scale, scale), 1 / scale, rcond=1e-13)[0] / scale
    return parts / parts.sum()


def user_influence(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """``author, influence, replies`` of every user with a clean story or comment.

    Users gain influence from the answers they get, more from influential users, and ``replies``
    counts those answers.  Answers to oneself do not count.
    """
    users = (usable_stories(stories).select("author").unionByName(usable_comments(comments).select("author"))
             .where("author is not null").distinct())
    links = materialized(reply_counts(stories, comments))
    received = links.groupBy(F.col("target").alias("author")).agg(F.sum("replies").alias("replies"))
    return (weighted_rank(users, links.withColumnRenamed("replies", "weight"))
            .join(received, "author", "left").select("author", "influence", F.coalesce("replies", F.lit(0)).alias("replies")))


def user_retention(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """``year, month, months_later, users``: of those who joined in a month, how many were active later.

    A user joins with their first clean story or comment, and months are those of UTC.  Activities
    are reduced to one row for each user and month before anything else.
    """
    calendar = calendar_parts("time")
    months = (usable_stories(stories).select("author", "time").unionByName(usable_comments(comments).select("author", "time"))
              .select("author", (calendar["year"] * 12 + calendar["month"] - 1).alias("at"))
              .where("author is not null and at is not null").distinct())
    joined = F.min("at").over(Window.partitionBy("author"))
    return (months.withColumn("joined", joined).groupBy("joined", (F.col("at") - F.col("joined")).alias("months_later"))
            .agg(F.count("*").alias("users"))
            .select(F.floor(F.col("joined") / 12).cast("int").alias("year"), (F.pmod("joined", F.lit(12)) + 1).alias("month"),
                    "months_later", "users"))


def user_profiles(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per user with a clean story or comment, as a forum's user page shows it.

    Posts are first added up for each user and hour of the day (UTC), so a very busy user comes to a
    few rows per task.  Equal counts of hours or domains go to the smaller one, equal scores to the
    older id.
    """
    posted = clean_stories(stories, ["author", "time", "score", "url"]).where("author is not null")
    wrote = clean_comments(comments, ["author", "time"]).where("author is not null")
    best = F.when(F.col("score").isNotNull(), F.struct("score", (-F.col("id")).alias("older")))
    posts = (posted.select("author", "time", F.lit(1).alias("story"), "score", best.alias("best"))
             .unionByName(wrote.select("author", "time", F.lit(0).alias("story")), allowMissingColumns=True))
    by_hour = (posts.groupBy("author", calendar_parts("time")["hour"].alias("hour"))
               .agg(F.count("*").alias("posts"), F.sum("story").alias("stories"), F.sum("score").alias("points"),
                    F.max("best").alias("best"), F.min("time").alias("first"), F.max("time").alias("last")))
    hour = F.min(F.when(F.col("hour").isNotNull(), F.struct((-F.col("posts")).alias("rare"), "hour")))["hour"]
    profiles = by_hour.groupBy("author").agg(
        F.sum("stories").alias("stories"), F.sum(F.col("posts") - F.col("stories")).alias("comments"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"), (-F.max("best")["older"]).alias("best_story"),
        F.min("first").alias("first_active"), F.max("last").alias("last_active"), hour.alias("hour"))
    domains = (with_domain(posted).groupBy("author", "domain").agg((-F.count("*")).alias("rare"))
               .groupBy("author").agg(F.min(F.struct("rare", "domain"))["domain"].alias("domain")))
    answered = (reply_counts(stories, comments).groupBy(F.col("target").alias("author"))
                .agg(F.sum("replies").alias("replies")))
    return (profiles.join(domains, "author", "left").join(answered, "author", "left")
            .select("author", "stories", "comments", "points", "best_story", "domain", "first_active", "last_active",
                    "hour", F.coalesce("replies", F.lit(0)).alias("replies")))
