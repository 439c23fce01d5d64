"""Derived tables every report builds on: pairs, items, tokens, domains, buckets, calendar.

Each function takes the raw ``stories`` / ``comments`` DataFrames and applies
the cleaning rules itself, so callers cannot forget them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.buckets import score_bucket
from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain, keep_http_links
from threadlens.functions.text import tokens
from threadlens.operators.cleaning import clean_comments, clean_stories, usable_stories
from threadlens.operators.threads import comments_on, join_comments, union_items


def story_comment_pairs(stories: DataFrame, comments: DataFrame,
                        story_columns: list[str] | None = None,
                        comment_columns: list[str] | None = None) -> DataFrame:
    """Every clean story with each of its clean direct comments (comment columns suffixed).

    ``story_columns`` / ``comment_columns`` limit the carried columns to what a
    caller needs; the join keys are always kept.
    """
    comment_keep = None if comment_columns is None else ["parent", *comment_columns]
    return join_comments(clean_stories(stories, story_columns),
                         clean_comments(comments, comment_keep))


def comments_on_clean_stories(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Clean comments whose parent is a clean story, without the story's columns."""
    return comments_on(clean_comments(comments), usable_stories(stories))


def forum_items(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Clean stories and the clean comments on them, stacked as one item table."""
    return union_items(clean_stories(stories), comments_on_clean_stories(stories, comments))


def story_tokens(stories: DataFrame) -> DataFrame:
    """``id, field, tokens`` for the non-null title and text of each clean story."""
    clean = clean_stories(stories, ["title", "text"])
    fields = F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("title").alias("value")),
        F.struct(F.lit("text").alias("field"), F.col("text").alias("value")),
    ))
    per_field = clean.select("id", fields.alias("f")).where(F.col("f.value").isNotNull())
    return per_field.select("id", F.col("f.field").alias("field"),
                            tokens(F.col("f.value")).alias("tokens"))


def story_domains(stories: DataFrame) -> DataFrame:
    """``id, domain`` of each clean story whose url is an http(s) link."""
    return keep_http_links(clean_stories(stories, ["url"])).select(
        "id", domain("url").alias("domain"))


def story_score_buckets(stories: DataFrame) -> DataFrame:
    """``id, score, score_bucket`` of each clean story."""
    return clean_stories(stories, ["score"]).select(
        "id", "score", score_bucket("score").alias("score_bucket"))


def story_calendar(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    """``id, year, month, day, hour`` of each clean story with a posting time."""
    parts = calendar_parts("time", zone)
    return (clean_stories(stories, ["time"]).where(F.col("time").isNotNull())
            .select("id", *[parts[p].alias(p) for p in ("year", "month", "day", "hour")]))
