"""Joining stories to their direct comments, and stacking both as items.

Both join sides grow with the data, so no side is broadcast by hint: Spark
picks a sort-merge join and adaptive execution splits the hot partition of a
mega-thread (one story may hold a tenth of all comments) into several tasks,
replicating the single matching story row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.schemas import COMMENT_RENAMES, ITEM_FIELDS, STORY_NAMES


def join_comments(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Story-comment pairs: each story with each comment whose parent is its id.

    Story columns keep their names; comment columns that collide get ``_1``.
    """
    renamed = comments.withColumnsRenamed(
        {k: v for k, v in COMMENT_RENAMES.items() if k != v and k in comments.columns})
    joined = stories.join(renamed, stories["id"] == renamed["parent"], "inner")
    order = [c for c in STORY_NAMES if c in stories.columns] + [
        COMMENT_RENAMES[c] for c in COMMENT_RENAMES if c in comments.columns]
    return joined.select(*order)


def comments_on(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Comments whose parent is the id of some story in ``stories`` (a semi-join)."""
    ids = stories.select(F.col("id").alias("_story_id"))
    return comments.join(ids, comments["parent"] == ids["_story_id"], "left_semi")


def _typed_null(kind: str):
    return F.lit(None).cast(kind)


def stories_as_items(stories: DataFrame) -> DataFrame:
    """Stories shaped as items: type 'story' and a null parent."""
    cols = []
    for name, kind in ITEM_FIELDS:
        if name == "type":
            cols.append(F.lit("story").alias("type"))
        elif name == "parent":
            cols.append(_typed_null(kind.simpleString()).alias("parent"))
        else:
            cols.append(F.col(name).cast(kind).alias(name))
    return stories.select(*cols)


def comments_as_items(comments: DataFrame) -> DataFrame:
    """Comments shaped as items: type 'comment', ranking as score, story-only fields null."""
    story_only = {"time_ts", "title", "url", "descendants"}
    cols = []
    for name, kind in ITEM_FIELDS:
        if name == "type":
            cols.append(F.lit("comment").alias("type"))
        elif name == "score":
            cols.append(F.col("ranking").cast(kind).alias("score"))
        elif name in story_only:
            cols.append(_typed_null(kind.simpleString()).alias(name))
        else:
            cols.append(F.col(name).cast(kind).alias(name))
    return comments.select(*cols)


def union_items(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Stories and comments stacked as one item table; duplicates are kept."""
    return stories_as_items(stories).unionByName(comments_as_items(comments))
