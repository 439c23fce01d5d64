"""What is wrong with a load: repeated, unusable and detached items of both tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _absent(column: str, placeholder: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == placeholder)


def _counted(items: DataFrame, source: str, findings: list[str]) -> DataFrame:
    """One row for each finding: how many ids it applies to, zeros included."""
    totals = items.agg(*(F.count_if(name).alias(name) for name in findings))
    listed = F.explode(F.array(*(F.struct(F.lit(name).alias("finding"), F.col(name).alias("items")) for name in findings)))
    return totals.select(listed.alias("of")).select(F.lit(source).alias("source"), "of.finding", "of.items")


def _folded(rows: DataFrame, flags: dict[str, Column], *others: Column) -> DataFrame:
    """One row for each id: whether it is repeated, and whether each flag holds for any of its rows."""
    return rows.groupBy("id").agg(F.lit(True).alias("all"), (F.count("*") > 1).alias("repeated"),
                                  *(F.max(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()),
                                  *others)


def load_audit(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """``source, finding, items``: how many distinct ids of each table a finding applies to.

    ``clean`` items are those that reports use.  An ``orphan`` replies to an id of neither table, and
    an ``early`` comment is older than what it replies to.  Each table is folded to one row for
    each id, with all findings at once; only comments then look up their parent's time.
    """
    story_flags = {"dead": F.col("dead"), "clean": F.lit(False), "untitled": _absent("title", "None"),
                   "contentless": _absent("url", "NONE") & _absent("text", "None")}
    story_flags["clean"] = ~F.col("dead").eqNullSafe(True) & ~story_flags["untitled"] & ~story_flags["contentless"]
    comment_flags = {"dead": F.col("dead"), "clean": F.lit(False), "textless": _absent("text", "None"),
                     "parentless": F.col("parent").isNull()}
    comment_flags["clean"] = ~F.col("dead").eqNullSafe(True) & ~comment_flags["textless"]
    story_items = _folded(stories, story_flags)
    items = stories.select("id", "time").unionByName(comments.select("id", "time")).distinct()
    parents = items.select(F.col("id").alias("_parent"), F.col("time").alias("_before"))
    comment_items = (_folded(comments, comment_flags, F.max("parent").alias("parent"), F.max("time").alias("time"))
                     .join(parents, F.col("parent") == F.col("_parent"), "left")
                     .withColumn("orphan", F.col("parent").isNotNull() & F.col("_parent").isNull())
                     .withColumn("early", F.col("time") < F.col("_before")))
    return _counted(story_items, "stories", ["all", "repeated", *story_flags]).unionByName(
        _counted(comment_items, "comments", ["all", "repeated", *comment_flags, "orphan", "early"]))
