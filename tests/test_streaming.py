"""Streaming jobs stopped and restarted between arriving files end equal to the batch result."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlens import streaming
from threadlens.plans import reports
from threadlens.plans.foundations import story_comment_pairs
from threadlens.sources.tables import read_comments, read_stories
from tests.conftest import assert_same_rows


class Landing:
    """A folder where rows arrive as Parquet files, one file per call."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="threadlens-stream-")
        self.inbox = os.path.join(self.root, "inbox")
        os.makedirs(self.inbox)
        self.count = 0

    def arrive(self, df):
        staging = os.path.join(self.root, f"staging-{self.count}")
        df.coalesce(1).write.parquet(staging)
        (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
        shutil.move(part, os.path.join(self.inbox, f"arrival-{self.count:04d}.parquet"))
        self.count += 1

    def path(self, name):
        return os.path.join(self.root, name)


def arrivals(df, parts):
    """Split rows into ``parts`` arrival batches; later batches repeat some earlier rows."""
    numbered = df.withColumn("_slot", F.monotonically_increasing_id() % parts)
    batches = [numbered.where(F.col("_slot") == i).drop("_slot") for i in range(parts)]
    repeats = numbered.where(F.col("_slot") == 0).limit(5).drop("_slot")
    return batches[:1] + [b.unionByName(repeats) for b in batches[1:]]


def run_in_two_sessions(landing, batches, start):
    """Start, stop after the first half of the arrivals, restart on the same checkpoint."""
    half = len(batches) // 2
    for b in batches[:half]:
        landing.arrive(b)
    streaming.run_to_end(start())
    for b in batches[half:]:
        landing.arrive(b)
    streaming.run_to_end(start())


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_stories(spark, sf0001), read_comments(spark, sf0001)


def test_hour_scores_stream_equals_batch(spark, tables):
    stories, _ = tables
    landing = Landing(spark)
    target, ckpt = landing.path("out"), landing.path("ckpt")

    def start():
        source = streaming.read_stream(spark, landing.inbox, "stories", max_files_per_trigger=1)
        return streaming.start_hour_scores(source, target, ckpt)

    run_in_two_sessions(landing, arrivals(stories, 4), start)
    assert_same_rows(streaming.read_report(spark, target, ["hour"]).collect(),
                     reports.hour_scores(stories).collect())
    compacted = streaming.compact_report(spark, target, ["hour"], landing.path("compacted"))
    assert_same_rows(spark.read.parquet(compacted).collect(), reports.hour_scores(stories).collect())


def test_story_dedup_stream_keeps_each_id_once(spark, tables):
    stories, _ = tables
    landing = Landing(spark)
    target, ckpt = landing.path("out"), landing.path("ckpt")

    def start():
        return streaming.start_story_dedup(streaming.read_stream(spark, landing.inbox), target, ckpt)

    run_in_two_sessions(landing, arrivals(stories, 4), start)
    out = spark.read.parquet(target)
    assert out.count() == out.select("id").distinct().count() == stories.select("id").distinct().count()
    assert_same_rows(out.collect(), stories.distinct().collect())


def test_pair_extract_stream_writes_each_comment_once(spark, tables):
    stories, comments = tables
    landing = Landing(spark)
    target, ckpt = landing.path("out"), landing.path("ckpt")

    def start():
        source = streaming.read_stream(spark, landing.inbox, "comments", max_files_per_trigger=1)
        return streaming.start_pair_extract(source, stories, target, ckpt)

    run_in_two_sessions(landing, arrivals(comments, 4), start)
    expected = story_comment_pairs(stories, comments).drop("time_ts", "time_ts_1")
    out = spark.read.schema(expected.schema).json(target)
    assert out.count() == out.select("id_1").distinct().count()
    assert_same_rows(out.collect(), expected.collect())


def test_commenter_and_daily_streams_equal_batch(spark, tables):
    stories, comments = tables
    landing = Landing(spark)
    commenters, daily = landing.path("commenters"), landing.path("daily")

    def start_commenters():
        source = streaming.read_stream(spark, landing.inbox, "comments")
        return streaming.start_commenter_scores(source, stories, commenters, landing.path("c1"))

    def start_daily():
        source = streaming.read_stream(spark, landing.inbox, "comments")
        return streaming.start_daily_comment_counts(source, daily, landing.path("c2"))

    batches = arrivals(comments, 2)
    landing.arrive(batches[0])
    streaming.run_to_end(start_commenters())
    streaming.run_to_end(start_daily())
    landing.arrive(batches[1])
    streaming.run_to_end(start_commenters())
    streaming.run_to_end(start_daily())
    assert_same_rows(streaming.read_report(spark, commenters, ["commenter"]).collect(),
                     reports.commenter_scores(stories, comments).collect())
    from threadlens.operators.cleaning import clean_comments
    from threadlens.functions.calendar import calendar_parts
    clean = clean_comments(comments).where(F.col("time").isNotNull())
    expected = clean.groupBy(calendar_parts("time")["date"].alias("date")).agg(
        F.countDistinct("id").alias("comments"), F.countDistinct("author").alias("commenters"))
    assert_same_rows(streaming.read_report(spark, daily, ["date"]).collect(), expected.collect())


def test_late_comments_are_dropped_after_the_allowance(spark):
    landing = Landing(spark)
    target, ckpt = landing.path("out"), landing.path("ckpt")
    schema = "id long, by string, ranking long, time long, time_ts timestamp, text string, " \
             "parent long, deleted boolean, dead boolean, author string"
    hour, base = 3600, 1451606400  # base is 2016-01-01 00:00 UTC
    # Made-up comments: the second file moves event time forward by ten hours,
    # the third brings one comment for the first hour (too late) and one recent.
    first = [(1, "a", 0, base, None, "x", 9, None, None, "a"),
             (2, "a", 0, base + 60, None, "x", 9, None, None, "a")]
    second = [(3, "b", 0, base + 10 * hour, None, "x", 9, None, None, "b")]
    third = [(4, "c", 0, base + 120, None, "x", 9, None, None, "c"),
             (5, "c", 0, base + 10 * hour + 30, None, "x", 9, None, None, "c")]

    def start():
        source = streaming.read_stream(spark, landing.inbox, "comments", max_files_per_trigger=1)
        return streaming.start_late_comment_counts(source, target, ckpt, lateness="2 hours")

    for rows in (first, second, third):
        landing.arrive(spark.createDataFrame(rows, schema))
        streaming.run_to_end(start())
    counts = {r["hour_start"].hour: r["comments"] for r in spark.read.parquet(target).collect()}
    assert counts == {0: 2}
