"""Physical plans: no Python evaluation, no Cartesian products, partial aggregates,
one tokenizer per row, filters and column pruning at the scan."""

from __future__ import annotations

import os

import pytest

from threadlens.plans import reports, trends
from threadlens.plans.foundations import comments_on_clean_stories, story_comment_pairs
from threadlens.sources.tables import read_comments, read_stories
from tests.conftest import data_root


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_stories(spark, sf0001), read_comments(spark, sf0001)


@pytest.mark.parametrize("report", reports.STORY_REPORTS + reports.PAIR_REPORTS,
                         ids=lambda r: r.name)
def test_report_plans(tables, report):
    stories, comments = tables
    df = (report.from_tables(stories, comments) if report in reports.PAIR_REPORTS
          else report.from_stories(stories))
    physical = plan_text(df)
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "CartesianProduct" not in physical
    assert "partial_count" in physical
    assert optimized_text(df).count("regexp_replace") <= 1


def test_scan_prunes_columns_and_pushes_filters(tables):
    stories, _ = tables
    df = reports.DOMAINS.from_stories(stories)
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(title)" in physical and "EqualNullSafe(dead,true)" in physical
    read_schema = [line for line in physical.splitlines() if "ReadSchema" in line]
    assert read_schema and all("descendants" not in line and "time_ts" not in line
                               for line in read_schema)


def test_pooled_trigrams_tokenize_each_field_once(tables):
    stories, comments = tables
    df = trends.all_text_trigram_scores(stories, comments)
    assert optimized_text(df).count("regexp_replace") == 3


def test_pairs_join_is_an_equi_join(tables):
    stories, comments = tables
    physical = plan_text(story_comment_pairs(stories, comments))
    assert ("SortMergeJoin" in physical) or ("BroadcastHashJoin" in physical)
    assert "BroadcastNestedLoopJoin" not in physical


def test_top_k_keeps_k_rows_per_task_before_ranking(tables):
    stories, _ = tables
    df = trends.top_domains_per_month(stories)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_mega_thread_join_partition_is_split(spark):
    """With broadcasts off, adaptive execution splits the hot story's join partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        data = os.path.join(data_root(), "sf0.1")
        df = reports.COMMENT_WORDS.from_tables(read_stories(spark, data), read_comments(spark, data))
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(df)
        replies = comments_on_clean_stories(read_stories(spark, data), read_comments(spark, data))
        replies.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(replies)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_command_line_lists_every_job():
    from threadlens.__main__ import available_jobs

    catalog = available_jobs()
    assert {"title_word_scores", "story_report_suite", "stream_hour_scores"} <= set(catalog)
    assert all(doc for doc in catalog.values())
