"""Phrases are counted by more tasks where there is more text, and take little room when saved."""

from __future__ import annotations

import os
import tempfile

import pytest

from threadlens import jobs, session
from threadlens.session import OUTPUT_ROOT_KEY

PARTS = "spark.sql.shuffle.partitions"
MERGED = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Tasks that take so little text that the smallest tables need more than the session's eight."""
    monkeypatch.setattr(session, "TEXT_PER_TASK", 4096)
    spark.conf.set(MERGED, "false")
    yield
    spark.conf.unset(MERGED)


def test_sorted_phrases_are_dealt_by_volume_of_text(spark, sf0001, small_tasks):
    assert jobs.comment_trigram_scores(spark, sf0001).rdd.getNumPartitions() > 8
    assert spark.conf.get(PARTS) == "8"


def test_pooled_phrases_are_dealt_by_volume_of_text(spark, sf0001, small_tasks):
    assert len(jobs.all_text_trigram_scores(spark, sf0001).inputFiles()) > 8


def test_suite_is_dealt_by_volume_of_text(spark, sf0001, small_tasks):
    files = jobs.run_reports(spark, sf0001).inputFiles()
    assert sum("scores_by_comment_trigrams" in name for name in files) > 8


def test_extracts_and_reports_are_compressed(spark, sf0001):
    before, root = spark.conf.get(OUTPUT_ROOT_KEY), tempfile.mkdtemp(prefix="threadlens-compressed-")
    spark.conf.set(OUTPUT_ROOT_KEY, root)
    try:
        jobs.export_and_report(spark, sf0001)
    finally:
        spark.conf.set(OUTPUT_ROOT_KEY, before)
    parts = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.startswith("part-")]
    assert any("pairs" in path for path in parts) and any("scores_by_comment_trigrams" in path for path in parts)
    assert all(path.endswith(".json.gz") for path in parts if "_quarantine" not in path)
