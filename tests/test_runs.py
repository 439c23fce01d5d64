"""What a job does with the output of earlier runs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException

from threadlens import jobs
from threadlens.session import OUTPUT_ROOT_KEY, RUN_KEY
from threadlens.sources.sinks import current_version, next_version, versions
from threadlens.sources.tables import read_stories
from threadlens.schemas import STORIES
from tests.fixtures import golden_stories


@pytest.fixture
def output(spark):
    """A fresh output folder for a session with named runs."""
    before = spark.conf.get(OUTPUT_ROOT_KEY)
    root = tempfile.mkdtemp(prefix="threadlens-runs-")
    spark.conf.set(OUTPUT_ROOT_KEY, root)
    spark.conf.set(RUN_KEY, "first")
    yield root
    spark.conf.set(OUTPUT_ROOT_KEY, before)
    spark.conf.unset(RUN_KEY)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_reports_are_written_once_and_extracts_take_turns(spark, sf0001, output):
    first = rows(jobs.export_and_report(spark, sf0001))
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.export_and_report(spark, sf0001).collect()
    spark.conf.set(RUN_KEY, "second")
    assert rows(jobs.export_and_report(spark, sf0001)) == first
    stories = os.path.join(output, "extracts", "export_and_report", "stories")
    assert current_version(spark, stories).endswith("version-000003")
    jobs.hour_scores(spark, sf0001)
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.hour_scores(spark, sf0001)


def test_an_extract_replaces_the_last_one(spark, sf0001, output):
    first = rows(jobs.extract_stories(spark, sf0001))
    assert rows(jobs.extract_stories(spark, sf0001)) == first
    folder = os.path.join(output, "extracts", "extract_stories")
    assert versions(spark, folder) == {1: True, 2: True}
    os.mkdir(os.path.join(folder, "version-000003"))  # an export that broke off
    assert current_version(spark, folder).endswith("version-000002")
    assert next_version(spark, folder).endswith("version-000004")
    with pytest.raises(FileNotFoundError):
        current_version(spark, os.path.join(output, "nothing"))


def test_a_stream_goes_on_where_it_stopped(spark, sf0001, output):
    data = tempfile.mkdtemp(prefix="threadlens-arriving-")
    os.mkdir(os.path.join(data, "stories.parquet"))
    source = os.path.join(sf0001, "stories.parquet")
    once = rows(spark.read.schema(STORIES).parquet(source).distinct())
    shutil.copy(source, os.path.join(data, "stories.parquet", "a.parquet"))
    assert rows(jobs.stream_story_dedup(spark, data)) == once
    shutil.copy(source, os.path.join(data, "stories.parquet", "b.parquet"))
    assert rows(jobs.stream_story_dedup(spark, data)) == once


def test_a_table_without_a_needed_column_is_refused(spark):
    stories = golden_stories(spark)
    folder = tempfile.mkdtemp(prefix="threadlens-columns-")
    stories.drop("time_ts").write.parquet(os.path.join(folder, "whole", "stories.parquet"))
    assert read_stories(spark, os.path.join(folder, "whole")).columns == stories.columns
    stories.drop("dead").write.parquet(os.path.join(folder, "part", "stories.parquet"))
    with pytest.raises(ValueError, match="dead"):
        read_stories(spark, os.path.join(folder, "part"))
