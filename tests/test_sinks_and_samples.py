"""Round trips of the sinks, exact batch numbering, and hash samples."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from threadlens.operators.sampling import passes, sample_blocks, sample_rows
from threadlens.plans.extracts import extract_items_independent, extract_items_linked, smallest_distinct
from threadlens.sources.sinks import with_batches, write_jsonl, write_jsonl_batches, write_report
from tests.fixtures import golden_comments, golden_stories


def scratch():
    return tempfile.mkdtemp(prefix="threadlens-sinks-")


@pytest.mark.parametrize("n, sizes", [(0, []), (5000, [5000]), (5001, [5000, 1]),
                                      (12000, [5000, 5000, 2000])])
def test_batches_hold_exactly_rows(spark, n, sizes):
    df = spark.range(n).select((F.col("id") * 7 + 3).alias("key")).repartition(5)
    batched = with_batches(df, "key", 5000)
    got = [r["count"] for r in batched.groupBy("batch").count().orderBy("batch").collect()]
    assert got == sizes
    if n:
        first = batched.where(F.col("batch") == 1).agg(F.max("key")).first()[0]
        assert first == (5000 - 1) * 7 + 3 if n >= 5000 else True


def test_batch_files_one_per_batch(spark):
    df = spark.range(12000).select(F.col("id").alias("key"), F.lit("é").alias("s")).repartition(4)
    out = os.path.join(scratch(), "batches")
    write_jsonl_batches(df, out, "key", 5000)
    folders = sorted(d for d in os.listdir(out) if d.startswith("batch="))
    assert folders == ["batch=1", "batch=2", "batch=3"]
    for folder, size in zip(folders, [5000, 5000, 2000]):
        files = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".json")]
        assert len(files) == 1
        with open(os.path.join(out, folder, files[0]), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == size
        keys = [json.loads(line)["key"] for line in lines]
        assert keys == sorted(keys)


def test_jsonl_round_trip_keeps_nulls_and_text(spark):
    # Made-up rows with nulls and non-ASCII text.
    rows = [(1, None, "naïve ☃"), (2, "x", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = write_jsonl(df, os.path.join(scratch(), "out"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert '"a":null' in text
    back = spark.read.schema(df.schema).json(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_report_folder_must_be_new(spark):
    root = scratch()
    df = spark.createDataFrame([(1,)], "x long")
    write_report(df, root, "story/scores_by_author")
    assert os.path.isdir(os.path.join(root, "story", "scores_by_author"))
    with pytest.raises(Exception):
        write_report(df, root, "story/scores_by_author")


def test_samples_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r["k"] for r in sample_rows(df, "k", 0.3, "s").collect()}
    b = {r["k"] for r in sample_rows(df.repartition(7), "k", 0.3, "s").collect()}
    assert a == b and 1200 < len(a) < 1800
    blocks = {r["k"] // 100 for r in sample_blocks(df, "k", 0.5, 100, "b").collect()}
    kept = sample_blocks(df, "k", 0.5, 100, "b").groupBy((F.col("k") / 100).cast("long")).count()
    assert all(r["count"] == 100 for r in kept.collect()) and len(blocks) > 10


def test_sample_fraction_edges(spark):
    df = spark.range(100)
    assert df.where(passes("id", 0.0, "z")).count() == 0
    assert df.where(passes("id", 1.0, "z")).count() == 100


def test_linked_items_have_no_orphans(spark):
    stories, comments = golden_stories(spark), golden_comments(spark)
    for extract in (extract_items_linked, extract_items_independent):
        items = extract(stories, comments, block_fraction=1.0, fraction=1.0)
        kinds = {(r["type"], r["id"]) for r in items.collect()}
        assert ("story", 1) in kinds and ("comment", 101) in kinds and ("comment", 106) not in kinds
    linked = extract_items_linked(spark.createDataFrame(stories.collect(), stories.schema),
                                  comments, block_fraction=1.0, fraction=0.5)
    story_ids = {r["id"] for r in linked.where("type = 'story'").collect()}
    parents = {r["parent"] for r in linked.where("type = 'comment'").collect()}
    assert parents <= story_ids


def test_smallest_distinct_skips_copies(spark):
    rows = [(i, f"r{i}") for i in [5, 1, 1, 1, 2, 2, 9, 3, 3, 3, 3, 4]]
    df = spark.createDataFrame(rows, "id long, v string")
    assert [r["id"] for r in smallest_distinct(df, 3).collect()] == [1, 2, 3]
    assert [r["id"] for r in smallest_distinct(df, 10).collect()] == [1, 2, 3, 4, 5, 9]


def test_smallest_distinct_with_massive_copies(spark):
    rows = [(1, "a")] * 300 + [(2, "b")] * 300 + [(3, "c"), (7, "d")]
    df = spark.createDataFrame(rows, "id long, v string").repartition(3)
    assert [r["id"] for r in smallest_distinct(df, 3).collect()] == [1, 2, 3]
    assert [r["id"] for r in smallest_distinct(df, 2).collect()] == [1, 2]


def test_read_jsonl_fails_on_a_bad_line(spark):
    from threadlens.schemas import STORY_EXTRACT
    from threadlens.sources.extracts import read_jsonl

    folder = scratch()
    path = os.path.join(folder, "stories.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up extract lines; the second is truncated on purpose.
        fh.write('{"id": 1, "title": "a"}\n{"id": 2, "title": \n')
    with pytest.raises(Exception):
        read_jsonl(spark, path, STORY_EXTRACT).collect()
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "title": "a", "kids": [2]}\n{"id": 3}\n')
    rows = read_jsonl(spark, path, STORY_EXTRACT).collect()
    assert [(r["id"], r["title"]) for r in rows] == [(1, "a"), (3, None)]


def test_scan_table_reads_catalog_tables_with_declared_types(spark):
    from threadlens.sources.tables import scan_table

    df = spark.createDataFrame([(1, "7", "x")], "id int, score string, extra string")
    df.createOrReplaceTempView("raw_stories_for_scan")
    got = scan_table(spark, "raw_stories_for_scan", "stories")
    assert got.columns[:3] == ["id", "by", "score"] and len(got.columns) == 12
    row = got.first()
    assert row["id"] == 1 and row["score"] == 7 and row["title"] is None
    assert dict(got.dtypes)["score"] == "bigint"


def test_independent_items_can_orphan_linked_items_cannot(spark, sf001):
    from threadlens.sources.tables import read_comments, read_stories

    stories, comments = read_stories(spark, sf001), read_comments(spark, sf001)

    def orphans(items):
        story_ids = {r["id"] for r in items.where("type = 'story'").select("id").collect()}
        parents = [r["parent"] for r in items.where("type = 'comment'").select("parent").collect()]
        return len(parents), sum(p not in story_ids for p in parents)

    n_ind, orphan_ind = orphans(extract_items_independent(
        stories, comments, block_fraction=0.5, fraction=0.5, block_size=200))
    n_link, orphan_link = orphans(extract_items_linked(
        stories, comments, block_fraction=0.5, fraction=0.5, block_size=200))
    assert n_ind > 0 and orphan_ind > 0
    assert n_link > 0 and orphan_link == 0
