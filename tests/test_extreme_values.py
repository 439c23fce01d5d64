"""Single odd values neither stop a job nor slip through; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.functions.text import text_trigrams
from threadlens.operators.stats import group_stats
from threadlens.plans.reports import YEAR_MONTH
from threadlens.schemas import STORY_EXTRACT
from threadlens.sources.extracts import classify_lines


def test_letters_beyond_the_basic_plane_start_one_trigram(spark):
    df = spark.createDataFrame([("𝐀𝐁 b c d",)], "text string")
    assert df.select(text_trigrams("text")).first()[0] == ["𝐀𝐁 b c", "b c d"]


def test_lines_with_more_than_one_value_are_invalid(spark):
    lines = ['{"id":1}', '{"id":1}{"id":2}', '{"id":1} junk }', '{"id":1},{"id":2}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [row["_valid"] for row in classify_lines(df, STORY_EXTRACT).collect()] == [True, False, False, False]


def test_variance_of_very_large_values(spark):
    df = spark.range(20).select(F.lit("a").alias("key"), (F.lit(10 ** 18) + F.col("id") % 2).alias("score"))
    row = group_stats(df, ["key"], "score").first()
    assert (row["variance"], row["count"]) == (0.25, 20)


def test_year_and_month_survive_their_text_form(spark):
    df = spark.createDataFrame([("2012-7",), ("-3-11",), ("",)], "key string")
    assert [tuple(row) for row in df.select(*YEAR_MONTH.key_from_text("key")).collect()] == [
        (2012, 7), (-3, 11), (None, None)]
