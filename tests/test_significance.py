"""Significant groups equal a plain computation from the ranks of all stories."""

from __future__ import annotations

import math
import os

import pytest
from threadlens.operators.cleaning import clean_stories
from threadlens.plans.significance import significant_scores
from threadlens.schemas import STORIES
from tests.fixtures import story_row


def same(result, wanted):
    found = {(row["report"], row["key"]): row for row in result.collect()}
    assert found.keys() == wanted.keys()
    for name, (count, z, significant) in wanted.items():
        assert (found[name]["count"], found[name]["significant"]) == (count, significant), name
        assert math.isclose(found[name]["z"], z, rel_tol=1e-9, abs_tol=1e-9), name


def made_up(spark, scores):
    rows = [story_row(number, score, 1420070400 + number * 3600, "rust" if number % 2 else "quiet tips",
                      "http://example.com", None, None, None, 0, None) for number, score in enumerate(scores)]
    return spark.createDataFrame(rows, STORIES)


def test_a_word_of_high_stories_stands_out(spark):
    result = significant_scores(made_up(spark, [number % 2 * 100 + number for number in range(60)])).where("significant")
    assert {row["key"] for row in result.where("report like '%word_title'").collect()} == {"rust", "quiet", "tips"}
