"""Effects equal the solved linear system."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from threadlens import jobs
from threadlens.operators.cleaning import clean_stories
from threadlens.plans.effects import score_effects
from threadlens.plans.foundations import story_calendar, story_domains, story_tokens
from threadlens.functions.text import default_stop_words
from threadlens.schemas import STORIES
from tests.conftest import data_root
from tests.fixtures import golden_stories


def solved(stories, penalty=10.0):
    """Multiplier and number of stories of each feature, from the whole matrix."""
    rows = clean_stories(stories, ["score", "time", "author"]).where("score is not null and time is not null").collect()
    found = {row["id"]: set() for row in rows}
    parts = [(row["id"], "author", row["author"]) for row in rows if row["author"] is not None]
    parts += [(row["id"], "domain", row["domain"]) for row in story_domains(stories).collect()]
    for row in story_calendar(stories).collect():
        parts += [(row["id"], "year", str(row["year"])), (row["id"], "hour", str(row["hour"]))]
    for row in story_tokens(stories).where("field = 'title'").collect():
        parts += [(row["id"], "word", word) for word in set(row["tokens"]) - set(default_stop_words())]
    for story, factor, level in parts:
        if story in found:
            found[story].add((factor, level))
    names = sorted(set().union(*found.values()))
    if not names:
        return {}
    at = {name: place for place, name in enumerate(names)}
    matrix = np.zeros((len(rows), len(names) + 1))
    matrix[:, -1] = 1
    for line, row in enumerate(rows):
        matrix[line, [at[name] for name in found[row["id"]]]] = 1
    value = np.log1p([max(row["score"], 0) for row in rows])
    effects = np.linalg.solve(matrix.T @ matrix + np.diag([penalty] * len(names) + [0]), matrix.T @ value)
    return {name: (math.exp(effects[place]), int(matrix[:, place].sum())) for name, place in at.items()}


def same(result, wanted):
    found = {(row["factor"], row["level"]): row for row in result.collect()}
    assert found.keys() == wanted.keys()
    for name, (multiplier, stories) in wanted.items():
        assert found[name]["stories"] == stories
        assert math.isclose(found[name]["multiplier"], multiplier, rel_tol=1e-8), name


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_effects_equal_the_solved_system(spark, folder):
    path = os.path.join(data_root(), folder)
    same(jobs.score_effects(spark, path), solved(jobs.read_stories(spark, path)))


def test_few_stories(spark):
    stories = golden_stories(spark)
    same(score_effects(stories), solved(stories))
    same(score_effects(stories.where("id = 1")), solved(stories.where("id = 1")))
    assert score_effects(spark.createDataFrame([], STORIES)).collect() == []
