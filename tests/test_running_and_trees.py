"""Numbers within large groups, and reading order, against plain Python over made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.operators.running import PART, in_ranges, number_within, total_before
from threadlens.plans.threads import thread_reading_order
from threadlens.plans.trends import commenter_sessions, repost_scores
from threadlens.plans.users import weighted_rank
from tests.fixtures import story_row
from threadlens.schemas import COMMENTS, STORIES


@pytest.fixture
def many_parts(spark):
    """Keep range partitions apart, as they are on large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_large_group_is_numbered_by_many_tasks(spark, many_parts):
    draw = random.Random(1)
    rows = [(key, at, draw.randint(-5, 9)) for at in range(3000)
            for key in [draw.choice(["hot", "hot", "hot", "hot", f"k{at % 50}", None])]]
    frame = spark.createDataFrame(rows, "key string, at long, value long")
    parts = in_ranges(frame, ["key"], [F.asc("at")]).where("key = 'hot'").select(PART).distinct().count()
    assert parts >= 4
    totals, numbers, expected = {}, {}, {}
    for key, at, value in rows:
        expected[key, at] = (totals.get(key, 0), numbers.get(key, 0) + 1)
        totals[key], numbers[key] = totals.get(key, 0) + value, numbers.get(key, 0) + 1
    summed = total_before(frame, ["key"], [F.asc("at")], "value", "before")
    got = number_within(summed, ["key"], [F.asc("at")])
    assert got.columns == ["key", "at", "value", "before", "number"]
    assert {(row["key"], row["at"]): (row["before"], row["number"]) for row in got.collect()} == expected


def test_hot_link_and_busy_commenter_across_parts(spark, many_parts):
    stories = [story_row(i, i % 7, 1000 - i // 2, "Title", f"http{'s' * (i % 2)}://{'www.' * (i % 3 == 0)}a.example/x", "",
                         None, None, 0, "ann") for i in range(600)]
    stories += [story_row(1000 + i, 5, 10, "Title", f"http://b.example/{i}", "", None, None, 0, "bob") for i in range(200)]
    got = {row["posting"]: (row["count"], row["max"]) for row in
           repost_scores(spark.createDataFrame(stories, STORIES)).collect()}
    ordered = sorted(stories[:600], key=lambda row: (row[3], row[0]))
    assert got == {place + 1: (1, row[2]) for place, row in enumerate(ordered)}

    # One person who writes all day, with pauses; others write once.
    draw = random.Random(3)
    times = np.cumsum([draw.choice([0, 5, 900, 3599, 3600, 9000]) for _ in range(1500)]).tolist()
    comments = [(i, "eve", 0, at, None, "x", 1, None, None, "eve") for i, at in enumerate(times)]
    comments += [(9000 + i, "z", 0, i, None, "x", 1, None, None, f"user {i}") for i in range(300)]
    expected = []
    for at in times:
        if expected and at - expected[-1][1] < 3600:
            expected[-1][1:] = [at, expected[-1][2] + 1]
        else:
            expected.append([at, at, 1])
    bursts = commenter_sessions(spark.createDataFrame(comments, COMMENTS)).collect()
    assert len(bursts) == len(expected) + 300
    assert sorted([row["started"], row["ended"], row["comments"]] for row in bursts
                  if row["commenter"] == "eve") == expected


def walk(children, node):
    """Everything below ``node`` in reading order, without recursion, as chains may be deep."""
    order, waiting = [], list(reversed(children.get(node, [])))
    while waiting:
        current = waiting.pop()
        order.append(current)
        waiting.extend(reversed(children.get(current, [])))
    return order


def test_reading_order_of_deep_wide_and_broken_threads(spark, many_parts):
    draw = random.Random(8)
    links = {100 + i: 100 + i - 1 if i else 1 for i in range(150)}          # one deep chain
    links |= {1000 + i: 2 for i in range(900)}                              # one very wide story
    links |= {3000 + i: draw.choice([3, 1000, *range(3000, 3000 + i)]) for i in range(500)}
    links |= {5000: 5001, 5001: 5000, 5002: None, 5003: 77777, 5004: 5003}  # nothing leads to a story
    ranking = {i: draw.choice([None, 0, 1, 2, 2, 3]) for i in links}
    rows = [(i, None, ranking[i], None, None, None, parent, None, i % 2 == 0, f"by {i}") for i, parent in links.items()]
    comments = spark.createDataFrame(rows + rows[:40], COMMENTS)
    stories = spark.createDataFrame([story_row(i, 1, 1, "T", None, "x", None, None, 0, "a") for i in (1, 2, 3, 4)], STORIES)
    children = {}
    for i in sorted(links, key=lambda i: (ranking[i] is None, ranking[i] or 0, i)):
        children.setdefault(links[i], []).append(i)
    expected = {i: (story, place) for story in (1, 2, 3, 4) for place, i in enumerate(walk(children, story), 1)}
    got = {row["id"]: (row["root_id"], row["position"]) for row in thread_reading_order(comments, stories).collect()}
    assert got == expected
    assert thread_reading_order(comments.limit(0), stories).collect() == []


@pytest.mark.parametrize("answering", [1.0, 0.5])
def test_influence_solves_the_linear_system(spark, answering):
    draw = np.random.default_rng(2)
    size = 60
    weights = np.where(draw.random((size, size)) < 0.06, draw.integers(1, 9, (size, size)), 0)
    weights[:, 0] += 3                         # everyone answers one user
    weights[50:52, :] = 0
    weights[50, 51] = weights[51, 50] = 1      # two who only answer each other
    np.fill_diagonal(weights, 0)
    weights[draw.random(size) > answering] = 0
    total = weights.sum(axis=1)
    moves = np.where(total[:, None] > 0, weights / np.maximum(total, 1)[:, None], 1 / size)
    expected = np.linalg.solve(np.eye(size) - 0.85 * moves.T, np.full(size, 0.15 / size))
    users = spark.createDataFrame([(str(i),) for i in range(size)], "author string")
    links = spark.createDataFrame([(str(a), str(u), int(weights[a, u])) for a, u in zip(*weights.nonzero())],
                                  "source string, target string, weight long")
    got = {int(row["author"]): row["influence"] for row in weighted_rank(users, links).collect()}
    assert sum(got.values()) == pytest.approx(1, rel=1e-12)
    assert [got[i] for i in range(size)] == pytest.approx(expected.tolist(), rel=1e-9)
    assert weighted_rank(users.limit(0), links.limit(0)).collect() == []
