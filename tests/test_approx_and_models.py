"""Approximate answers within their stated bounds, and held-out quality of the title models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from threadlens.functions.calendar import calendar_parts
from threadlens.operators.cleaning import clean_comments, clean_stories
from threadlens.operators.sampling import passes
from threadlens.plans import approx, learning
from threadlens.plans.foundations import story_domains
from threadlens.sources.tables import read_comments, read_stories
from tests.conftest import data_root


@pytest.fixture(scope="module")
def big(spark):
    d = os.path.join(data_root(), "sf0.1")
    return read_stories(spark, d), read_comments(spark, d)


def test_monthly_active_users_within_bounds(big):
    stories, comments = big
    got = {(r["year"], r["month"]): r["users"]
           for r in approx.approx_monthly_active_users(stories, comments).collect()}
    items = (clean_stories(stories, ["author", "time"]).select("author", "time")
             .unionByName(clean_comments(comments, ["author", "time"]).select("author", "time"))
             .where(F.col("time").isNotNull()))
    cal = calendar_parts("time")
    exact = {(r["year"], r["month"]): r["n"] for r in items.groupBy(
        cal["year"].alias("year"), cal["month"].alias("month")).agg(
        F.countDistinct("author").alias("n")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_domain_quantiles_rank_bound(big):
    stories, _ = big
    got = {r["domain"]: r for r in approx.approx_domain_score_quantiles(stories).collect()}
    scores = (story_domains(stories).join(clean_stories(stories, ["score"]), "id")
              .where(F.col("score").isNotNull()).groupBy("domain")
              .agg(F.sort_array(F.collect_list("score")).alias("s")).collect())
    assert len(got) == len(scores)
    for row in scores:
        values, n, r = row["s"], len(row["s"]), got[row["domain"]]
        assert r["stories"] == n
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_title_words_threshold_and_counts(big):
    stories, _ = big
    got = {r["word"]: r["approx_count"] for r in approx.approx_top_title_words(stories).collect()}
    clean = clean_stories(stories, ["title"])
    n = clean.count()
    from threadlens.functions.text import default_stop_words, tokens
    exact = {r["word"]: r["c"] for r in clean.select(F.explode(F.array_distinct(tokens("title"))).alias("word"))
             .where(~F.col("word").isin(list(default_stop_words()))).groupBy("word")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    for word, c in exact.items():
        if c >= 0.002 * n:
            assert word in got
        if c < 0.001 * n:
            assert word not in got
    for word, c in got.items():
        assert abs(c - exact[word]) <= 0.0005 * n


def auc(pairs):
    ranked = sorted(pairs)
    pos = sum(1 for _, y in ranked if y)
    neg = len(ranked) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        rank_sum += (i + j + 1) / 2 * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_classifier_auc(big):
    stories, _ = big
    probs = learning.high_score_title_classifier(stories)
    labels = clean_stories(stories, ["score"]).where(F.col("score").isNotNull())
    rows = probs.join(labels, "id").collect()
    pairs = [(r["probability"], r["score"] >= 100) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert sum(y for _, y in pairs) >= 50 and sum(not y for _, y in pairs) >= 50
    assert auc(pairs) >= 0.65


def test_regression_beats_the_mean(big):
    stories, _ = big
    preds = learning.title_score_regression(stories)
    labels = (clean_stories(stories, ["score"]).where(F.col("score").isNotNull())
              .withColumn("y", F.log1p(F.greatest("score", F.lit(0)).cast("double"))))
    train_mean = labels.where(~passes("id", 0.2, "holdout")).agg(F.avg("y")).first()[0]
    rows = preds.join(labels, "id").collect()
    assert len(rows) >= 1000
    mse = sum((r["prediction"] - r["y"]) ** 2 for r in rows) / len(rows)
    base = sum((train_mean - r["y"]) ** 2 for r in rows) / len(rows)
    assert mse <= 0.97 * base


def test_equal_token_bags_get_equal_predictions(spark):
    # Made-up titles: the first two hold the same words in a different order.
    rows = [(i, t, s) for i, (t, s) in enumerate(
        [("Rust tips for Spark", 5), ("spark TIPS rust for", 5), ("other words", 300)] * 40)]
    df = spark.createDataFrame(rows, "id long, title string, score long").withColumns({
        "url": F.lit("http://a"), "text": F.lit(None).cast("string"),
        "dead": F.lit(None).cast("boolean")})
    preds = {r["id"]: r["prediction"] for r in learning.title_score_regression(df).collect()}
    by_title = {}
    for i, t, _ in rows:
        if i in preds:
            by_title.setdefault(frozenset(t.lower().split()), set()).add(round(preds[i], 9))
    assert all(len(v) == 1 for v in by_title.values())


def test_topics_follow_separate_vocabularies(spark):
    """Made-up stories from three vocabularies, and one without any word."""
    themes = ["kernel scheduler thread mutex", "oven flour yeast bread", "orbit rocket lunar probe"]
    rows = [(number, " ".join(themes[number % 3].split()[:3 + number // 3 % 2]), "body" if number else None)
            for number in range(1, 61)] + [(99, "", "")]
    stories = spark.createDataFrame(
        [(number, title, "http://a.example", text, None, None) for number, title, text in rows],
        "id long, title string, url string, text string, dead boolean, deleted boolean")
    topic = {row["id"]: row["topic"] for row in learning.title_topic_clusters(stories, topics=3).collect()}
    assert topic.pop(99) is None
    assert len(topic) == 60
    found = [{topic[number] for number in topic if number % 3 == theme} for theme in range(3)]
    assert [len(each) for each in found] == [1, 1, 1]
    assert len(set.union(*found)) == 3
