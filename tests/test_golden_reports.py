"""Reports over the hand-made forum, with values worked out by hand."""

from __future__ import annotations

import pytest

from threadlens.plans import reports
from tests.fixtures import golden_comments, golden_stories


def stats(mean, variance=0.0, mx=None, mn=None, count=1):
    return (pytest.approx(mean), pytest.approx(variance), mx if mx is not None else int(mean),
            mn if mn is not None else int(mean), count)


def rows_of(df, keys):
    return [tuple(r[k] for k in keys) + tuple(r[c] for c in ("mean", "variance", "max", "min", "count"))
            for r in df.collect()]


def check(df, keys, expected):
    got = rows_of(df, keys)
    assert len(got) == len(expected), got
    for row, (key, st) in zip(got, expected):
        key = key if isinstance(key, tuple) else (key,)
        assert row[:len(key)] == key, (row, key)
        assert row[len(key):] == st, (row, st)


@pytest.fixture(scope="module")
def forum(spark):
    return golden_stories(spark), golden_comments(spark)


def test_title_words(forum):
    s, _ = forum
    check(reports.title_word_scores(s), ["word"], [
        ("don", stats(5000)), ("i", stats(5000)), ("t", stats(5000)),
        ("rust", stats(20, 100, 30, 10, 2)), ("spark", stats(20, 100, 30, 10, 2)),
        ("tips", stats(20, 100, 30, 10, 2)), ("café", stats(9)),
    ])


def test_title_trigrams_ordered_by_count(forum):
    s, _ = forum
    check(reports.title_trigram_scores(s), ["trigram"], [
        ("rust spark tips", stats(20, 100, 30, 10, 2)), ("i don t", stats(5000)),
        ("rust rust spark", stats(30)), ("the café go", stats(9)),
    ])


def test_text_reports(forum):
    s, _ = forum
    check(reports.text_trigram_scores(s), ["trigram"], [("ha ha ha", stats(5000, 0, 5000, 5000, 2))])
    check(reports.text_word_scores(s), ["word"], [("ha", stats(5000)), ("none", stats(9))])


def test_bucket_domain_author(forum):
    s, _ = forum
    check(reports.comments_by_score_bucket(s), ["score_bucket"], [
        ("over_5000", stats(9)), ("10_25", stats(4)), ("25_50", stats(2)), ("under_10", stats(0))])
    check(reports.domain_scores(s), ["domain"], [("example.com", stats(20, 100, 30, 10, 2))])
    check(reports.author_scores(s), ["author"], [
        ("bob", stats(5000)), ("ann", stats(20, 100, 30, 10, 2)), (None, stats(9))])


def test_calendar_reports(forum):
    s, _ = forum
    check(reports.year_month_scores(s), ["year", "month"], [
        ((2016, 2), stats(5000)), ((2015, 1), stats(20, 100, 30, 10, 2)), ((2015, 12), stats(9))])
    check(reports.year_scores(s), ["year"], [
        (2016, stats(5000)), (2015, stats(49 / 3, 842 / 9, 30, 9, 3))])
    check(reports.month_scores(s), ["month"], [
        (2, stats(5000)), (1, stats(20, 100, 30, 10, 2)), (12, stats(9))])
    check(reports.day_scores(s), ["day"], [
        (1, stats(1680, 16533800 / 3, 5000, 10, 3)), (31, stats(9))])
    check(reports.hour_scores(s), ["hour"], [
        (1, stats(2515, 6175225, 5000, 30, 2)), (0, stats(10)), (23, stats(9))])


def test_comment_reports(forum):
    s, c = forum
    check(reports.commenter_scores(s, c), ["commenter"], [
        ("dan", stats(5000, 0, 5000, 5000, 2)), ("cat", stats(50 / 3, 800 / 9, 30, 10, 3))])
    check(reports.comment_word_scores(s, c), ["word"], [
        ("nice", stats(50 / 3, 800 / 9, 30, 10, 3)), ("rust", stats(10, 0, 10, 10, 2)),
        ("tips", stats(10, 0, 10, 10, 2))])
    check(reports.comment_trigram_scores(s, c), ["trigram"], [
        ("nice rust tips", stats(10, 0, 10, 10, 2))])


def test_hourly_mean_weights_stories_by_comments(forum):
    s, c = forum
    got = [(r["hour"], r["mean"]) for r in reports.hourly_mean_score(s, c).collect()]
    assert got == [(1, pytest.approx(10030 / 3)), (0, pytest.approx(10))]


def test_calendar_in_another_zone(forum):
    s, _ = forum
    # Stories 1 and 2 (2015-01-01 00:00 and 01:00 UTC) fall on 2014-12-31 in New York.
    years = {r["year"]: r["count"] for r in reports.year_scores(s, zone="America/New_York").collect()}
    assert years == {2014: 2, 2015: 1, 2016: 1}
