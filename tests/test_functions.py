"""Edge cases of the column functions and row filters, checked on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadlens.functions.buckets import score_bucket
from threadlens.functions.links import domain, keep_http_links
from threadlens.functions.text import default_stop_words, tokens, trigrams
from threadlens.operators.cleaning import clean_stories, keep_nonempty
from threadlens.operators.sampling import hash32
from threadlens.plans.foundations import story_comment_pairs
from tests.fixtures import golden_comments, golden_stories


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@pytest.mark.parametrize("text, expected", [
    ("Café2go snake_case", ["café", "go", "snake_case"]),
    ("It&#x27;s <p>C++ 11", ["it", "x", "s", "p", "c"]),
    ("Straße", ["straße"]),
    ("x² ½ Ⅷ ٣", ["x²", "½", "ⅷ"]),
    ("cafés", ["cafe", "s"]),
    ("123 !", []),
    ("İx ΟΔΟΣ", ["i̇x", "οδος"]),
    ("", []),
    (" ", []),
    ("None", ["none"]),
])
def test_tokens(spark, text, expected):
    got = one_column(spark, [text]).select(tokens("v").alias("t")).first()["t"]
    assert got == expected


def test_null_text_gives_null_tokens(spark):
    assert one_column(spark, [None]).select(tokens("v").alias("t")).first()["t"] is None


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 7])
def test_trigram_count_is_n_minus_two(spark, n):
    words = " ".join(f"w{chr(97 + i)}" for i in range(n))
    got = one_column(spark, [words]).select(trigrams(tokens("v")).alias("g")).first()["g"]
    assert len(got) == max(n - 2, 0)
    if n >= 3:
        assert got[0] == "wa wb wc"


@pytest.mark.parametrize("url, expected", [
    ("https://www.example.com/a", "example.com"),
    ("http://example.com:80?q", "example.com"),
    ("http://a.com#x", "a.com#x"),
    ("http://user:pw@h.com", "user"),
    ("http://WWW.A.com", "WWW.A.com"),
    ("http://www2.a.com", "www2.a.com"),
    ("httpbin.org/x", "httpbin.org"),
    ("http://", "http"),
    ("https://www.", "www."),
    ("http://a.com\nb", "a.com"),
])
def test_domains(spark, url, expected):
    assert one_column(spark, [url]).select(domain("v").alias("d")).first()["d"] == expected


def test_non_http_links_are_dropped(spark):
    df = one_column(spark, ["HTTP://a.com", "ftp://a.com", "", None, " https://a.com", "http://ok"])
    assert [r["v"] for r in keep_http_links(df, "v").collect()] == ["http://ok"]


def test_score_bucket_edges(spark):
    edges = [10, 25, 50, 100, 250, 500, 1000, 2500, 5000]
    labels = ["under_10", "10_25", "25_50", "50_100", "100_250", "250_500", "500_1000",
              "1000_2500", "2500_5000", "over_5000"]
    values = [-5, 0] + [e - 1 for e in edges] + edges + [None]
    got = {r["v"]: r["b"] for r in one_column(spark, values, "long")
           .select("v", score_bucket("v").alias("b")).collect()}
    assert got[-5] == got[0] == "under_10"
    for i, e in enumerate(edges):
        assert got[e - 1] == labels[i] and got[e] == labels[i + 1]
    assert got[None] is None


def test_contentless_truth_table(spark):
    # url, text -> kept?
    cases = [("NONE", "None", False), ("NONE", None, False), ("NONE", "x", True), ("NONE", "", True),
             (None, "None", False), (None, None, False), (None, "", True),
             ("None", "None", True), ("", None, True), ("http://a", None, True)]
    rows = [(i, "t", u, x) for i, (u, x, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "id long, title string, url string, text string").withColumn(
        "dead", F.lit(None).cast("boolean"))
    kept = {r["id"] for r in clean_stories(df).collect()}
    assert kept == {i for i, (_, _, k) in enumerate(cases) if k}


def test_titles_and_dead_flags(spark):
    rows = [(1, "None", None), (2, None, None), (3, "", None), (4, "none", None), (5, " None", None),
            (6, "t", True), (7, "t", False), (8, "t", None), (8, "t", None)]
    df = spark.createDataFrame(rows, "id long, title string, dead boolean").withColumns(
        {"url": F.lit("http://a"), "text": F.lit(None).cast("string")})
    assert sorted(r["id"] for r in clean_stories(df).collect()) == [3, 4, 5, 7, 8]


def test_keep_nonempty_does_not_trim(spark):
    df = one_column(spark, ["", " ", None, "a"])
    assert sorted(r["v"] for r in keep_nonempty(df, "v").collect()) == [" ", "a"]


def test_pairs_suffix_colliding_columns(spark):
    pairs = story_comment_pairs(golden_stories(spark), golden_comments(spark))
    assert pairs.columns[12:] == ["id_1", "by_1", "ranking", "time_1", "time_ts_1", "text_1",
                                  "parent", "deleted_1", "dead_1", "author_1"]
    got = sorted((r["id"], r["id_1"]) for r in pairs.collect())
    assert got == [(1, 101), (1, 102), (2, 103), (3, 104), (3, 105)]


def test_hash_rule_example(spark):
    row = spark.range(1).select(hash32(F.lit(1), "s").alias("h")).first()
    assert row["h"] == 3073675261


def test_stop_words_are_exact_and_case_sensitive():
    words = set(default_stop_words())
    assert len(words) == 499 and len(default_stop_words()) == 500
    assert {"the", "hot", "I", "don't", "TRUE"} <= words
    assert "i" not in words and "true" not in words


@pytest.mark.parametrize("text", [
    "a b c d", "  Rust, rust! spark tips ", "x", "ab cd", "It&#x27;s <p>C++ 11 and more", "",
    "İx ΟΔΟΣ café2go naïve 12 x² y",
])
def test_text_trigrams_equal_token_runs(spark, text):
    from threadlens.functions.text import text_trigrams
    row = one_column(spark, [text]).select(text_trigrams("v").alias("a"),
                                           trigrams(tokens("v")).alias("b")).first()
    assert row["a"] == row["b"]
