"""The score reports: how story score varies with words, phrases, domains, authors and time.

Each report is declared once as a :class:`Report`: how to turn prepared rows
into observations ``(key columns..., value)``, the folder it is saved under,
and its order.  The same declaration serves a single report over the
warehouse tables and the whole suites over extract files.

Statistics are mean, population variance, max, min and count of ``value``.
Word reports count each distinct word once per row; trigram reports count
every occurrence.  A report's plan is: scan, filter, project, generate,
partial aggregate, one exchange on the key, final aggregate, sort.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.buckets import score_bucket
from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain, keep_http_links
from threadlens.functions.text import default_stop_words, text_trigrams, tokens
from threadlens.operators.cleaning import clean_comments, clean_stories, keep_nonempty
from threadlens.operators.stats import group_mean, group_stats, order_by_count, order_by_mean
from threadlens.plans.foundations import story_comment_pairs

_INT = T.IntegerType()
_STR = T.StringType()


@dataclass(frozen=True)
class Report:
    """A score report: observations, key columns, saved folder and order."""

    name: str
    folder: str
    keys: tuple[tuple[str, T.DataType], ...]
    observe: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    by_count: bool = False

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]

    def compute(self, rows: DataFrame) -> DataFrame:
        """The report over prepared rows, ordered."""
        stats = group_stats(self.observe(rows), self.key_names, "value")
        return self.order(stats)

    def from_stories(self, stories: DataFrame) -> DataFrame:
        """The report over the clean stories of a raw stories table."""
        return self.compute(clean_stories(stories, self.columns))

    def from_tables(self, stories: DataFrame, comments: DataFrame) -> DataFrame:
        """The report over the story-comment pairs of raw stories and comments tables."""
        story_cols = [c for c in self.columns if not c.endswith("_1")]
        comment_cols = [c[:-2] for c in self.columns if c.endswith("_1")]
        return self.compute(story_comment_pairs(stories, comments, story_cols, comment_cols))

    def order(self, report: DataFrame, tasks: int | None = None) -> DataFrame:
        if self.by_count:
            return order_by_count(report, self.key_names, tasks)
        return order_by_mean(report, self.key_names, tasks)

    def key_text(self) -> Column:
        """The key rendered as one string (year and month as ``YYYY-M``)."""
        if len(self.keys) == 1:
            return F.col(self.keys[0][0]).cast("string")
        return F.concat_ws("-", *[F.col(k).cast("string") for k, _ in self.keys])

    def key_from_text(self, column: str = "key") -> list[Column]:
        """Typed key columns parsed back from :meth:`key_text`."""
        if len(self.keys) == 1:
            name, kind = self.keys[0]
            return [F.col(column).cast(kind).alias(name)]
        parts = [F.regexp_extract(column, r"^(-?[0-9]+)-([0-9]+)$", i + 1) for i in range(len(self.keys))]
        return [F.when(part != "", part).cast(kind).alias(name) for part, (name, kind) in zip(parts, self.keys)]


# ---------------------------------------------------------------- observations


def _score(df: DataFrame, measure: str = "score") -> Column:
    return F.col(measure).alias("value")


def _word_observations(text_col: str, skip_empty: bool) -> Callable[[DataFrame], DataFrame]:
    def observe(rows: DataFrame) -> DataFrame:
        src = keep_nonempty(rows, text_col) if skip_empty else rows
        src = src.where(F.col("score").isNotNull())
        words = src.select(F.explode_outer(F.array_distinct(tokens(text_col))).alias("word"),
                           _score(src))
        return words.where(F.col("word").isNotNull() & ~F.col("word").isin(list(default_stop_words())))
    return observe


def _trigram_observations(text_col: str, skip_empty: bool) -> Callable[[DataFrame], DataFrame]:
    def observe(rows: DataFrame) -> DataFrame:
        src = keep_nonempty(rows, text_col) if skip_empty else rows
        src = src.where(F.col("score").isNotNull())
        return src.select(F.explode(text_trigrams(text_col)).alias("trigram"), _score(src))
    return observe


def _bucket_observations(rows: DataFrame) -> DataFrame:
    return rows.select(score_bucket("score").alias("score_bucket"),
                       F.col("descendants").alias("value"))


def _domain_observations(rows: DataFrame) -> DataFrame:
    return keep_http_links(rows).select(domain("url").alias("domain"), _score(rows))


def _author_observations(rows: DataFrame) -> DataFrame:
    return rows.select("author", _score(rows))


def _calendar_observations(*parts: str, zone: str = "UTC") -> Callable[[DataFrame], DataFrame]:
    def observe(rows: DataFrame) -> DataFrame:
        cal = calendar_parts("time", zone)
        return rows.where(F.col("time").isNotNull()).select(
            *[cal[p].alias(p) for p in parts], _score(rows))
    return observe


def _commenter_observations(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("author_1").alias("commenter"), _score(pairs))


# --------------------------------------------------------------------- reports

_TRIGRAM = (("trigram", _STR),)
_WORD = (("word", _STR),)

TEXT_TRIGRAMS = Report(
    "text_trigram_scores", "content/trigrams/scores_by_text_trigrams", _TRIGRAM,
    _trigram_observations("text", True), columns=("text", "score"), by_count=True)
TITLE_TRIGRAMS = Report(
    "title_trigram_scores", "content/trigrams/scores_by_title_trigrams", _TRIGRAM,
    _trigram_observations("title", False), columns=("title", "score"), by_count=True)
TEXT_WORDS = Report(
    "text_word_scores", "content/word/scores_by_word_text", _WORD,
    _word_observations("text", True), columns=("text", "score"))
TITLE_WORDS = Report(
    "title_word_scores", "content/word/scores_by_word_title", _WORD,
    _word_observations("title", False), columns=("title", "score"))
COMMENTS_BY_BUCKET = Report(
    "comments_by_score_bucket", "story/comments_by_score_bucket", (("score_bucket", _STR),),
    _bucket_observations, columns=("score", "descendants"))
DOMAINS = Report(
    "domain_scores", "story/scores_by_domain", (("domain", _STR),),
    _domain_observations, columns=("url", "score"))
AUTHORS = Report(
    "author_scores", "story/scores_by_author", (("author", _STR),),
    _author_observations, columns=("author", "score"))
YEAR_MONTH = Report(
    "year_month_scores", "time/scores_by_year_month", (("year", _INT), ("month", _INT)),
    _calendar_observations("year", "month"), columns=("time", "score"))
YEARS = Report(
    "year_scores", "time/scores_by_year", (("year", _INT),),
    _calendar_observations("year"), columns=("time", "score"))
MONTHS = Report(
    "month_scores", "time/scores_by_month", (("month", _INT),),
    _calendar_observations("month"), columns=("time", "score"))
DAYS = Report(
    "day_scores", "time/scores_by_day", (("day", _INT),),
    _calendar_observations("day"), columns=("time", "score"))
HOURS = Report(
    "hour_scores", "time/scores_by_hour", (("hour", _INT),),
    _calendar_observations("hour"), columns=("time", "score"))
COMMENTERS = Report(
    "commenter_scores", "comments/scores_by_author", (("commenter", _STR),),
    _commenter_observations, columns=("score", "author_1"))
COMMENT_WORDS = Report(
    "comment_word_scores", "content/word/scores_by_word_comment", _WORD,
    _word_observations("text_1", True), columns=("score", "text_1"))
COMMENT_TRIGRAMS = Report(
    "comment_trigram_scores", "content/trigrams/scores_by_comment_trigrams", _TRIGRAM,
    _trigram_observations("text_1", True), columns=("score", "text_1"), by_count=True)

# The story reports in the order the story analysis job produces them.
STORY_REPORTS = (TEXT_TRIGRAMS, TITLE_TRIGRAMS, TEXT_WORDS, TITLE_WORDS, COMMENTS_BY_BUCKET,
                 DOMAINS, AUTHORS, YEAR_MONTH, YEARS, MONTHS, DAYS, HOURS)
# The reports on story-comment pairs.
PAIR_REPORTS = (COMMENTERS, COMMENT_WORDS, COMMENT_TRIGRAMS)


def _calendar_report(report: Report, stories: DataFrame, zone: str) -> DataFrame:
    if zone == "UTC":
        return report.from_stories(stories)
    keys = report.key_names
    custom = Report(report.name, report.folder, report.keys,
                    _calendar_observations(*keys, zone=zone), report.columns, report.by_count)
    return custom.from_stories(stories)


# Story reports over the warehouse tables (cleaning applied).

def text_trigram_scores(stories: DataFrame) -> DataFrame:
    return TEXT_TRIGRAMS.from_stories(stories)


def title_trigram_scores(stories: DataFrame) -> DataFrame:
    return TITLE_TRIGRAMS.from_stories(stories)


def text_word_scores(stories: DataFrame) -> DataFrame:
    return TEXT_WORDS.from_stories(stories)


def title_word_scores(stories: DataFrame) -> DataFrame:
    return TITLE_WORDS.from_stories(stories)


def comments_by_score_bucket(stories: DataFrame) -> DataFrame:
    return COMMENTS_BY_BUCKET.from_stories(stories)


def domain_scores(stories: DataFrame) -> DataFrame:
    return DOMAINS.from_stories(stories)


def author_scores(stories: DataFrame) -> DataFrame:
    return AUTHORS.from_stories(stories)


def year_month_scores(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    return _calendar_report(YEAR_MONTH, stories, zone)


def year_scores(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    return _calendar_report(YEARS, stories, zone)


def month_scores(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    return _calendar_report(MONTHS, stories, zone)


def day_scores(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    return _calendar_report(DAYS, stories, zone)


def hour_scores(stories: DataFrame, zone: str = "UTC") -> DataFrame:
    return _calendar_report(HOURS, stories, zone)


# Comment reports over the warehouse tables (pairs of clean stories and clean comments).

def comments_per_story(comments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Clean comments counted per parent (and ``by`` columns) before any join.

    The partial aggregate collapses a mega-thread to one row per task, so the
    join that follows is one row per story (and key) instead of per comment.
    """
    keys = ["parent", *(by or [])]
    return (clean_comments(comments, keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("comments")))


def commenter_scores(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Scores of the stories each commenter comments on, one observation per direct comment."""
    per = comments_per_story(comments, ["author"])
    story_rows = clean_stories(stories, ["score"])
    joined = story_rows.join(per, story_rows["id"] == per["parent"])
    obs = joined.select(F.col("author").alias("commenter"), F.col("score").alias("value"),
                        "comments")
    return COMMENTERS.order(group_stats(obs, ["commenter"], "value", weight="comments"))


def _weighted_by_story(per_story: DataFrame, stories: DataFrame, key: str) -> DataFrame:
    """Join (parent, key, comments) counts to clean stories: (key, score, comments)."""
    story_rows = clean_stories(stories, ["score"])
    joined = story_rows.join(per_story, story_rows["id"] == per_story["parent"])
    return joined.select(key, F.col("score").alias("value"), "comments")


def comment_words_per_story(comments: DataFrame) -> DataFrame:
    """(parent, word, comments): clean non-empty comments per story holding each non-stop word."""
    texts = clean_comments(comments, ["parent", "text"]).where(F.col("text") != "")
    words = texts.select("parent", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    words = words.where(~F.col("word").isin(list(default_stop_words())))
    return words.groupBy("parent", "word").agg(F.count(F.lit(1)).alias("comments"))


def comment_word_scores(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Scores of the stories on which each word is used in direct comments.

    Words are counted per story before the join: each comment contributes its
    distinct non-stop words only, so far fewer bytes cross the join than the
    comment text, and a mega-thread is one row per distinct word.
    """
    obs = _weighted_by_story(comment_words_per_story(comments), stories, "word")
    return COMMENT_WORDS.order(group_stats(obs, ["word"], "value", weight="comments"))


def comment_trigram_scores(stories: DataFrame, comments: DataFrame) -> DataFrame:
    """Scores of the stories on which each trigram is used in direct comments, by occurrence.

    Joined before exploding: trigram rows would outweigh the text they come
    from (every token starts, continues and ends a run), so counting them per
    story first would shuffle more, not less.
    """
    return COMMENT_TRIGRAMS.from_tables(stories, comments)


def hourly_mean_of_pairs(pairs: DataFrame, zone: str = "UTC") -> DataFrame:
    """``hour, mean`` of the story score by the story's posting hour, one observation per pair."""
    cal = calendar_parts("time", zone)
    obs = pairs.where(F.col("time").isNotNull()).select(cal["hour"].alias("hour"), "score")
    return order_by_mean(group_mean(obs, ["hour"], "score"), ["hour"])


def hourly_mean_score(stories: DataFrame, comments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mean story score by posting hour, each story weighted by its clean direct comments.

    Comments are counted per story first; each story then enters its hour with
    its comment count as weight.
    """
    per = comments_per_story(comments)
    story_rows = clean_stories(stories, ["score", "time"]).where(F.col("time").isNotNull())
    joined = story_rows.join(per, story_rows["id"] == per["parent"])
    obs = joined.select(calendar_parts("time", zone)["hour"].alias("hour"), "score", "comments")
    return order_by_mean(group_mean(obs, ["hour"], "score", weight="comments"), ["hour"])
