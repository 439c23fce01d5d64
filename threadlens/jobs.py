"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``stories.parquet``,
``comments.parquet``, ``story_lines.parquet``, ``pair_lines.parquet``).  Each
job reads what it needs with declared schemas, runs its plan, saves output
where the job is defined to save it (under the session's output root, see
:mod:`threadlens.session`) and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens import streaming
from threadlens.operators.cleaning import clean_comments as _clean_comments
from threadlens.operators.cleaning import clean_stories as _clean_stories
from threadlens.plans import approx, audits, effects, extracts, foundations, learning, refresh, reports
from threadlens.plans import significance, suites, threads, trends, users
from threadlens.plans.reports import Report
from threadlens.schemas import PAIR_EXTRACT, STORIES
from threadlens.session import dealt_to, join_path, lasting_folder, materialized, report_folder, report_format
from threadlens.session import text_tasks
from threadlens.sources.extracts import load_pair_extract as load_pair_lines
from threadlens.sources.extracts import load_story_extract as load_story_lines
from threadlens.sources.extracts import quarantine_extract_lines as quarantine_lines
from threadlens.sources.extracts import read_jsonl
from threadlens.sources.sinks import next_version, read_report, write_jsonl, write_jsonl_batches, write_report
from threadlens.sources.tables import NEEDED, read_comments, read_lines, read_stories, scan_table, table_path
from threadlens.streaming.jobs import as_glob


FILES_PER_STEP = 256
"""Most files of a stream that one micro-batch takes in."""


def _saved(spark: SparkSession, report: Report, result: DataFrame, tasks: int | None = None) -> DataFrame:
    """Save an ordered report in its own folder and return it as read back.

    ``tasks`` is for reports that grow with the text: how many tasks compute and sort them.
    """
    fmt = report_format(spark)
    root = report_folder(spark, report.name)
    with dealt_to(spark, tasks or 1):
        path = write_report(result, root, report.folder, fmt)
    return report.order(read_report(spark, path, result.schema, fmt), tasks)


def _forum_text_tasks(stories: DataFrame, comments: DataFrame) -> int:
    return text_tasks(stories, "title", "text") + text_tasks(comments, "text")


# ------------------------------------------------------------ derived tables

def clean_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories a report may use: not dead, titled, with a link or body; each id once."""
    return _clean_stories(read_stories(spark, data_dir))


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments a report may use: not dead, text other than the placeholder; each id once."""
    return _clean_comments(read_comments(spark, data_dir))


def story_comment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean story joined with each of its clean direct comments."""
    return foundations.story_comment_pairs(read_stories(spark, data_dir),
                                           read_comments(spark, data_dir))


def comments_on_clean_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments replying directly to a clean story."""
    return foundations.comments_on_clean_stories(read_stories(spark, data_dir),
                                                 read_comments(spark, data_dir))


def forum_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stories and clean comments on them as one item table."""
    return foundations.forum_items(read_stories(spark, data_dir), read_comments(spark, data_dir))


def story_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each clean story's title and text."""
    return foundations.story_tokens(read_stories(spark, data_dir))


def story_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link domain of each clean story with an http(s) url."""
    return foundations.story_domains(read_stories(spark, data_dir))


def story_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score range label of each clean story."""
    return foundations.story_score_buckets(read_stories(spark, data_dir))


def story_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts (UTC) of each clean story's posting time."""
    return foundations.story_calendar(read_stories(spark, data_dir))


# ------------------------------------------------------------- saved reports

def _story_report(spark: SparkSession, data_dir: str, report: Report) -> DataFrame:
    return _saved(spark, report, report.from_stories(read_stories(spark, data_dir)))


def text_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per three-word phrase of story bodies, most frequent first."""
    stories = read_stories(spark, data_dir)
    return _saved(spark, reports.TEXT_TRIGRAMS, reports.text_trigram_scores(stories), text_tasks(stories, "text"))


def title_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per three-word phrase of story titles, most frequent first."""
    stories = read_stories(spark, data_dir)
    return _saved(spark, reports.TITLE_TRIGRAMS, reports.title_trigram_scores(stories), text_tasks(stories, "title"))


def text_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per distinct non-stop word of story bodies."""
    return _story_report(spark, data_dir, reports.TEXT_WORDS)


def title_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title words go with high scores: statistics per distinct non-stop title word."""
    return _story_report(spark, data_dir, reports.TITLE_WORDS)


def comments_by_score_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stored comment counts vary with story score range."""
    return _story_report(spark, data_dir, reports.COMMENTS_BY_BUCKET)


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per link domain."""
    return _story_report(spark, data_dir, reports.DOMAINS)


def author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per story author."""
    return _story_report(spark, data_dir, reports.AUTHORS)


def year_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per calendar year and month of posting."""
    return _story_report(spark, data_dir, reports.YEAR_MONTH)


def year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per calendar year of posting."""
    return _story_report(spark, data_dir, reports.YEARS)


def month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per month of the year, pooled over years."""
    return _story_report(spark, data_dir, reports.MONTHS)


def day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per day of the month of posting."""
    return _story_report(spark, data_dir, reports.DAYS)


def hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per hour of the day of posting."""
    return _story_report(spark, data_dir, reports.HOURS)


def commenter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stories each commenter comments on, one observation per comment."""
    result = reports.commenter_scores(read_stories(spark, data_dir), read_comments(spark, data_dir))
    return _saved(spark, reports.COMMENTERS, result)


def comment_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stories on which each word is used in direct comments."""
    result = reports.comment_word_scores(read_stories(spark, data_dir),
                                         read_comments(spark, data_dir))
    return _saved(spark, reports.COMMENT_WORDS, result)


def comment_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the stories on which each phrase is used in direct comments."""
    comments = read_comments(spark, data_dir)
    result = reports.comment_trigram_scores(read_stories(spark, data_dir), comments)
    return _saved(spark, reports.COMMENT_TRIGRAMS, result, text_tasks(comments, "text"))


def hourly_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean story score by posting hour, weighted by clean direct comments."""
    return reports.hourly_mean_score(read_stories(spark, data_dir), read_comments(spark, data_dir))


# --------------------------------------------------------- samples, extracts

def _exported(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the current version of an extract and return them as read back."""
    path = write_jsonl(rows, next_version(spark, lasting_folder(spark, "extracts", name)))
    return read_jsonl(spark, path, rows.schema)


def sample_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 10% row sample of stories keyed on id."""
    return extracts.sample_stories(read_stories(spark, data_dir))


def sample_story_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 50% sample of story id blocks of 1000."""
    return extracts.sample_story_blocks(read_stories(spark, data_dir))


def extract_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export block- and row-sampled clean stories as JSON Lines."""
    return _exported(spark, "extract_stories", extracts.extract_stories(read_stories(spark, data_dir)))


def extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sampled story-comment pairs as JSON Lines."""
    rows = extracts.extract_pairs(read_stories(spark, data_dir), read_comments(spark, data_dir))
    return _exported(spark, "extract_pairs", rows)


def extract_pairs_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sampled pairs in numbered JSON Lines batches of exactly 5,000 rows."""
    rows = extracts.extract_pairs(read_stories(spark, data_dir), read_comments(spark, data_dir),
                                  block_fraction=0.2)
    folder = lasting_folder(spark, "extracts", "extract_pairs_batched")
    return write_jsonl_batches(rows, next_version(spark, folder), "id_1", 5000)


def extract_items_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sampled stories and comments on an independently sampled story set as items."""
    rows = extracts.extract_items_independent(read_stories(spark, data_dir),
                                              read_comments(spark, data_dir))
    return _exported(spark, "extract_items_independent", rows)


def extract_items_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sampled stories and the sampled comments on exactly those stories as items."""
    rows = extracts.extract_items_linked(read_stories(spark, data_dir),
                                         read_comments(spark, data_dir))
    return _exported(spark, "extract_items_linked", rows)


def preview_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-row look at the raw stories table."""
    return extracts.preview_stories(read_stories(spark, data_dir))


def preview_live_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1,000-row look at live, titled stories."""
    return extracts.preview_live_stories(read_stories(spark, data_dir))


# ------------------------------------------------------ extract files, suites

def load_story_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid story extract lines."""
    return load_story_lines(read_lines(spark, data_dir, "story_lines"))


def load_pair_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid pair export lines, with their batch number."""
    return load_pair_lines(read_lines(spark, data_dir, "pair_lines"))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid lines of both extract tables, verbatim."""
    return quarantine_lines(read_lines(spark, data_dir, "story_lines"),
                            read_lines(spark, data_dir, "pair_lines"))


def story_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the story extract and save all twelve story reports under the run's folder."""
    root, lines = report_folder(spark, "story_report_suite"), read_lines(spark, data_dir, "story_lines")
    with dealt_to(spark, text_tasks(lines, "line")):
        return suites.story_report_suite(lines, root, report_format(spark))


def comment_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pair export and save the three comment reports under the run's folder."""
    root, lines = report_folder(spark, "comment_report_suite"), read_lines(spark, data_dir, "pair_lines")
    with dealt_to(spark, text_tasks(lines, "line")):
        return suites.comment_report_suite(lines, root, report_format(spark))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen reports over the clean stories and their clean direct comments, saved."""
    stories, comments = read_stories(spark, data_dir), read_comments(spark, data_dir)
    story_rows = _clean_stories(stories, ["score", "time", "title", "url", "text", "descendants",
                                          "author"])
    pairs = foundations.story_comment_pairs(stories, comments, ["score"], ["author", "text"])
    with dealt_to(spark, _forum_text_tasks(stories, comments)):
        return suites.run_reports(story_rows, pairs, report_folder(spark, "run_reports"), report_format(spark))


def export_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all clean stories and their comments, then compute all fifteen reports from the files."""
    stories, comments = read_stories(spark, data_dir), read_comments(spark, data_dir)
    with dealt_to(spark, _forum_text_tasks(stories, comments)):
        return suites.export_and_report(stories, comments, lasting_folder(spark, "extracts", "export_and_report"),
                                        report_folder(spark, "export_and_report"), report_format(spark))


def extract_hourly_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean story score by posting hour over the pair export lines."""
    return suites.extract_hourly_mean_score(read_lines(spark, data_dir, "pair_lines"))


def score_growth_since_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score growth of each exported story between the extract and the stories table."""
    return suites.score_growth_since_extract(read_lines(spark, data_dir, "story_lines"),
                                             read_stories(spark, data_dir))


# ------------------------------------------------------------ more analyses

def word_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the score that goes with each title word changes from year to year."""
    return trends.word_year_scores(read_stories(spark, data_dir))


def domain_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per link domain and year."""
    return trends.domain_year_scores(read_stories(spark, data_dir))


def domain_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each domain's stories over the score ranges."""
    return trends.domain_score_buckets(read_stories(spark, data_dir))


def author_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per story author and link domain."""
    return trends.author_domain_scores(read_stories(spark, data_dir))


def commenter_author_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who comments directly on whose stories."""
    return trends.commenter_author_pairs(read_stories(spark, data_dir),
                                         read_comments(spark, data_dir))


def top_title_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used non-stop title words of each year."""
    return trends.top_title_words_per_year(read_stories(spark, data_dir))


def top_domains_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most linked domains of each calendar month."""
    return trends.top_domains_per_month(read_stories(spark, data_dir))


def all_text_trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per phrase over titles, bodies and direct comments together."""
    stories, comments = read_stories(spark, data_dir), read_comments(spark, data_dir)
    with dealt_to(spark, _forum_text_tasks(stories, comments)):
        return materialized(trends.all_text_trigram_scores(stories, comments))


def direct_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean story's clean direct comments next to its stored comment count."""
    return trends.direct_comment_counts(read_stories(spark, data_dir),
                                        read_comments(spark, data_dir))


def first_comment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast stories in each score range get their first direct comment."""
    return trends.first_comment_delay(read_stories(spark, data_dir),
                                      read_comments(spark, data_dir))


def date_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story count and score statistics per calendar date."""
    return trends.date_scores(read_stories(spark, data_dir))


def weekday_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per weekday and hour of posting."""
    return trends.weekday_hour_scores(read_stories(spark, data_dir))


# -------------------------------------------------------------- whole threads

def comment_root_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story at the root of every comment's thread, and its depth."""
    return threads.comment_root_story(read_comments(spark, data_dir), read_stories(spark, data_dir))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and depth of each story's whole comment tree."""
    return threads.thread_sizes(read_comments(spark, data_dir), read_stories(spark, data_dir))


def thread_depth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics by how deep a story's discussion goes."""
    return threads.thread_depth_scores(read_comments(spark, data_dir),
                                       read_stories(spark, data_dir))


# ------------------------------------------------- approximate and learned

def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people commenting directly on each story."""
    return approx.approx_distinct_commenters(read_stories(spark, data_dir),
                                             read_comments(spark, data_dir))


def approx_domain_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of story score per link domain."""
    return approx.approx_domain_score_quantiles(read_stories(spark, data_dir))


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent title words above a share threshold, with their counts."""
    return approx.approx_top_title_words(read_stories(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct people posting stories or comments per month."""
    return approx.approx_monthly_active_users(read_stories(spark, data_dir),
                                              read_comments(spark, data_dir))


def high_score_title_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of scoring 100 or more for held-out stories, learned from title words."""
    return learning.high_score_title_classifier(read_stories(spark, data_dir))


def title_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log score of held-out stories, learned from title words."""
    return learning.title_score_regression(read_stories(spark, data_dir))


def title_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each clean story from the words of its title and body."""
    return learning.title_topic_clusters(read_stories(spark, data_dir))


# ------------------------------------------------------------------ streams

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = lasting_folder(spark, "streams", name)
    return join_path(root, "output"), join_path(root, "checkpoint")


def _arriving(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """``table`` as a stream.  A backlog is taken in steps; no file is left out."""
    return streaming.read_stream(spark, as_glob(table_path(data_dir, table)), table, FILES_PER_STEP)


def stream_story_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stories as they arrive into a table holding each story once."""
    target, checkpoint = _stream_folders(spark, "stream_story_dedup")
    source = _arriving(spark, data_dir, "stories")
    streaming.run_to_end(streaming.start_story_dedup(source, target, checkpoint))
    return spark.read.schema(STORIES).parquet(target)


def stream_pair_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each arriving clean comment on a clean story as a pair line."""
    target, checkpoint = _stream_folders(spark, "stream_pair_extract")
    source = _arriving(spark, data_dir, "comments")
    query = streaming.start_pair_extract(source, read_stories(spark, data_dir), target, checkpoint)
    streaming.run_to_end(query)
    return spark.read.schema(PAIR_EXTRACT).json(target)


def stream_hour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics by posting hour, kept current as stories arrive."""
    target, checkpoint = _stream_folders(spark, "stream_hour_scores")
    source = _arriving(spark, data_dir, "stories")
    streaming.run_to_end(streaming.start_hour_scores(source, target, checkpoint))
    return reports.HOURS.order(streaming.read_report(spark, target, ["hour"]))


def stream_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics by link domain, kept current as stories arrive."""
    target, checkpoint = _stream_folders(spark, "stream_domain_scores")
    source = _arriving(spark, data_dir, "stories")
    streaming.run_to_end(streaming.start_domain_scores(source, target, checkpoint))
    return reports.DOMAINS.order(streaming.read_report(spark, target, ["domain"]))


def stream_commenter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commenter report kept current as comments arrive."""
    target, checkpoint = _stream_folders(spark, "stream_commenter_scores")
    source = _arriving(spark, data_dir, "comments")
    query = streaming.start_commenter_scores(source, read_stories(spark, data_dir), target,
                                             checkpoint)
    streaming.run_to_end(query)
    return reports.COMMENTERS.order(streaming.read_report(spark, target, ["commenter"]))


def stream_daily_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean comments and distinct commenters, kept current as comments arrive."""
    target, checkpoint = _stream_folders(spark, "stream_daily_comment_counts")
    source = _arriving(spark, data_dir, "comments")
    streaming.run_to_end(streaming.start_daily_comment_counts(source, target, checkpoint))
    return streaming.read_report(spark, target, ["date"])


def stream_late_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clean comment counts closed after a two-hour lateness allowance."""
    target, checkpoint = _stream_folders(spark, "stream_late_comment_counts")
    source = _arriving(spark, data_dir, "comments")
    streaming.run_to_end(streaming.start_late_comment_counts(source, target, checkpoint))
    return spark.read.schema(streaming.HOURLY_COUNTS).parquet(target)


# --------------------------------------------------------- further analyses

def title_length_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per number of title tokens."""
    return trends.title_length_scores(read_stories(spark, data_dir))


def domain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and year, stories and mean score next to the previous year's."""
    return trends.domain_growth(read_stories(spark, data_dir))


def commenter_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commenter, comments, distinct story authors and the top author's share."""
    return trends.commenter_reach(read_stories(spark, data_dir), read_comments(spark, data_dir))


def thread_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between a comment and its parent, per depth of the comment tree."""
    return threads.thread_reply_delays(read_comments(spark, data_dir),
                                       read_stories(spark, data_dir))


def story_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from posting to the thread's latest comment, per score range."""
    return threads.story_lifetime(read_comments(spark, data_dir), read_stories(spark, data_dir))


def site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per site, pooling spellings of one domain."""
    return trends.site_scores(read_stories(spark, data_dir))


def commenter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of comments per commenter, over the loaded comments and those posted since."""
    since = scan_table(spark, table_path(data_dir, "comment_feed"), "comments")
    return trends.commenter_sessions(read_comments(spark, data_dir).unionByName(since))


def thread_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every story's discussion in reading order, each comment followed by its replies."""
    return threads.thread_reading_order(read_comments(spark, data_dir), read_stories(spark, data_dir))


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stories that drew the most comments on each day."""
    return threads.daily_digest(read_comments(spark, data_dir), read_stories(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of each user in the network of who answers whom."""
    return users.user_influence(read_stories(spark, data_dir), read_comments(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who joined in each month are active in later ones."""
    return users.user_retention(read_stories(spark, data_dir), read_comments(spark, data_dir))


def title_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories per title word and month, next to what the year before leads one to expect."""
    return trends.title_word_trends(read_stories(spark, data_dir))


def repost_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics by how often the same link had been posted before."""
    return trends.repost_scores(read_stories(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many items of a fresh load are repeated, unusable or detached from their thread."""
    return audits.load_audit(read_stories(spark, data_dir), read_comments(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user posts, how it scores, where they link, when they are active and how often answered."""
    return users.user_profiles(read_stories(spark, data_dir), read_comments(spark, data_dir))


def significant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, sites, authors and posting times whose scores differ by more than chance explains."""
    return significance.significant_scores(read_stories(spark, data_dir))


def score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each title word, site, author, year and hour multiplies a story's score by itself."""
    return effects.score_effects(read_stories(spark, data_dir))


def discussion_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that tell each discussion from the others."""
    return threads.discussion_keywords(read_comments(spark, data_dir), read_stories(spark, data_dir))


def refresh_comment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three comment reports, brought up to date with the comments posted since the last load.

    In a named run the first call loads all comments, and later ones only take in new comments.
    """
    folder = lasting_folder(spark, "reports", "refresh_comment_reports")
    stories, fmt = read_stories(spark, data_dir), report_format(spark)
    if not refresh.is_loaded(spark, folder):
        refresh.take_in(read_comments(spark, data_dir), stories, folder, fmt)
    since = scan_table(spark, table_path(data_dir, "comment_feed"), "comments", NEEDED)
    return refresh.take_in(since, stories, folder, fmt)
