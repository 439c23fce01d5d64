"""A tiny hand-made forum: nine stories and ten comments covering every filter.

All rows are made up for the tests.  ``by`` repeats ``author``, ``time_ts`` is
``time`` as a UTC instant, and comments have ranking 0, time 1500000000 and a
null ``deleted``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from threadlens.schemas import COMMENTS, STORIES


def _ts(seconds):
    if seconds is None:
        return None
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc).replace(tzinfo=None)


# id, score, time, title, url, text, deleted, dead, descendants, author
GOLDEN_STORIES = [
    (1, 10, 1420070400, "Rust spark tips", "https://www.example.com/a", "", None, None, 4, "ann"),
    (2, 30, 1420074000, "Rust rust spark tips", "http://example.com:80?q", None, None, False, 2, "ann"),
    (3, 5000, 1454288400, "I don't", None, "ha ha ha ha", None, None, 9, "bob"),
    (4, 9, 1451606399, "The Café2go", "ftp://x.org", "None", True, None, 0, None),
    (5, 1, 0, "x", "http://x.org", "x", None, True, 0, "eve"),
    (6, 1, 0, "None", "http://x.org", "x", None, None, 0, "eve"),
    (7, 1, 0, None, "http://x.org", "x", None, None, 0, "eve"),
    (8, 1, 0, "x", "NONE", "None", None, None, 0, "eve"),
    (9, 1, 0, "x", None, None, None, None, 0, "eve"),
]

# id, parent, author, text, dead
GOLDEN_COMMENTS = [
    (101, 1, "cat", "Nice rust tips", None),
    (102, 1, "cat", "nice rust tips!", False),
    (103, 2, "cat", "Nice nice", None),
    (104, 3, "dan", "", None),
    (105, 3, "dan", "42", None),
    (106, 101, "dan", "nested reply", None),
    (107, 5, "dan", "on dead story", None),
    (108, 1, "eve", "x", True),
    (109, 1, "eve", "None", None),
    (110, 1, "eve", None, None),
]


def story_row(i, score, time, title, url, text, deleted, dead, descendants, author):
    return (i, author, score, time, _ts(time), title, url, text, deleted, dead, descendants, author)


def comment_row(i, parent, author, text, dead, time=1500000000, ranking=0):
    return (i, author, ranking, time, _ts(time), text, parent, None, dead, author)


def golden_stories(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([story_row(*r) for r in GOLDEN_STORIES], STORIES)


def golden_comments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([comment_row(*r) for r in GOLDEN_COMMENTS], COMMENTS)
