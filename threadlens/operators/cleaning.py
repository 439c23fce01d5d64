"""Row filters that decide which stories and comments a report may use.

The placeholder tests follow SQL three-valued logic on purpose: ``title !=
'None'`` also drops a null title, and a story is contentless when its url is
null or the upper-case placeholder ``NONE`` while its text is null or
``None``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMESTAMP_COLUMNS = ("time_ts", "time_ts_1")


def drop_dead(df: DataFrame, column: str = "dead") -> DataFrame:
    """Keep rows whose ``dead`` flag is false or null."""
    return df.where(~F.col(column).eqNullSafe(True))


def drop_placeholder(df: DataFrame, column: str, placeholder: str = "None") -> DataFrame:
    """Drop rows whose ``column`` is null or exactly the placeholder (case and blanks matter)."""
    return df.where(F.col(column) != placeholder)


def drop_contentless(stories: DataFrame) -> DataFrame:
    """Drop stories with no usable link (null or 'NONE') and no usable body (null or 'None')."""
    no_link = F.col("url").isNull() | (F.col("url") == "NONE")
    no_body = F.col("text").isNull() | (F.col("text") == "None")
    return stories.where(~(no_link & no_body))


def keep_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Drop null and empty strings; blanks are not trimmed."""
    return df.where(F.col(column) != "")


def drop_timestamps(df: DataFrame) -> DataFrame:
    """Remove the timestamp columns that extract files never carry."""
    return df.drop(*TIMESTAMP_COLUMNS)


def dedupe_by_id(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                 key: str = "id") -> DataFrame:
    """One row per ``key``, keeping ``columns`` (all columns when None).

    Rows sharing a key are identical copies, so a distinct over the key and the
    kept columns is one row per key.  Keeping only the columns a query needs
    lets Spark hash-aggregate the projection (a partial aggregate drops local
    copies before the shuffle) instead of sorting whole rows by key.

    The result is deliberately not left partitioned by the key: a join on the
    key then reads both sides straight from shuffle stages, which lets
    adaptive execution split a skewed partition (a mega-thread's comments).
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    return df.distinct()


def live_titled(stories: DataFrame) -> DataFrame:
    """Stories that are not dead and carry a title other than the placeholder."""
    return drop_placeholder(drop_dead(stories), "title")


def usable_stories(stories: DataFrame) -> DataFrame:
    """Stories a report may use, copies included.

    Testing whether an id is among them needs no de-duplication, and without it adaptive
    execution can split the join partition of a story with very many comments.
    """
    return drop_contentless(live_titled(stories))


def usable_comments(comments: DataFrame) -> DataFrame:
    """Comments a report may use, copies included."""
    return drop_placeholder(drop_dead(comments), "text")


def clean_stories(stories: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Stories a report may use: not dead, titled, with a link or body; each id once.

    ``columns`` limits the output to the columns a caller needs (plus ``id``).
    """
    return dedupe_by_id(usable_stories(stories), columns)


def clean_comments(comments: DataFrame,
                   columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Comments a report may use: not dead, text other than the placeholder; each id once."""
    return dedupe_by_id(usable_comments(comments), columns)
