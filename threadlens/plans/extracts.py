"""Sampled extracts of stories, story-comment pairs and items, and table previews.

Samples use the salted hash rule of :mod:`threadlens.operators.sampling`, so
an extract is reproducible and independent of partitioning.  Sample filters
depend on ids only and are applied before copies are merged, so the dedup
shuffle carries only sampled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.cleaning import (
    clean_comments,
    clean_stories,
    drop_timestamps,
    live_titled,
    usable_stories,
)
from threadlens.operators.sampling import sample_blocks, sample_rows
from threadlens.operators.threads import comments_on, join_comments, union_items


@dataclass(frozen=True)
class Draw:
    """One reproducible hash draw: keep a key when it passes at ``fraction`` with ``salt``."""

    fraction: float
    salt: str


def sample_stories(stories: DataFrame, fraction: float = 0.1, salt: str = "stories") -> DataFrame:
    """Every stories row whose id passes the hash rule; copies share their fate."""
    return sample_rows(stories, "id", fraction, salt)


def sample_story_blocks(stories: DataFrame, fraction: float = 0.5, block_size: int = 1000,
                        salt: str = "blocks") -> DataFrame:
    """Every stories row whose id range ``floor(id / block_size)`` passes."""
    return sample_blocks(stories, "id", fraction, block_size, salt)


def extract_stories(stories: DataFrame, block_fraction: float = 0.5, fraction: float = 0.1,
                    block_size: int = 1000, block_salt: str = "blocks",
                    salt: str = "stories") -> DataFrame:
    """Block- and row-sampled clean stories, without ``time_ts``."""
    sampled = sample_rows(sample_blocks(stories, "id", block_fraction, block_size, block_salt),
                          "id", fraction, salt)
    return drop_timestamps(clean_stories(sampled))


def _sampled_comments(comments: DataFrame, block: Draw, row: Draw, block_size: int) -> DataFrame:
    return sample_rows(sample_blocks(comments, "id", block.fraction, block_size, block.salt),
                       "id", row.fraction, row.salt)


def extract_pairs(stories: DataFrame, comments: DataFrame, block_fraction: float = 0.5,
                  fraction: float = 0.1, block_size: int = 1000,
                  block_salt: str = "comment-blocks", salt: str = "pairs") -> DataFrame:
    """All clean stories joined to block- and row-sampled clean comments, without timestamps.

    The samples are keyed on the comment id, so they filter the comment side
    before the join.  Story copies are merged before the join (map-side first),
    so a heavily copied story cannot multiply its comments in the join.
    """
    sampled = _sampled_comments(comments, Draw(block_fraction, block_salt),
                                Draw(fraction, salt), block_size)
    return drop_timestamps(join_comments(clean_stories(stories), clean_comments(sampled)))


def extract_items_independent(stories: DataFrame, comments: DataFrame,
                              block_fraction: float = 0.05, fraction: float = 0.1,
                              block_size: int = 1000) -> DataFrame:
    """Sampled clean stories, plus sampled clean comments on an independently sampled story set.

    A comment's story may be absent from the output, since the two story
    samples use different salts.
    """
    story_rows = clean_stories(sample_rows(stories, "id", fraction, "items-stories"))
    parents = usable_stories(sample_rows(stories, "id", fraction, "items-parents"))
    sampled = _sampled_comments(comments, Draw(block_fraction, "items-blocks"),
                                Draw(fraction, "items-comments"), block_size)
    return union_items(story_rows, comments_on(clean_comments(sampled), parents))


def extract_items_linked(stories: DataFrame, comments: DataFrame, block_fraction: float = 0.01,
                         fraction: float = 0.1, block_size: int = 1000) -> DataFrame:
    """Sampled clean stories, plus sampled clean comments on exactly those stories (no orphans)."""
    drawn = sample_rows(stories, "id", fraction, "items-stories")
    sampled = _sampled_comments(comments, Draw(block_fraction, "items-blocks"),
                                Draw(fraction, "items-comments"), block_size)
    return union_items(clean_stories(drawn), comments_on(clean_comments(sampled), usable_stories(drawn)))


def smallest_distinct(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Distinct rows holding the ``n`` smallest keys, ordered by key (rows sharing a key are copies).

    Keys are de-duplicated by a partial aggregate, so a mass of copies never meets in one
    task, and a distributed top-k finds the n-th smallest.  A range filter on the key, which
    Parquet can answer from row-group statistics, then fetches the rows.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    last = keys.distinct().orderBy(key).limit(n).agg(F.max(key)).first()[0]
    return df.where(F.col(key) <= F.lit(last)).distinct().orderBy(key)


def preview_stories(stories: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` distinct stories rows with the smallest ids, unfiltered."""
    return smallest_distinct(stories, n)


def preview_live_stories(stories: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` smallest-id distinct stories that are not dead and carry a real title."""
    return smallest_distinct(live_titled(stories), n)
