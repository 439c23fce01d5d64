"""Tokens, words and three-word phrases, as native Spark expressions.

The tokenizer keeps Unicode letters (L*), letter numbers (Nl), other numbers
(No) and ``_``; everything else, decimal digits and combining marks included,
separates tokens.  The text is lower-cased with full Unicode case mapping
after separators are replaced, then split on spaces.  All of this runs in the
JVM inside whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that do not belong to a token.
SEPARATOR = r"[^\p{L}\p{Nl}\p{No}_]+"
# In normalized text (tokens separated by single spaces), each token start
# followed by two more tokens begins a trigram; the lookahead captures it.
TRIGRAM_PATTERN = r"(?<=^| )(?=([^ ]+ [^ ]+ [^ ]+))"


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """The stop words of the word reports, read from the packaged list."""
    text = resources.files("threadlens.functions").joinpath("stop_words.txt").read_text("utf-8")
    return tuple(line for line in text.splitlines() if line and not line.startswith("#"))


def normalized(column: str | Column) -> Column:
    """Lower-cased text with every run of separators replaced by one space."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(c, SEPARATOR, " "))


def tokens(column: str | Column) -> Column:
    """Token array of a string column; null stays null, '' gives an empty array."""
    return F.regexp_extract_all(normalized(column), F.lit("[^ ]+"), 0)


def text_trigrams(column: str | Column) -> Column:
    """Every run of three consecutive tokens of a string column, joined by single spaces.

    Built by one regular-expression scan of the normalized text, so it stays
    in compiled JVM code (no per-element lambda); null stays null.
    """
    return F.regexp_extract_all(normalized(column), F.lit(TRIGRAM_PATTERN), 1)


def trigrams(token_array: str | Column) -> Column:
    """Array of every run of three consecutive tokens of a token array, joined by single spaces.

    For text columns prefer :func:`text_trigrams`, which avoids a lambda per element.

    Arrays of fewer than three tokens give an empty array (never an index
    error in ANSI mode, since ``sequence`` is only built for size >= 3).
    """
    t = F.col(token_array) if isinstance(token_array, str) else token_array
    runs = F.transform(
        F.sequence(F.lit(1), F.size(t) - 2),
        lambda i: F.array_join(F.slice(t, i, 3), " "),
    )
    return F.when(F.size(t) >= 3, runs).otherwise(F.array().cast("array<string>"))


def with_tokens(df: DataFrame, column: str, out: str = "tokens") -> DataFrame:
    """Add the token array of ``column``."""
    return df.withColumn(out, tokens(column))


def distinct_tokens(df: DataFrame, token_column: str = "tokens") -> DataFrame:
    """Keep each token once per row (first occurrence order)."""
    return df.withColumn(token_column, F.array_distinct(F.col(token_column)))


def explode_words(df: DataFrame, token_column: str = "tokens", out: str = "word",
                  distinct: bool = True) -> DataFrame:
    """One row per token (each distinct token once per row when ``distinct``)."""
    arr = F.array_distinct(F.col(token_column)) if distinct else F.col(token_column)
    return (df.select("*", F.explode_outer(arr).alias(out))
            .where(F.col(out).isNotNull())
            .drop(token_column))


def drop_stop_words(df: DataFrame, column: str = "word",
                    words: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Remove rows whose ``column`` exactly equals a stop word (a hash-set lookup)."""
    stop = list(default_stop_words() if words is None else words)
    return df.where(~F.col(column).isin(stop))


def explode_trigrams(df: DataFrame, text_column: str, out: str = "trigram") -> DataFrame:
    """One row per trigram occurrence of ``text_column``; fewer than three tokens, no rows."""
    return df.select("*", F.explode(text_trigrams(text_column)).alias(out))
