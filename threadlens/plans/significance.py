"""Which groups of stories score higher or lower than chance explains.

Scores are heavy-tailed, so groups are compared by ranks: one viral story then counts no more than
any other at the top.  Thousands of groups are tested at once, and some would stand out by chance
alone; the limit is set so that the expected share of false findings among all findings stays below
a given rate.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from threadlens.operators.cleaning import clean_stories
from threadlens.operators.running import number_within, total_before
from threadlens.plans import reports
from threadlens.plans.suites import stacked_reports
from threadlens.session import materialized

COMPARED = (reports.TEXT_WORDS, reports.TITLE_WORDS, reports.DOMAINS, reports.AUTHORS, reports.YEAR_MONTH,
            reports.YEARS, reports.MONTHS, reports.DAYS, reports.HOURS)


@F.pandas_udf(DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """The probability that a standard normal value lies at least this far from 0."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))


def discoveries(tests: DataFrame, keys: list[str], rate: float) -> DataFrame:
    """``tests`` with ``significant``, from ``p`` and ``keys`` that name a test.

    Of ``m`` tests, those with the ``k`` smallest ``p`` are significant, for the largest ``k`` whose
    ``p`` all lie within ``rate * k / m``.
    """
    tests = materialized(tests)
    step = rate / max(tests.count(), 1)
    # Larger values can't be significant, and lie behind the others.
    numbered = number_within(tests.where(F.col("p") <= rate), [], [F.asc("p"), *map(F.asc, keys)])
    last = numbered.where(F.col("p") <= F.col("number") * step).agg(F.max("number")).first()[0]
    return tests.withColumn("significant", F.lit(False) if last is None else F.col("p") <= last * step)


def significant_scores(stories: DataFrame, rate: float = 0.05) -> DataFrame:
    """``report, key, count, z, significant`` of every word, site, author and posting time.

    ``z`` says how many standard deviations the group's ranks lie above what a random choice of as
    many stories would give.  Groups of all stories have nothing to be compared with and are left
    out; without different scores no group is left.
    """
    ranks = clean_stories(stories, ["score"]).where("score is not null").groupBy("score").agg(F.count("*").alias("same"))
    # Twice the mean rank of equal scores is a whole number.
    ranks = materialized(total_before(ranks, [], [F.asc("score")], "same", "below")
                         .withColumn("rank", 2 * F.col("below") + F.col("same") + 1))
    same = F.col("same").cast("decimal(12,0)")
    total, ties = (int(value or 0) for value in ranks.agg(F.sum("same"), F.sum(same * same * same - same)).first())
    orders = total * (total - 1)
    spread = ((total + 1) * orders - ties) / (12 * orders) if orders else 0.0
    columns = sorted({column for report in COMPARED for column in report.columns})
    rows = (clean_stories(stories, columns).join(ranks.select("score", "rank"), "score")
            .drop("score").withColumnRenamed("rank", "score").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        groups = materialized(stacked_reports(rows, COMPARED).select("report", "key", "count", "mean"))
    finally:
        rows.unpersist()
    n = F.col("count").cast("double")
    z = n * (F.col("mean") - (total + 1)) / 2 / F.sqrt(n * (total - n) * spread)
    tests = groups.where((F.col("count") < total) & F.lit(spread > 0)).select("report", "key", "count", z.alias("z"))
    return (discoveries(tests.withColumn("p", two_sided("z")), ["report", "key"], rate)
            .select("report", "key", "count", "z", "significant"))
