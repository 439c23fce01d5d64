"""What makes stories score high: the effect of each word, site, author, year and hour by itself.

A word may only look good because a popular author uses it.  One linear model of all features at once
tells such effects apart.  It has as many unknowns as there are words, sites and authors, so neither
its matrix nor its solution is ever held in one place: conjugate gradients need only sums over each
story's features and over each feature's stories, which are joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain
from threadlens.functions.text import default_stop_words, tokens
from threadlens.operators.cleaning import clean_stories
from threadlens.session import materialized


def linear_effects(entries: DataFrame, features: DataFrame, rows: int, penalty: float,
                   precision: float = 1e-11) -> DataFrame:
    """``feature, effect`` of the linear model with the smallest squared error and squared effects.

    ``entries`` has one row for each ``id`` and ``feature`` of it; ``features`` has each ``feature``
    with ``n``, its entries, and ``pull``, the sum over them of the value to predict less its mean over
    all ``rows``.  Squared effects count ``penalty`` times, the constant of the model not at all: it is
    left out by taking every sum around its mean.  Steps end when the error that is left has fallen to
    ``precision`` of the first one.
    """
    n = F.col("n")
    weight = n - n * n / rows + penalty
    state = features.select("feature", "n", F.lit(0.0).alias("effect"), F.col("pull").alias("left"),
                            (F.col("pull") / weight).alias("way"))
    first, total = state.agg(F.sum(F.col("left") * F.col("way")), F.sum(n * F.col("way"))).first()
    mean, error = (total or 0.0) / rows if rows else 0.0, first or 0.0
    while error > precision ** 2 * (first or 0.0):
        moved = entries.join(state.select("feature", "way"), "feature").groupBy("id").agg(F.sum("way").alias("moved"))
        back = entries.join(moved, "id").groupBy("feature").agg(F.sum("moved").alias("back"))
        state = materialized(state.join(back, "feature").select(
            *state.columns, (F.col("back") - mean * n + penalty * F.col("way")).alias("change")))
        left, way, change = F.col("left"), F.col("way"), F.col("change")
        along, error, crossed, squared, of_left, of_change = state.agg(*map(F.sum, (
            way * change, left * left / weight, left * change / weight, change * change / weight,
            n * left / weight, n * change / weight))).first()
        length = error / along
        after = max(error - 2 * length * crossed + length ** 2 * squared, 0.0)
        turn, error = after / error, after
        mean = (of_left - length * of_change) / rows + turn * mean
        rest = left - length * change
        state = state.select("feature", "n", (F.col("effect") + length * way).alias("effect"), rest.alias("left"),
                             (rest / weight + turn * way).alias("way"))
    return state.select("feature", "effect")


def _features() -> Column:
    """What a story is described by, as ``factor, level`` pairs."""
    parts = calendar_parts("time")

    def one(factor: str, level: Column) -> Column:
        return F.struct(F.lit(factor).alias("factor"), level.cast("string").alias("level"))

    words = F.array_except(tokens("title"), F.array(*map(F.lit, default_stop_words())))
    others = F.array(one("domain", F.when(F.col("url").startswith("http"), domain("url"))), one("author", F.col("author")),
                     one("year", parts["year"]), one("hour", parts["hour"]))
    return F.concat(F.transform(words, lambda word: one("word", word)),
                    F.filter(others, lambda feature: feature["level"].isNotNull()))


def score_effects(stories: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``factor, level, multiplier, stories``: by how much each feature multiplies a story's score.

    The model predicts the logarithm of the score.  ``penalty`` keeps features of few stories near 1.
    """
    rows = (clean_stories(stories, ["score", "time", "title", "url", "author"]).where("score is not null and time is not null")
            .select("id", F.log1p(F.greatest("score", F.lit(0)).cast("double")).alias("value"), _features().alias("features")))
    count, mean = rows.agg(F.count("*"), F.avg("value")).first()
    found = materialized(rows.select("id", (F.col("value") - F.lit(mean or 0.0)).alias("value"), F.explode("features").alias("of"))
                         .select("id", "value", "of.factor", "of.level"))
    features = materialized(found.groupBy("factor", "level").agg(F.count("*").alias("n"), F.sum("value").alias("pull"))
                            .withColumn("feature", F.monotonically_increasing_id()))
    entries = materialized(found.join(features.select("factor", "level", "feature"), ["factor", "level"]).select("id", "feature"))
    effects = linear_effects(entries, features, count, penalty)
    return (features.join(effects, "feature")
            .select("factor", "level", F.exp("effect").alias("multiplier"), F.col("n").alias("stories")))
