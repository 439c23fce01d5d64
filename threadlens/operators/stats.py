"""Per-key summary statistics and report ordering.

``group_stats`` returns mean, population variance, max, min and count per
key.  For integer measures it aggregates ``count``, ``sum`` and the sum of
squares exactly (``DECIMAL(38,0)``) and derives mean and variance from them,
so results do not depend on the order rows are combined in.  Every aggregate
is algebraic: Spark computes partial aggregates before the shuffle, so a hot
key (a word in every title, the busiest commenter) costs one row per task in
the exchange, never a group held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _is_integral(df: DataFrame, measure: str) -> bool:
    return isinstance(df.schema[measure].dataType, _INTEGRAL)


def stat_aggregates(measure: str, integral: bool = True, weight: str | None = None) -> list[Column]:
    """Partial aggregate columns: ``_n, _s, _q, max, min`` (integers) or moments (floats).

    With ``weight``, each row stands for ``weight`` observations of its measure
    (rows pre-aggregated before a join).
    """
    m = F.col(measure)
    if weight is not None:
        if not integral:
            raise ValueError("weights are supported for integer measures only")
        d = m.cast("decimal(20,0)")
        w = F.when(m.isNotNull(), F.col(weight)).cast("decimal(20,0)")
        return [
            F.sum(w).cast("long").alias("_n"),
            F.sum(d * w).cast("decimal(38,0)").alias("_s"),
            F.sum(d * d * w).cast("decimal(38,0)").alias("_q"),
            F.max(m).cast("long").alias("max"),
            F.min(m).cast("long").alias("min"),
        ]
    if integral:
        d = m.cast("decimal(20,0)")
        return [
            F.count(m).alias("_n"),
            F.sum(d).cast("decimal(38,0)").alias("_s"),
            F.sum(d * d).cast("decimal(38,0)").alias("_q"),
            F.max(m).cast("long").alias("max"),
            F.min(m).cast("long").alias("min"),
        ]
    return [
        F.count(m).alias("_n"),
        F.avg(m).alias("_mean"),
        F.var_pop(m).alias("_var"),
        F.max(m).alias("max"),
        F.min(m).alias("min"),
    ]


def finish_stats(agg: DataFrame, keys: list[str], integral: bool = True) -> DataFrame:
    """Turn the partial columns of :func:`stat_aggregates` into the five statistics."""
    n = F.col("_n")
    if integral:
        s, q = F.col("_s"), F.col("_q")
        mean = s.cast("double") / n.cast("double")
        # Taken around the rounded mean, the sums stay within decimal range for any long values.
        whole = n.cast("decimal(20,0)")
        centre = F.round(s / whole, 0).cast("decimal(20,0)")
        squares = (q - 2 * centre * s + whole * centre * centre).cast("double") / n.cast("double")
        offset = (s - whole * centre).cast("double") / n.cast("double")
        variance = squares - offset * offset
    else:
        mean, variance = F.col("_mean"), F.col("_var")
    return agg.select(
        *keys,
        mean.alias("mean"),
        variance.alias("variance"),
        F.col("max"),
        F.col("min"),
        n.cast("long").alias("count"),
    )


def group_stats(df: DataFrame, keys: list[str], measure: str,
                weight: str | None = None) -> DataFrame:
    """Keys, then mean, population variance, max, min and count of ``measure``.

    Rows with a null measure are left out; a null key is a group of its own.
    ``weight`` names a column of observation counts for pre-aggregated rows.
    """
    integral = _is_integral(df, measure)
    obs = df.where(F.col(measure).isNotNull())
    agg = obs.groupBy(*keys).agg(*stat_aggregates(measure, integral, weight))
    return finish_stats(agg, keys, integral)


def group_mean(df: DataFrame, keys: list[str], measure: str,
               weight: str | None = None) -> DataFrame:
    """Keys and the mean of ``measure`` (exact sum over count for integers).

    ``weight`` names a column of observation counts for pre-aggregated rows.
    """
    m = F.col(measure)
    obs = df.where(m.isNotNull())
    if weight is not None:
        w = F.col(weight).cast("decimal(20,0)")
        agg = obs.groupBy(*keys).agg(F.sum(m.cast("decimal(20,0)") * w).alias("_s"),
                                     F.sum(w).alias("_n"))
        return agg.select(*keys, (F.col("_s").cast("double") / F.col("_n").cast("double"))
                          .alias("mean"))
    if _is_integral(df, measure):
        agg = obs.groupBy(*keys).agg(F.sum(m.cast("decimal(20,0)")).alias("_s"),
                                     F.count(m).alias("_n"))
        return agg.select(*keys, (F.col("_s").cast("double") / F.col("_n").cast("double"))
                          .alias("mean"))
    return obs.groupBy(*keys).agg(F.avg(m).alias("mean"))


def _key_order(keys: list[str]) -> list[Column]:
    return [F.asc_nulls_last(k) for k in keys]


def _ordered(report: DataFrame, order: list[Column], tasks: int | None) -> DataFrame:
    if tasks is None:
        return report.orderBy(*order)
    return report.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def order_by_mean(report: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Mean descending, ties by keys ascending with nulls last; sorted by ``tasks`` tasks, if given."""
    return _ordered(report, [F.desc("mean"), *_key_order(keys)], tasks)


def order_by_count(report: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Count descending, then mean descending, then keys ascending; sorted by ``tasks`` tasks, if given."""
    return _ordered(report, [F.desc("count"), F.desc("mean"), *_key_order(keys)], tasks)


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group, numbered from 1 in ``order``.

    Rows are already aggregated (one per group and candidate); the window
    shuffles by group only, and Spark's rank-limit pushdown keeps at most
    ``n`` rows per group in each task before the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
