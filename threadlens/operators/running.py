"""Running totals and numbers within groups that may be larger than one task.

A window per group sorts each group in one task, which a link with a tenth of all stories or a
discussion with a tenth of all comments would keep busy for long.  Here rows are dealt to tasks by
ranges of group and order, so a large group lies in several neighbouring parts.  Each part works out
its own totals, and takes over what the parts before it hold of the one group that may reach into it:
a table of at most one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import materialized

PART = "_part"


def in_ranges(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``df`` dealt to parts by ranges of ``keys`` and ``order``, with the part's number as ``_part``.

    The parts are written down: ranges come from a sample, and every later step must see the same.
    """
    return materialized(df.repartitionByRange(*keys, *order).withColumn(PART, F.spark_partition_id()))


def total_before(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``keys``; 0 for the first.

    ``order`` must not leave ties between different rows.  A null key is a group of its own.
    """
    ranged = in_ranges(df, keys, order)
    earlier_rows = Window.partitionBy(PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(PART, *keys).agg(F.sum(value).alias("_sum"))
               .withColumn("_carried", F.sum("_sum").over(earlier_parts)).where("_carried is not null")
               .select(F.col(PART).alias("_into"), *(F.col(key).alias(f"_of_{key}") for key in keys), "_carried"))
    same = F.col(PART) == F.col("_into")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    total = F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)) + F.coalesce("_carried", F.lit(0))
    # At most one row for each part, as only its first group can have begun before it.
    return ranged.join(F.broadcast(carried), same, "left").withColumn(out, total).select(*df.columns, out)


def number_within(df: DataFrame, keys: list[str], order: list[Column], out: str = "number") -> DataFrame:
    """Number the rows of each group 1, 2, 3 and so on in ``order``."""
    counted = total_before(df.withColumn("_one", F.lit(1)), keys, order, "_one", out)
    return counted.withColumn(out, F.col(out) + 1).drop("_one")
