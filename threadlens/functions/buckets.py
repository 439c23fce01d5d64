"""Score ranges used to group stories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower edges of the score ranges, each inclusive, with the label of the range
# that starts there; scores below the first edge are "under_10".
SCORE_EDGES = [
    (10, "10_25"),
    (25, "25_50"),
    (50, "50_100"),
    (100, "100_250"),
    (250, "250_500"),
    (500, "500_1000"),
    (1000, "1000_2500"),
    (2500, "2500_5000"),
    (5000, "over_5000"),
]
LOWEST_BUCKET = "under_10"
BUCKET_LABELS = [LOWEST_BUCKET] + [label for _, label in SCORE_EDGES]


def score_bucket(score: str | Column, edges: list[tuple[int, str]] | None = None) -> Column:
    """Label of the range holding ``score``; null for a null score."""
    c = F.col(score) if isinstance(score, str) else score
    edges = SCORE_EDGES if edges is None else edges
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in reversed(edges):
        expr = expr.when(c >= edge, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_BUCKET))


def with_score_bucket(df: DataFrame, column: str = "score", out: str = "score_bucket") -> DataFrame:
    return df.withColumn(out, score_bucket(column))
