"""What several operators need of Spark: checkpoints, sized joins, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import ensure_checkpoint_dir, materialized


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_texts(documents: DataFrame, rows: int = 500) -> DataFrame:
    """``documents``, in a session that hands texts to Python in batches of at most ``rows``.

    Texts may be long, and a task holds several copies of a batch.  A lower setting stays.
    """
    conf = documents.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= rows:
        conf.set(BATCH_ROWS, str(rows))
    return documents


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` written to the session's checkpoint folder, which every executor can read."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node``, ``component``.

    Every round first hangs each node's larger neighbours on its smallest neighbour, then
    its smaller ones, until only stars are left.  The number of rounds grows with the
    logarithm of the longest chain.  A node's neighbours are never gathered: their minimum is
    aggregated and joined back, so a node with very many links stays divisible.
    """
    edges = materialized(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where("a != b").distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialized(
            hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .where("a != b").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    return row[0], row[1]


def sized_for_join(frame: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """A checkpointed ``frame`` of a few numbers a row, marked for broadcast if it is small.

    Larger ones are left to an ordinary join.
    """
    frame = checkpointed(frame)
    return F.broadcast(frame) if frame.count() <= most_rows else frame
