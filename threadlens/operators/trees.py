"""Resolve comments to the story at the root of their thread, and put threads in reading order.

Threads can be arbitrarily deep, so walking one parent link per join would
take as many joins as the deepest thread.  Instead every unresolved comment
keeps a pointer and a hop count, and each round replaces its pointer by its
target's pointer (pointer jumping): after ``k`` rounds a comment has looked
``2**k`` links ahead, so the number of rounds grows with the logarithm of the
depth.  Each round is one equi-join of the pending rows with the current
state; the loop on the driver only counts rows, it never holds data.

Dead ends (null parent, an id in neither table) resolve to null.  A round
that resolves nothing while rows are still pending proves that every pending
chain runs into a cycle, and those comments resolve to null too.

Each round's state is written to shared storage so that a lost
executor recomputes one round, not the whole chain of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.running import total_before
from threadlens.session import materialized

PENDING, ROOTED, BROKEN = 0, 1, 2


def resolve_roots(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """One row per distinct comment id: ``id, root_id, depth``.

    ``depth`` counts the links followed (1 for a direct reply to a story).
    """
    edges = comments.groupBy("id").agg(F.min("parent").alias("parent"))
    # Ids are tested as they come: a side without a de-duplication of its own leaves the
    # partition of a parent with very many replies divisible.
    story_ids = stories.select(F.col("id").alias("_sid"))
    comment_ids = comments.select(F.col("id").alias("_cid"))
    on_story, on_comment = F.col("parent") == F.col("_sid"), F.col("parent") == F.col("_cid")
    others = edges.join(story_ids, on_story, "left_anti")
    sorted_out = [(edges.join(story_ids, on_story, "left_semi"), ROOTED),
                  (others.join(comment_ids, on_comment, "left_semi"), PENDING),
                  (others.join(comment_ids, on_comment, "left_anti"), BROKEN)]
    state = materialized(reduce(DataFrame.unionByName, [
        rows.select("id", F.lit(status).alias("status"), F.col("parent").alias("ptr"), F.lit(1).alias("hops"))
        for rows, status in sorted_out]))

    pending_count = state.where(F.col("status") == PENDING).count()
    while pending_count:
        pending = state.where(F.col("status") == PENDING)
        target = state.select(
            F.col("id").alias("_tid"), F.col("status").alias("_tstatus"),
            F.col("ptr").alias("_tptr"), F.col("hops").alias("_thops"))
        stepped = pending.join(target, pending["ptr"] == target["_tid"], "inner").select(
            "id",
            F.col("_tstatus").alias("status"),
            F.col("_tptr").alias("ptr"),
            (F.col("hops") + F.col("_thops")).alias("hops"),
        )
        state = materialized(state.where(F.col("status") != PENDING).unionByName(stepped))
        still_pending = state.where(F.col("status") == PENDING).count()
        if still_pending == pending_count:
            # Nothing settled: every pending chain only reaches pending rows,
            # so each of them runs into a cycle.
            state = state.withColumn(
                "status",
                F.when(F.col("status") == PENDING, F.lit(BROKEN)).otherwise(F.col("status")))
            break
        pending_count = still_pending

    rooted = F.col("status") == ROOTED
    return state.select(
        "id",
        F.when(rooted, F.col("ptr")).alias("root_id"),
        F.when(rooted, F.col("hops")).cast("int").alias("depth"),
    )


def _jumps(depth: int) -> int:
    """How often a step has to be doubled to pass ``depth`` levels."""
    return max(depth - 1, 0).bit_length()


def subtree_sizes(nodes: DataFrame, depth: int) -> DataFrame:
    """``id, size`` from ``id, up``: how many nodes hang below each node, itself included.

    ``up`` is the node above, null at the top, and ``depth`` the number of levels.  After ``k``
    rounds a node has counted all levels less than ``2**k`` below it: it takes over what its
    descendants exactly ``2**k`` levels down have counted.
    """
    state = nodes.select("id", "up", F.lit(1).cast("long").alias("size"))
    for _ in range(_jumps(depth)):
        below = (state.where("up is not null").groupBy(F.col("up").alias("_above"))
                 .agg(F.sum("size").alias("_below")))
        above = state.select(F.col("id").alias("_id"), F.col("up").alias("_up"))
        state = materialized(
            state.join(above, F.col("up") == F.col("_id"), "left").join(below, F.col("id") == F.col("_above"), "left")
            .select("id", F.col("_up").alias("up"), (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size")))
    return state.select("id", "size")


def path_totals(nodes: DataFrame, depth: int) -> DataFrame:
    """``id, total`` from ``id, up, value``: the sum of ``value`` from each node up to the top."""
    state = nodes.select("id", "up", F.col("value").alias("total"))
    for _ in range(_jumps(depth)):
        above = state.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("total").alias("_total"))
        state = materialized(
            state.join(above, F.col("up") == F.col("_id"), "left")
            .select("id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total")))
    return state.select("id", "total")


def reading_order(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``id, position`` of each node when every node is followed by all those below it.

    ``nodes`` has ``id``, ``parent``, ``depth`` (1 at the top, where ``parent`` names the tree) and
    what ``order`` sorts siblings by.  A node comes one place after its parent, and after all that
    hangs below its earlier siblings, so its position is a sum along the way to the top.  Both sums
    take a logarithmic number of joins, and siblings are added up across tasks.
    """
    nodes = materialized(nodes.withColumn("up", F.when(F.col("depth") > 1, F.col("parent"))))
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    sized = nodes.join(subtree_sizes(nodes, depth), "id")
    placed = total_before(sized, ["parent"], order, "size", "before")
    steps = materialized(placed.select("id", "up", (F.col("before") + 1).alias("value")))
    return path_totals(steps, depth).withColumnRenamed("total", "position")
