"""Continuous versions of the loads and reports, on Structured Streaming.

Every job reads a stream with a declared schema, keeps its progress and state
in a checkpoint folder, and writes through a sink that Spark commits once per
micro-batch, so a job stopped at any point and restarted on the same
checkpoint loses and repeats nothing.

* Copies of an item can arrive far apart, so items are de-duplicated on id
  with streaming state (the keys only; use the RocksDB state store provider on
  a cluster so state lives on local disk, not the JVM heap).
* Reports are streaming aggregations of the exact partial statistics (count,
  sum, sum of squares, max, min).  Each micro-batch appends only the report
  rows it changed, tagged with its batch id; :func:`read_report` takes each
  key's row from the latest batch.  Nothing is ever written over, so a batch
  replayed after a failure only adds identical rows.
* A static table joined to a stream (stories looked up by comments) is read
  and de-duplicated once when the job starts and checkpointed, not re-read in
  every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.calendar import calendar_parts
from threadlens.functions.links import domain, keep_http_links
from threadlens.operators.cleaning import (
    clean_stories,
    drop_contentless,
    drop_dead,
    drop_placeholder,
    drop_timestamps,
    live_titled,
)
from threadlens.operators.stats import finish_stats, stat_aggregates
from threadlens.operators.threads import join_comments
from threadlens.schemas import COMMENTS, STORIES
from threadlens.session import ensure_checkpoint_dir

Trigger = dict  # keyword arguments of DataStreamWriter.trigger, e.g. {"availableNow": True}


HOURLY_COUNTS = "hour_start timestamp, hour_end timestamp, comments long"
"""Columns that :func:`start_late_comment_counts` writes."""


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single file can be a stream source.

    The file source treats a plain path as a folder of arriving files; a
    glob lets it pick up a table stored as one file or one folder alike.
    """
    stripped = path.rstrip("/")
    return stripped[:-1] + "[" + stripped[-1] + "]"


def read_stream(spark: SparkSession, path: str, kind: str = "stories",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving under ``path`` (a glob is allowed), with a declared schema."""
    schema = {"stories": STORIES, "comments": COMMENTS}[kind]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _writer(df: DataFrame, checkpoint: str, trigger: Trigger | None, name: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


def _clean_story_rows(stories: DataFrame) -> DataFrame:
    return drop_contentless(live_titled(stories))


def _clean_comment_rows(comments: DataFrame) -> DataFrame:
    return drop_placeholder(drop_dead(comments), "text")


def frozen_clean_stories(stories: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean stories read once and checkpointed, for lookups from a stream."""
    ensure_checkpoint_dir(stories.sparkSession)
    return clean_stories(stories, columns).checkpoint()


# ---------------------------------------------------------------- loads

def start_story_dedup(stories: DataFrame, target: str, checkpoint: str,
                      trigger: Trigger | None = None) -> StreamingQuery:
    """Append each story id once to a Parquet table at ``target``."""
    unique = stories.dropDuplicates(["id"])
    return (_writer(unique, checkpoint, trigger, "story_dedup")
            .format("parquet").outputMode("append").start(target))


def start_pair_extract(comments: DataFrame, stories: DataFrame, target: str, checkpoint: str,
                       trigger: Trigger | None = None) -> StreamingQuery:
    """Append each arriving clean direct comment on a clean story as a pair line (JSON Lines)."""
    lookup = frozen_clean_stories(stories)
    fresh = _clean_comment_rows(comments).dropDuplicates(["id"])
    pairs = drop_timestamps(join_comments(lookup, fresh))
    return (_writer(pairs, checkpoint, trigger, "pair_extract")
            .format("json").option("ignoreNullFields", "false").outputMode("append").start(target))


# --------------------------------------------------------------- reports

EPOCH = "batch_id"


def _append_changes(target: str) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, epoch_id: int) -> None:
        (changed.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
         .write.mode("append").partitionBy(EPOCH).parquet(target))
    return write


def read_report(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current report at ``target``: for each key, its row from the latest batch."""
    rows = spark.read.parquet(target)
    latest = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
    return (rows.withColumn("_latest", F.row_number().over(latest))
            .where(F.col("_latest") == 1).drop("_latest", EPOCH))


def compact_report(spark: SparkSession, target: str, keys: list[str], into: str) -> str:
    """Write the current report at ``target`` (each key's latest row) to a new folder.

    Appended batches accumulate; a long-running report is compacted by pointing
    readers at a compacted copy.  Nothing is deleted: retiring the old folder
    is left to the storage's own retention.
    """
    read_report(spark, target, keys).write.mode("errorifexists").parquet(into)
    return into


def start_report(observations: DataFrame, keys: list[str], target: str, checkpoint: str,
                 trigger: Trigger | None = None, name: str = "report") -> StreamingQuery:
    """Keep ``keys`` + mean, variance, max, min, count of ``value`` current at ``target``."""
    agg = observations.groupBy(*keys).agg(*stat_aggregates("value", True))
    report = finish_stats(agg, keys, True)
    return (_writer(report, checkpoint, trigger, name).outputMode("update")
            .foreachBatch(_append_changes(target)).start())


def _unique_clean_stories(stories: DataFrame, columns: list[str]) -> DataFrame:
    return _clean_story_rows(stories).select("id", *columns).dropDuplicates(["id"])


def start_hour_scores(stories: DataFrame, target: str, checkpoint: str,
                      trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Score statistics by posting hour, kept current as stories arrive."""
    rows = _unique_clean_stories(stories, ["time", "score"]).where(
        F.col("time").isNotNull() & F.col("score").isNotNull())
    obs = rows.select(calendar_parts("time", zone)["hour"].alias("hour"),
                      F.col("score").alias("value"))
    return start_report(obs, ["hour"], target, checkpoint, trigger, "hour_scores")


def start_domain_scores(stories: DataFrame, target: str, checkpoint: str,
                        trigger: Trigger | None = None) -> StreamingQuery:
    """Score statistics by link domain, kept current as stories arrive."""
    rows = keep_http_links(_unique_clean_stories(stories, ["url", "score"])).where(
        F.col("score").isNotNull())
    obs = rows.select(domain("url").alias("domain"), F.col("score").alias("value"))
    return start_report(obs, ["domain"], target, checkpoint, trigger, "domain_scores")


def start_commenter_scores(comments: DataFrame, stories: DataFrame, target: str, checkpoint: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Commenter report kept current as comments arrive; stories are looked up once."""
    lookup = frozen_clean_stories(stories, ["score"]).where(F.col("score").isNotNull())
    fresh = _clean_comment_rows(comments).select("id", "parent", "author").dropDuplicates(["id"])
    pairs = join_comments(lookup, fresh)
    obs = pairs.select(F.col("author_1").alias("commenter"), F.col("score").alias("value"))
    return start_report(obs, ["commenter"], target, checkpoint, trigger, "commenter_scores")


def start_daily_comment_counts(comments: DataFrame, target: str, checkpoint: str,
                               trigger: Trigger | None = None) -> StreamingQuery:
    """Per UTC date: distinct clean comment ids and distinct commenter names.

    Each comment contributes two facts, its id and its author, which are
    de-duplicated per date with streaming state and then counted; a late
    comment lands on its own date however late it is.
    """
    rows = _clean_comment_rows(comments).where(F.col("time").isNotNull())
    facts = rows.select(
        calendar_parts("time")["date"].alias("date"),
        F.explode(F.array(
            F.struct(F.lit("comment").alias("kind"), F.col("id").cast("string").alias("key")),
            F.struct(F.lit("author").alias("kind"), F.col("author").alias("key")),
        )).alias("fact"),
    ).select("date", "fact.kind", "fact.key").where(F.col("key").isNotNull())
    unique = facts.dropDuplicates(["date", "kind", "key"])
    counts = unique.groupBy("date").agg(
        F.sum((F.col("kind") == "comment").cast("long")).alias("comments"),
        F.sum((F.col("kind") == "author").cast("long")).alias("commenters"))
    return (_writer(counts, checkpoint, trigger, "daily_comment_counts").outputMode("update")
            .foreachBatch(_append_changes(target)).start())


def start_late_comment_counts(comments: DataFrame, target: str, checkpoint: str,
                              lateness: str = "2 hours", trigger: Trigger | None = None
                              ) -> StreamingQuery:
    """Hourly clean comment counts, each hour closed once the watermark passes it.

    A comment arriving after its hour closed (more than ``lateness`` behind
    the latest event time seen) is dropped.  Copies are de-duplicated within
    the watermark, so state stays bounded by the lateness allowance.
    """
    rows = (_clean_comment_rows(comments).where(F.col("time").isNotNull())
            .withColumn("event_time", F.timestamp_seconds("time"))
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["id"]))
    counts = (rows.groupBy(F.window("event_time", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("comments"))
              .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                      "comments"))
    return (_writer(counts, checkpoint, trigger, "late_comment_counts")
            .format("parquet").outputMode("append").start(target))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
