"""Session settings and the shared folders jobs write to.

Jobs never invent a machine-local folder on a cluster.  Intermediate tables
and checkpoints go under the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only a local-mode session without that
setting (a laptop or a test run) gets a fresh temporary folder.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session key naming the root under which jobs save reports and extracts.
OUTPUT_ROOT_KEY = "spark.threadlens.output.dir"
# Session key naming the run.  Unset, every job writes to fresh folders.  Set, a report's folder is
# fixed by run and job, so a report is never written twice, and extracts and streams have one folder
# for all runs: a new extract takes the place of the last one, and a stream goes on where it stopped.
RUN_KEY = "spark.threadlens.run"
# Session key naming the file format of saved reports (json, json.gz, parquet, ...).
REPORT_FORMAT_KEY = "spark.threadlens.report.format"
# Spark's setting for removing a query's shuffle files when it ends.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Text whose phrases one task takes apart: each letter comes back as about thirty bytes of counts.
TEXT_PER_TASK = 8 << 20

RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions (a mega-thread holds a tenth of all comments).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendar reports read epoch seconds; pin the zone so rendering is stable.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "threadlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster must name shared storage in ``spark.checkpoint.dir``.  A local
    session without one gets a fresh temporary folder, since its executors
    share the machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage all executors share")
        configured = tempfile.mkdtemp(prefix="threadlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialized(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written as a table to the shared checkpoint folder and read from there.

    ``by`` names a column of few values that later steps select by; each then reads its own files.

    Like a checkpoint it ends the lineage, so a lost executor costs no more than the present step.
    Unlike one it tells Spark the true size: estimates of a checkpoint are those of the plan that
    made it, which loops of joins multiply beyond all bounds.  What was shuffled for the table is
    given back at once; otherwise it would fill the disks until Spark collects its garbage.
    """
    spark = df.sparkSession
    path = join_path(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, partitionBy=by, compression="zstd")
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def text_tasks(df: DataFrame, *columns: str) -> int:
    """How many tasks the phrases of the text in ``columns`` should be dealt to."""
    volume = df.agg(*(F.sum(F.octet_length(name)) for name in columns)).first()
    return math.ceil(sum(part or 0 for part in volume) / TEXT_PER_TASK) or 1


@contextmanager
def dealt_to(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Run what is inside with shuffles of at least ``tasks`` parts, none merged beyond a task's text.

    The number of parts is a setting of the session, so a task's memory would grow with the tables.
    Settings that ask for smaller parts stay as they are, and all are put back at the end.
    """
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    parts = "spark.sql.shuffle.partitions"
    wanted = {parts: max(tasks, int(spark.conf.get(parts)))}
    for name, most in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", TEXT_PER_TASK),
                       ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 4 * TEXT_PER_TASK),
                       ("spark.sql.files.maxPartitionBytes", 2 * TEXT_PER_TASK)):
        wanted[name] = min(most, size(spark.conf.get(name)))
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def output_root(spark: SparkSession) -> str:
    """Root folder for saved reports: the session setting, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root
    return join_path(ensure_checkpoint_dir(spark), "threadlens-output")


def report_format(spark: SparkSession) -> str:
    """File format for saved reports: the session setting, compressed JSON Lines by default."""
    return spark.conf.get(REPORT_FORMAT_KEY, None) or "json.gz"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the output root that no earlier run used."""
    return join_path(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def report_folder(spark: SparkSession, name: str) -> str:
    """Where job ``name`` saves its reports: in the folder of the session's run, or a fresh one."""
    run = spark.conf.get(RUN_KEY, None)
    return join_path(output_root(spark), run, name) if run else fresh_folder(spark, name)


def lasting_folder(spark: SparkSession, kind: str, name: str) -> str:
    """Where job ``name`` keeps what outlives a run (``kind``: extracts, streams), or a fresh folder."""
    run = spark.conf.get(RUN_KEY, None)
    return join_path(output_root(spark), kind, name) if run else fresh_folder(spark, name)


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
