"""Writing extracts and reports.

Executors write their own part files in parallel; nothing is funnelled
through the driver.  JSON output writes null fields explicitly so that every
line carries every key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.session import ensure_checkpoint_dir, join_path

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def write_jsonl(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write JSON Lines into a new folder ``path``; fail if it exists.

    Output is never merged with, nor written over, an earlier run's files:
    each run writes a complete extract to a folder of its own.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path, compression=compression)
    return path


def versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The versions of an extract in ``folder``, each with whether it was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for status in files.listStatus(path):
        name = re.fullmatch(r"version-(\d+)", status.getPath().getName())
        if name:
            found[int(name[1])] = files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def next_version(spark: SparkSession, folder: str) -> str:
    """Path of the version that takes the place of the current one in ``folder`` once it is written.

    Nothing is deleted, so readers of the current version are not disturbed and a failed export
    leaves it in force.  Earlier versions can be removed by whoever looks after the storage.
    """
    return join_path(folder, f"version-{max(versions(spark, folder), default=0) + 1:06d}")


def current_version(spark: SparkSession, folder: str) -> str:
    """Path of the newest complete version of the extract in ``folder``."""
    complete = [number for number, done in versions(spark, folder).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete extract in {folder}")
    return join_path(folder, f"version-{max(complete):06d}")


def number_rows(df: DataFrame, order_by: str, out: str = "row_number") -> DataFrame:
    """Number rows 1..n in ascending ``order_by`` (a unique key) without a global window.

    Rows are range-partitioned and sorted within partitions, each row takes
    its index inside the partition, and per-partition counts (one row per
    partition, a size bounded by the partition count) give each partition its
    offset.  The partitioned data is checkpointed so a recomputation after a
    lost executor sees the same partitions and numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(F.col(order_by))
              .sortWithinPartitions(order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _INDEX_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_pid", (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, F.col("_off") + F.col("_idx") + 1).drop(
        "_mid", "_pid", "_idx", "_off")


def with_batches(df: DataFrame, order_by: str, rows: int = 5000, out: str = "batch") -> DataFrame:
    """Add ``batch = (number - 1) div rows + 1`` for rows numbered by ``order_by``.

    Every batch but the last holds exactly ``rows`` rows; no batch is empty.
    """
    if rows <= 0:
        raise ValueError("rows must be positive")
    numbered = number_rows(df, order_by, "_number")
    return numbered.withColumn(
        out, (F.floor((F.col("_number") - 1) / rows) + 1).cast("int")).drop("_number")


def write_jsonl_batches(df: DataFrame, path: str, order_by: str, rows: int = 5000) -> DataFrame:
    """Write numbered batches of ``rows`` rows as ``batch=N`` JSON Lines folders under a new ``path``.

    Each batch goes to one task (a batch is at most ``rows`` rows), so each
    folder holds one file.  Returns the rows with their batch number.
    """
    batched = with_batches(df, order_by, rows)
    (batched.repartition("batch").sortWithinPartitions("batch", order_by)
     .write.mode("errorifexists").option("ignoreNullFields", "false")
     .partitionBy("batch").json(path))
    return batched


def write_report(df: DataFrame, root: str, name: str, fmt: str = "json") -> str:
    """Save an ordered report in its own folder ``root/name``; fail if that exists.

    ``fmt`` is a format that Spark writes, or ``json.gz``: JSON Lines in compressed files.
    """
    path = join_path(root, *name.split("/"))
    if fmt in ("json", "json.gz"):
        return write_jsonl(df, path, "gzip" if fmt == "json.gz" else "none")
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """The rows of a report that :func:`write_report` saved in ``path``, in no order."""
    return spark.read.schema(schema).format(fmt.removesuffix(".gz")).load(path)
