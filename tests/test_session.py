"""What writing an intermediate table leaves behind."""

from __future__ import annotations

import time

from threadlens.session import SHUFFLE_CLEANUP_KEY, materialized


def shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {name for at in range(files.size()) if (name := files.apply(at).getName()).startswith("shuffle_")}


def test_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    table = materialized(spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count())
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert sorted(map(tuple, table.collect())) == [(key, 143 if key < 6 else 142) for key in range(7)]
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == setting
