"""Finding benchmark passages in training documents, in Spark SQL functions alone.

Texts are lower-cased and cut into words.  A benchmark window is ten consecutive words of an
item; a shorter item is one window.  Winnowing keeps, of every window's runs of six words, the
one with the smallest hash.  Every run of a document is looked up among these fingerprints,
so each window that a document holds, and each longer span, is noticed.  The documents
noticed are then searched for the windows themselves, which extends hits to all they cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed, sized_for_join

WINDOW, GRAM = 10, 6
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII; null has none."""
    return F.array_remove(F.split(F.coalesce(F.translate(text, _UPPER, _LOWER), F.lit("")), _BREAKS), "")


def _run(size: int | Column) -> Column:
    """The ``size`` words from position ``at`` of ``words``."""
    return F.slice("words", F.col("at") + 1, F.lit(size) if isinstance(size, int) else size)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id, size, window, gram_size, print`` for each window of each benchmark item."""
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = (items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
               .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size)))
               .select("item_id", size.alias("size"), _run(size).alias("window")))
    gram = F.least(F.col("size"), F.lit(GRAM))
    hashes = F.transform(F.sequence(F.lit(1), F.col("size") - gram + 1),
                         lambda at: F.xxhash64(F.slice("window", at, gram)))
    return windows.select("*", gram.alias("gram_size"), F.array_min(hashes).alias("print"))


def _noticed(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, row, copies, n_words, noticed``, one row for each distinct document row."""
    found = (documents.select("doc_id", "row", words(F.col("text")).alias("words"))
             .withColumn("at", F.explode_outer(F.when(F.size("words") > 0, F.sequence(
                 F.lit(0), F.size("words") - 1)))))
    noticed = F.lit(False)
    for size in [row[0] for row in windows.select("gram_size").distinct().collect()]:
        prints = sized_for_join(windows.where(F.col("gram_size") == size)
                                .select(F.col("print").alias(f"print_{size}")).distinct())
        found = found.join(prints, F.xxhash64(_run(size)) == F.col(f"print_{size}"), "left")
        noticed = noticed | F.col(f"print_{size}").isNotNull()
    copies = F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, 1).otherwise(0))
    return found.groupBy("doc_id", "row").agg(
        copies.alias("copies"), (F.count("at") / copies).cast("long").alias("n_words"),
        F.max(noticed).alias("noticed"))


def _hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``row, at, size, item_id`` for each place where a document holds a window."""
    texts = documents.dropDuplicates(["row"]).select("row", words(F.col("text")).alias("words"))
    places = texts.where(F.size("words") > 0).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    hits = None
    for size in [row[0] for row in windows.select("size").distinct().collect()]:
        wanted = windows.where(F.col("size") == size).select(
            "item_id", "size", "window", F.xxhash64("window").alias("hash"))
        found = (places.select("row", "at", _run(size).alias("run"))
                 .join(wanted, (F.xxhash64("run") == F.col("hash")) & (F.col("run") == F.col("window")))
                 .select("row", "at", "size", "item_id"))
        hits = found if hits is None else hits.unionByName(found)
    return hits


def contaminated_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents``.

    ``n_hit`` counts the words that lie within any occurrence of a benchmark window, ``items``
    lists the ids of the items whose windows occur, in the order of their text form.  Null and
    empty texts have no words, and items without words no windows.  Repeated rows stay
    repeated; other columns are ignored.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    windows = checkpointed(benchmark_windows(benchmark))
    described = checkpointed(_noticed(documents, windows))
    if windows.isEmpty():
        hit = described.select("row", F.lit(0).cast("long").alias("n_hit"),
                               F.array().cast("array<string>").alias("items")).limit(0)
    else:
        noticed = sized_for_join(described.where("noticed").select("row").distinct())
        hits = checkpointed(_hits(documents.join(noticed, "row"), windows))
        covered = (hits.select("row", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at"))
                   .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
        items = (hits.select("row", F.col("item_id").cast("string").alias("item")).distinct()
                 .groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items")))
        hit = covered.join(items, "row")
    return (described.join(hit, "row", "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
