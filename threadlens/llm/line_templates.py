"""Removing boilerplate lines: lines of one template that recur across documents.

Lines are parsed by a tree of fixed depth: their number of words, then their first three words,
lead to a leaf.  Words with digits count as one variable field everywhere.  A leaf holds any
number of templates, each made of fixed words and variable fields.  Words that few lines of the
leaf have at their place can only fill a field; others may be fixed words or frequent values of
a field, so a line is tried with several templates.  Lines with a template that occurs in many
documents are dropped.  Copies and near-copies of one text count as one document, so a text
that was copied often stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import with_texts
from threadlens.llm.hashing import mixed, texts_in_slices, utf8, words
from threadlens.llm.ngram_join import near_duplicates
from threadlens.llm.sieve import Sieve
from threadlens.session import materialized

LEADING = 3
DOCUMENTS = 10
"""Documents in which a template must occur to be boilerplate."""
FIXED = 0.7
"""Share of a template's positions that must hold fixed words."""
_FIELD = np.uint64(1)


def _leaves(batches: Iterator[pa.RecordBatch], wanted: Sieve | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in texts_in_slices(batch.column(1)):
            found, (data, offsets) = words(part), utf8(part)
            if not len(found.hash):
                continue
            digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
            token = np.where(digits[found.end] > digits[found.start], _FIELD, found.hash)
            breaks = np.concatenate([[0], np.cumsum(data == 10)])
            number = breaks[found.start] - breaks[offsets[found.text]]
            first = np.flatnonzero(np.concatenate(
                [[True], (np.diff(number) != 0) | (np.diff(found.text) != 0)]))
            ends = np.append(first[1:], len(token))
            leaf = mixed((ends - first).astype(np.uint64))
            for step in range(LEADING):
                at = np.minimum(first + step, len(token) - 1)
                leaf = np.where(first + step < ends, mixed(leaf ^ token[at]), leaf)
            leaf = leaf.view(np.int64)
            keep = np.ones(len(leaf), bool) if wanted is None else wanted.holds(leaf)
            held = [batch.column(0).take(pa.array(begin + found.text[first[keep]])), pa.array(leaf[keep])]
            if wanted is None:
                yield pa.RecordBatch.from_arrays(held, names=["row", "leaf"])
                continue
            sizes = (ends - first)[keep]
            inside = np.repeat(keep, ends - first)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                pa.array(token[inside].view(np.int64)))
            size = found.end[ends[keep] - 1] - found.start[first[keep]]
            yield pa.RecordBatch.from_arrays(
                [*held, pa.array(number[first[keep]].astype(np.int32)), pa.array(size.astype(np.int64)), tokens],
                names=["row", "leaf", "line", "size", "tokens"])


def _recurring(rows: DataFrame, *key: str) -> DataFrame:
    """The values of ``key`` that occur in enough different rows."""
    return (rows.select(*key, "row").distinct().groupBy(*key).agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= DOCUMENTS).select(*key))


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The templates that each line may belong to, as hashes of their fixed words.

    Words come as ``n, hash``, rarest first, without those too rare to be fixed.  Any one of
    them may be a field as well, or several of the rarest.
    """
    for batch in batches:
        row, leaf, line, size, length, fixed = batch.columns
        offsets = fixed.offsets.to_numpy()
        hashes = fixed.values.field("hash").to_numpy()
        found = []
        for begin, end, count in zip(offsets[:-1], offsets[1:], length.to_numpy()):
            own = hashes[begin:end]
            whole, spare = np.bitwise_xor.reduce(own), int(end - begin - np.ceil(FIXED * count))
            parts = [[whole]]
            if spare > 0:
                parts += [whole ^ own, whole ^ np.bitwise_xor.accumulate(own[:spare])[1:]]
            found.append(np.concatenate(parts))
        if found:
            at = pa.array(np.repeat(np.arange(len(found)), [len(part) for part in found]))
            yield pa.RecordBatch.from_arrays(
                [row.take(at), leaf.take(at), line.take(at), size.take(at), pa.array(np.concatenate(found))],
                names=["row", "leaf", "line", "size", "template"])


def _with_templates(lines: DataFrame) -> DataFrame:
    """``row, leaf, line, size, template`` for each template that a line may belong to."""
    words_at = lines.select("row", "leaf", "line", "size", F.size("tokens").alias("length"),
                            F.posexplode("tokens").alias("at", "token"))
    often = materialized(words_at.groupBy("leaf", "at", "token").agg(F.count("*").alias("n"))
                           .where(F.col("n") >= DOCUMENTS))
    fixed = (words_at.join(often, ["leaf", "at", "token"]).groupBy("row", "leaf", "line", "size", "length")
             .agg(F.array_sort(F.collect_list(F.struct("n", F.xxhash64("at", "token").alias("hash")))).alias("fixed"))
             .where(F.size("fixed") >= FIXED * F.col("length")))
    return fixed.mapInArrow(_templates, "row long, leaf long, line int, size long, template long")


def _without_copies(parsed: DataFrame, texts: DataFrame) -> DataFrame:
    """``parsed`` with near-copies of one text under one ``row``, the old one in ``own``.

    Only texts made up mostly of recurring lines can be copies of many others.
    """
    recurring = parsed.join(_recurring(parsed, "leaf", "template"), ["leaf", "template"])
    covered = (recurring.select("row", "line", "size").distinct()
               .groupBy(F.col("row").alias("_row")).agg(F.sum("size").alias("_size")))
    sizes = texts.select("_row", F.octet_length("text").alias("_whole"))
    mostly = materialized(sizes.join(materialized(covered), "_row").where(2 * F.col("_size") >= F.col("_whole"))
                          .select("_row").distinct())
    suspects = materialized(texts.where(Sieve(mostly, "_row").may_hold("_row")).join(mostly, "_row", "left_semi")
                            .select(F.col("_row").alias("doc_id"), "text").distinct())
    parsed = parsed.withColumn("own", F.col("row"))
    if suspects.isEmpty():
        return parsed
    groups = materialized(near_duplicates(suspects).where("component_id != doc_id").select(
        F.col("doc_id").alias("row"), "component_id"))
    return parsed.join(groups, "row", "left").withColumn("row", F.coalesce("component_id", "row")).drop("component_id")


def without_boilerplate(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` freed of recurring lines, and the number of ``dropped_lines``.

    Every row stays, repeated ones too, with all its columns; equal texts count as one document, and
    null and empty texts stay as they are.  A column that
    is already called ``dropped_lines`` is replaced.
    """
    documents = with_texts(documents).drop("dropped_lines")
    names = documents.columns
    # Columns travel as one, so that none can clash with those made here.
    documents = documents.select(F.struct(*names).alias("document"), F.xxhash64("text").alias("_row"))
    texts = documents.select("_row", F.col("document")["text"].alias("text"))
    leaves = materialized(_recurring(texts.mapInArrow(
        lambda batches: _leaves(batches, None), "row long, leaf long"), "leaf"))
    wanted = Sieve(leaves, "leaf")
    lines = materialized(texts.mapInArrow(
        lambda batches: _leaves(batches, wanted),
        "row long, leaf long, line int, size long, tokens array<long>").join(leaves, "leaf").distinct())
    parsed = _without_copies(materialized(_with_templates(lines)), texts)
    boilerplate = parsed.join(_recurring(parsed, "leaf", "template"), ["leaf", "template"])
    dropped = materialized(boilerplate.groupBy(F.col("own").alias("_row")).agg(
        F.collect_set("line").alias("_lines")))
    text = F.col("document")["text"]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("_lines", at)), "\n")

    def columns(text: Column, count: Column) -> list[Column]:
        return [*((text if name == "text" else F.col("document")[name]).alias(name) for name in names),
                count.cast("int").alias("dropped_lines")]

    # Texts that keep all their lines are most of the volume, and stay where they are.
    shortened = Sieve(dropped, "_row").may_hold("_row")
    cut = documents.where(shortened).join(dropped, "_row", "left").select(*columns(
        F.when(F.col("_lines").isNotNull(), kept).otherwise(text), F.coalesce(F.size("_lines"), F.lit(0))))
    return documents.where(~shortened).select(*columns(text, F.lit(0))).unionByName(cut)
