"""Ranked search: the documents that match each item best, by rare terms and length.

The terms of all items are dealt to a few owners, the heaviest terms to the first.  Documents are
dealt to shards of some thousand.  A bundle of items visits one owner after the other: each adds
what its terms contribute to the bundle's accumulators, one for each item and document that share a
term, and passes them on.  Contributions are whole numbers, so their order does not matter.

After each visit every item has a score that ten documents are sure to reach.  A document that
cannot reach it, even with the most that all later owners may add, is dropped, and common terms add
only to documents that are still in the race.  The result is the same as without dropping.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed, with_texts
from threadlens.llm.hashing import texts_in_slices, words
from threadlens.llm.sieve import Sieve
from threadlens.operators.stats import top_n_per_group

TERM_BYTES = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
DELIMITERS = bytes(set(range(256)) - set(TERM_BYTES))

OWNERS = (0.05, 0.2, 0.5, 1.0)
"""Up to which share of all occurrences each owner's terms reach, heaviest terms first."""
SHARD = 4096
"""Documents in a shard, on average."""
BUNDLE_ITEMS, BUNDLE_TERMS = 256, 1 << 20
"""Items that travel together, and roughly how many terms they have at most."""


def _terms_of(wanted: Sieve | None):
    """Each text's number of terms, and its distinct terms in ``wanted`` with their counts."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in texts_in_slices(batch.column(1)):
                found = words(part, DELIMITERS, lower=True)
                term, text = found.hash.view(np.int64), found.text
                if wanted is not None:
                    held = wanted.holds(term)
                    term, text = term[held], text[held]
                order = np.lexsort((term, text))
                term, text = term[order], text[order]
                first = np.flatnonzero(np.concatenate(
                    [[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])) if len(term) else np.zeros(0, np.int64)
                counts = np.diff(np.append(first, len(term)))
                offsets = pa.array(np.searchsorted(text[first], np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)), pa.array(np.diff(found.first).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(term[first])),
                     pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))],
                    names=["id", "size", "terms", "counts"])

    return terms


def _indexed(rows: DataFrame, key: str, wanted: Sieve | None = None) -> DataFrame:
    kind = rows.schema[key].dataType.simpleString()
    return with_texts(rows).select(F.col(key).alias("id"), "text").mapInArrow(
        _terms_of(wanted), f"id {kind}, size long, terms array<long>, counts array<long>")


@dataclass
class Owner:
    """Terms of one owner within one bundle, in ascending order, and the items that hold each."""

    terms: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    items: np.ndarray
    here: np.ndarray
    """The most that this owner and all later ones can add for each item."""
    later: np.ndarray
    """The same without this owner."""


def _owners(table: pa.Table, items: int) -> list[Owner]:
    """Deal the terms of a bundle: ``item, term, weight, df, most``, the last for a whole document."""
    item, term, weight, often, most = (
        table.column(name).to_numpy() for name in ("item", "term", "weight", "df", "most"))
    terms, at = np.unique(term, return_index=True)
    heaviest = np.argsort(-weight[at], kind="stable")
    share = np.cumsum(often[at][heaviest]) / max(often[at].sum(), 1)
    owner_of = np.zeros(len(terms), np.int64)
    owner_of[heaviest] = np.minimum(np.searchsorted(OWNERS, share), len(OWNERS) - 1)
    owner = owner_of[np.searchsorted(terms, term)]
    bound = np.zeros((len(OWNERS) + 1, items), np.int64)
    np.add.at(bound, (owner, item), weight * most)
    bound = bound[::-1].cumsum(axis=0)[::-1]
    owners = []
    for number in range(len(OWNERS)):
        mine = np.flatnonzero(owner == number)
        mine = mine[np.argsort(term[mine], kind="stable")]
        held, first = np.unique(term[mine], return_index=True)
        owners.append(Owner(held, weight[mine][first], np.append(first, len(mine)), item[mine],
                            bound[number], bound[number + 1]))
    return owners


def _postings(owner: Owner, every: bool):
    """The part of each document that ``owner`` needs; ``every`` keeps documents without its terms."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            document = pc.list_parent_indices(terms).to_numpy()
            term, count = pc.list_flatten(terms).to_numpy(), pc.list_flatten(batch.column("counts")).to_numpy()
            at = np.minimum(np.searchsorted(owner.terms, term), max(len(owner.terms) - 1, 0))
            held = owner.terms[at] == term if len(owner.terms) else np.zeros(len(term), bool)
            offsets = pa.array(np.searchsorted(document[held], np.arange(batch.num_rows + 1)), pa.int32())
            out = pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("row"), batch.column("id"), batch.column("damping"),
                 pa.ListArray.from_arrays(offsets, pa.array(at[held].astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(count[held]))],
                names=["shard", "row", "id", "damping", "at", "counts"])
            yield out if every else out.filter(pa.array(np.diff(offsets.to_numpy()) > 0))

    return postings


def _share(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth in a document, in millionths of its weight."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table.column(name).combine_chunks()).to_numpy(zero_copy_only=False)


def _visit(owner: Owner, sure: np.ndarray, limit: int, last: bool):
    """Add an owner's contributions to the accumulators of one shard."""

    def visit(carried: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.combine_chunks()
        before = {name: _flat(carried, name) for name in ("items", "rows", "scores")} if carried.num_rows else None
        row = postings.column("row").to_numpy()
        rows = np.union1d(row, before["rows"]) if before else np.unique(row)
        scores = np.zeros((len(sure), len(rows)), np.int64)
        if before:
            scores[before["items"], np.searchsorted(rows, before["rows"])] = before["scores"]
        # Documents new to an item can't win any more once all terms left are worth too little.
        closed = owner.here < sure
        entered = scores > 0
        if postings.num_rows:
            lists = postings.column("at").combine_chunks()
            of = pc.list_parent_indices(lists).to_numpy()
            at, count = pc.list_flatten(lists).to_numpy(), _flat(postings, "counts")
            value = owner.weights[at] * _share(count, postings.column("damping").to_numpy()[of])
            place = np.searchsorted(rows, row)[of]
            for begin in range(0, len(at), 1 << 16):
                part = slice(begin, begin + (1 << 16))
                size = owner.first[at[part] + 1] - owner.first[at[part]]
                which = np.repeat(np.arange(len(size)), size)
                inner = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
                item = owner.items[owner.first[at[part]][which] + inner]
                spot, add = place[part][which], value[part][which]
                open_ = ~closed[item] | entered[item, spot]
                np.add.at(scores, (item[open_], spot[open_]), add[open_])
        keep = (scores > 0) & (scores + owner.later[:, None] >= sure[:, None])
        if last:
            ids = postings.column("id").combine_chunks()
            order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
            rank = np.empty(len(rows), np.int64)
            source = np.empty(len(rows), np.int64)
            rank[np.searchsorted(rows, row[order])] = np.arange(len(order))
            source[np.searchsorted(rows, row)] = np.arange(len(row))
            best_items, best_spots = [], []
            for item in np.flatnonzero(keep.any(axis=1)):
                spots = np.flatnonzero(keep[item])
                spots = spots[np.lexsort((rank[spots], -scores[item, spots]))[:limit]]
                best_items.append(np.full(len(spots), item))
                best_spots.append(spots)
            item = np.concatenate([np.zeros(0, np.int64), *best_items])
            spot = np.concatenate([np.zeros(0, np.int64), *best_spots])
            return pa.table({"item": pa.array(item, pa.int32()), "id": ids.take(pa.array(source[spot])),
                             "score": scores[item, spot]})
        item, spot = np.nonzero(keep)
        most = min(limit, scores.shape[1])
        best = -np.partition(-scores, most - 1, axis=1)[:, :most] if most else np.zeros((len(sure), 0), np.int64)
        shard = (carried if carried.num_rows else postings).column("shard")[0].as_py()
        return pa.table({
            "shard": [shard], "items": pa.array([item.astype(np.int32)]), "rows": pa.array([rows[spot]]),
            "scores": pa.array([scores[item, spot]]), "best": pa.array([best.ravel()])},
            schema=pa.schema([("shard", pa.int64()), ("items", pa.list_(pa.int32())), ("rows", pa.list_(pa.int64())),
                              ("scores", pa.list_(pa.int64())), ("best", pa.list_(pa.int64()))]))

    return visit


def _surely_reached(carried: DataFrame, items: int, limit: int) -> np.ndarray:
    """For each item the score that ``limit`` documents have reached; 0 if fewer have any."""
    best = carried.select(F.posexplode("best").alias("at", "score"), F.size("best").alias("n")).where("score > 0")
    best = best.select(F.floor(F.col("at") * items / F.col("n")).cast("int").alias("item"), "score")
    tenth = top_n_per_group(best, ["item"], [F.desc("score")], limit).where(F.col("rank") == limit)
    sure = np.zeros(items, np.int64)
    for row in tenth.select("item", "score").collect():
        sure[row["item"]] = row["score"]
    return sure


def best_matches(documents: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``limit`` best documents for each item.

    ``documents`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are
    ignored.  Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z lower-cased.  Equal scores are ranked by ascending ``doc_id``.  Only scores above 0 count, so
    an item may have fewer matches, or none if its text is null or holds no known term.  Rows that
    share an ``item_id`` are one item with the terms of all.  Each row of ``documents`` is a document
    of its own, repeated rows too; those with null or empty texts are never found.
    """
    asked = checkpointed(_indexed(items, "item_id").select("id", F.explode("terms").alias("term")).distinct())
    index = _indexed(documents, "doc_id", Sieve(asked, "term"))
    index = checkpointed(index.where("size > 0").withColumn("row", F.monotonically_increasing_id()))
    held = index.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    total, length = held["documents"], max(held["terms"] or 0, 1)
    damping = F.lit(10) + F.expr(f"90L * size * {total}L div {length}L")
    index = index.withColumn("damping", damping).withColumn("shard", F.col("row") % max(math.ceil(total / SHARD), 1))

    occurring = index.select("damping", F.explode(F.arrays_zip("terms", "counts")).alias("of"))
    share = F.expr("1000000000L * of.counts div (1000L * of.counts + 8L * damping)")
    weighed = checkpointed(
        occurring.groupBy(F.col("of.terms").alias("term")).agg(F.count("*").alias("df"), F.max(share).alias("most"))
        .join(asked.select("term").distinct(), "term", "left_semi")
        .withColumn("weight", F.floor(1000 * F.log((2 * total + 2) / (2 * F.col("df") + 1)))))

    sizes = asked.agg(F.count_distinct(F.struct("id")).alias("items"), F.count("*").alias("terms")).first()
    bundles = max(math.ceil(sizes["items"] / BUNDLE_ITEMS), math.ceil(sizes["terms"] / BUNDLE_TERMS), 1)
    asked = asked.withColumn("bundle", F.pmod(F.xxhash64("id"), F.lit(bundles)))
    found = [_bundle(asked.where(F.col("bundle") == number), weighed, index, limit) for number in range(bundles)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def _bundle(asked: DataFrame, weighed: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """The best documents for the items of one bundle."""
    spark = index.sparkSession
    table = asked.join(weighed, "term").select("id", "term", "weight", "df", "most").toArrow()
    ids = table.column("id").combine_chunks().dictionary_encode("encode")
    names, table = ids.dictionary, table.append_column("item", ids.indices.cast(pa.int64()))
    owners, sure, carried = _owners(table, len(names)), np.zeros(len(names), np.int64), None
    kind = index.schema["id"].dataType.simpleString()
    for number, owner in enumerate(owners):
        last = number == len(owners) - 1
        postings = index.mapInArrow(_postings(owner, last), f"shard long, row long, id {kind}, damping long, "
                                                            "at array<int>, counts array<long>")
        if carried is None:
            carried = spark.createDataFrame([], "shard long, items array<int>, rows array<long>, "
                                                "scores array<long>, best array<long>")
        columns = (f"item int, id {kind}, score long" if last else
                   "shard long, items array<int>, rows array<long>, scores array<long>, best array<long>")
        carried = (carried.drop("best").groupBy("shard").cogroup(postings.groupBy("shard"))
                   .applyInArrow(_visit(owner, sure, limit, last), columns))
        if not last:
            carried = checkpointed(carried)
            sure = np.maximum(sure, _surely_reached(carried, len(names), limit))
    named = spark.createDataFrame(pa.table({"item": pa.array(range(len(names)), pa.int32()), "item_id": names}))
    best = top_n_per_group(carried, ["item"], [F.desc("score"), F.asc("id")], limit)
    return best.join(F.broadcast(named), "item").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")
