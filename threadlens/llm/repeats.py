"""Removing passages that an earlier document already holds, word for word.

A window is thirteen consecutive words.  A word goes if a window covers it that also starts in
a document with a smaller ``doc_id``; overlapping windows so remove maximal repeats.

1. Every seventh word of a document begins a block of seven words, and these blocks do not overlap.
   Any window holds one of them whole, so the blocks are an index of all passages.
2. Every run of seven words, wherever it begins, is looked up among the blocks of other documents.
   The places where a run meets an earlier document's block, and those blocks, are anchors.
3. Hits are extended: only the windows around anchors are compared as a whole.

Both comparisons deal hashes out by value, packed by the thousand, while the texts stay where they
are.  What the texts of one batch already tell about each other is settled there, so a passage
that very many documents share sends a few hashes a batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed, with_texts
from threadlens.llm.hashing import SECOND_WINDOW, texts_in_slices, utf8, words
from threadlens.llm.sieve import Sieve

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
"""The longest block of which every window holds a whole one."""

SHARD_BYTES = 14 << 20
"""Text whose runs one shard compares, on average."""

_BLOCK_BYTES, _WINDOW_BYTES = 4, 8
"""Bytes sent of a hash.  A second hash chooses the shard, so runs are equal only if that agrees too.

Equal blocks are only a first hint: in a shard of this size four bytes mistake one run in some thousand.
"""

_PACKET = "shard int, known boolean, hashes binary, places binary, counts binary, ids binary, rows binary"
Settle = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _planes(values: np.ndarray, size: int | None = None) -> bytes:
    """Numbers as all their lowest bytes, then all the next, which compresses well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].T.tobytes()


def _numbers(planes: bytes, kind: type, size: int | None = None) -> np.ndarray:
    size = size or np.dtype(kind).itemsize
    held = np.frombuffer(planes, np.uint8).reshape(size, -1)
    values = np.zeros((held.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, :size] = held.T
    return values.view(kind).ravel()


def _bounds(hashed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, the least ``low`` and greatest ``high`` among its equals."""
    order = np.argsort(hashed)
    begin = np.flatnonzero(np.concatenate([[True], np.diff(hashed[order]) != 0]))
    sizes = np.diff(np.append(begin, len(order)))
    least, greatest = np.empty_like(low), np.empty_like(high)
    least[order] = np.repeat(np.minimum.reduceat(low[order], begin), sizes)
    greatest[order] = np.repeat(np.maximum.reduceat(high[order], begin), sizes)
    return least, greatest


def _anchors(hashed: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that meet a block of an earlier document, or are a block that a later one meets.

    The second mask marks the runs that other batches must still see.
    """
    block = places % BLOCK == 0
    first, last = _bounds(hashed, np.where(block, ids, np.iinfo(np.int64).max), ids)
    known = (ids > first) | (block & (ids < last))
    return known, ~known | (ids == last) | (block & (ids == first))


def _later(hashed: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that an earlier document holds, and those that other batches must still see."""
    first, _ = _bounds(hashed, ids, ids)
    return ids > first, ids == first


def _near_anchors(at: np.ndarray, first: np.ndarray, anchors: pa.Array) -> np.ndarray:
    """Which of the windows that begin at ``at`` hold an anchored run."""
    marked = np.zeros(first[-1] + 1, np.int64)
    text = pc.list_parent_indices(anchors).to_numpy()
    marked[1 + first[text] + pc.list_flatten(anchors).to_numpy()] = 1
    before = np.cumsum(marked)
    return before[at + WINDOW - BLOCK + 1] > before[at]


def _dealt(shards: int, size: int, sent: int, settle: Settle):
    """Deal out the runs of ``size`` words of ``doc_id, row, text`` and perhaps ``places`` of anchors."""

    def packets(shard: np.ndarray, known: bool, hashed: np.ndarray, places: np.ndarray, text: np.ndarray,
                ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        for number in np.flatnonzero(np.diff(bounds)):
            mine = order[bounds[number]:bounds[number + 1]]
            held, counts = np.unique(text[mine], return_counts=True)
            yield (int(number), known, b"" if known else _planes(hashed[mine], sent),
                   _planes(places[mine].astype(np.uint32)), _planes(counts.astype(np.uint32)),
                   _planes(ids[held]), rows[held].tobytes())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_columns > 3:
                batch = batch.filter(pc.is_valid(batch.column(3)))
            for begin, part in texts_in_slices(batch.column(2)):
                ids, rows = (batch.column(column).slice(begin, len(part)).to_numpy() for column in (0, 1))
                found = words(part)
                at, hashed = found.windows(size)
                _, second = found.windows(size, SECOND_WINDOW)
                once = np.zeros(len(part), bool)
                once[np.unique(rows, return_index=True)[1]] = True
                wanted = once[found.text[at]]
                if batch.num_columns > 3:
                    wanted &= _near_anchors(at, found.first, batch.column(3).slice(begin, len(part)))
                at, hashed, second = at[wanted], hashed[wanted], second[wanted]
                if not len(at):
                    continue
                text = found.text[at]
                places = at - found.first[text]
                known, needed = settle(hashed, ids[text], places)
                shard = ((second >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                out = [*packets(shard[needed], False, hashed[needed], places[needed], text[needed], ids, rows),
                       *packets((rows[text] % shards)[known], True, hashed[known], places[known], text[known],
                                ids, rows)]
                kinds = [pa.int32(), pa.bool_()] + [pa.binary()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                    names=["shard", "known", "hashes", "places", "counts", "ids", "rows"])

    return dealt


def _settled(parts: int, sent: int, settle: Settle):
    """Row and place of what is known of one shard's runs, packed by the part that each row belongs to."""

    def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
        held = {name: [value.as_py() for value in table.column(name)] for name in table.column_names[2:]}
        counts = np.concatenate([_numbers(value, np.uint32) for value in held["counts"]])
        return (np.concatenate([_numbers(value, np.uint64, sent) for value in held["hashes"]]),
                np.repeat(np.concatenate([_numbers(value, np.int64) for value in held["ids"]]), counts),
                np.repeat(np.frombuffer(b"".join(held["rows"]), np.int64), counts),
                np.concatenate([_numbers(value, np.uint32) for value in held["places"]]))

    def settled(table: pa.Table) -> pa.Table:
        rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        known = table.filter(table.column("known"))
        if len(known):
            _, _, row, place = unpacked(known)
            rows.append(row)
            places.append(place)
        open_ones = table.filter(pc.invert(table.column("known")))
        if len(open_ones):
            hashed, ids, row, place = unpacked(open_ones)
            now_known, _ = settle(hashed, ids, place)
            rows.append(row[now_known])
            places.append(place[now_known])
        rows, places = np.concatenate(rows), np.concatenate(places)
        part = rows % parts
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        held = np.flatnonzero(np.diff(bounds))
        mine = [order[bounds[number]:bounds[number + 1]] for number in held]
        return pa.table({"part": pa.array(held, pa.int64()),
                         "rows": pa.array([_planes(rows[at]) for at in mine], pa.binary()),
                         "places": pa.array([_planes(places[at]) for at in mine], pa.binary())})

    return settled


def _gathered(table: pa.Table) -> pa.Table:
    """All places of each row of one part, in order and once each."""
    rows = np.concatenate([_numbers(value.as_py(), np.int64) for value in table.column("rows")])
    places = np.concatenate([_numbers(value.as_py(), np.uint32) for value in table.column("places")])
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    new = np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(places) != 0)])
    rows, places = rows[new], places[new]
    begins = np.flatnonzero(np.concatenate([[True], np.diff(rows) != 0]))
    return pa.table({"row": rows[begins], "places": pa.ListArray.from_arrays(
        pa.array(np.append(begins, len(rows)).astype(np.int32)), pa.array(places.astype(np.int32)))})


def _compared(texts: DataFrame, shards: int, size: int, sent: int, settle: Settle) -> DataFrame:
    """``row, places`` of the runs of ``size`` words that ``settle`` picks, one row for each text with any."""
    return (texts.mapInArrow(_dealt(shards, size, sent, settle), _PACKET)
            .groupBy("shard").applyInArrow(_settled(shards, sent, settle), "part long, rows binary, places binary")
            .groupBy("part").applyInArrow(_gathered, "row long, places array<int>"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in texts_in_slices(batch.column(1)):
            found, (data, _) = words(part), utf8(part)
            data = data.tobytes()
            sizes, removed, texts = [], [], []
            for text in range(len(part)):
                first, last = found.first[text], found.first[text + 1]
                keep = np.ones(last - first, bool)
                places = batch.column(2)[begin + text]
                if places.is_valid:
                    starts = places.values.to_numpy()
                    size = last - first + 1
                    keep = np.cumsum(np.bincount(starts, minlength=size)
                                     - np.bincount(starts + WINDOW, minlength=size))[:-1] == 0
                spans = np.flatnonzero(keep) + first
                sizes.append(int(last - first))
                removed.append(int(last - first - len(spans)))
                texts.append(b" ".join([data[a:b] for a, b in zip(found.start[spans].tolist(),
                                                                 found.end[spans].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(part)), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])


def _split_by(wanted: Sieve, inside: bool):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.holds(batch.column(1).to_numpy()) == inside))

    return split


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents``.

    ``kept`` joins the words that stay by one space.  Null and empty texts have no words.
    Rows with the same ``doc_id`` are not earlier than each other; other columns are ignored.
    """
    documents = with_texts(documents).select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    volume = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil(volume / SHARD_BYTES) or 1
    anchors = checkpointed(_compared(documents.where("doc_id is not null"), shards, BLOCK, _BLOCK_BYTES, _anchors))
    anchored, schema = Sieve(anchors, "row"), "doc_id long, row long, text string"
    touched = documents.mapInArrow(_split_by(anchored, True), schema)
    later = _compared(touched.join(anchors, "row", "left").select("doc_id", "row", "text", "places"),
                      shards, WINDOW, _WINDOW_BYTES, _later)
    clean = (documents.mapInArrow(_split_by(anchored, False), schema)
             .select("doc_id", "text", F.lit(None).cast("array<int>").alias("places")))
    return (touched.join(later, "row", "left").select("doc_id", "text", "places").unionByName(clean)
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string"))
