"""Near-duplicate vectors by binary codes of randomly rotated vectors.

Vectors are scaled to length one and rotated at random.  The signs of the result are the code;
a stored factor, the vector's projection on its code, turns matching signs into an unbiased
estimate of an inner product, whose error is bounded with high probability.  Only pairs whose
upper bound reaches the limit are computed exactly, in double precision.

Pairs are sought among vectors that share one of several keys, each made of signs of its own
rotation.  With more vectors a key has more signs and there are more keys, so comparisons grow much
slower than the pairs.  Equal vectors are one class with a count.  A pair is counted in the first key that it
shares.  Keys with very many vectors are cut into chunks that meet two by two in separate
tasks, so nothing is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import checkpointed, connected_components

LIMIT = 0.9
CROWD = 1024
"""Vectors without likeness that share a key, about.  Fewer need more keys, so more copies of a vector."""
MISSED = 1e-3
"""Highest chance that a pair at the limit shares no key."""
DEVIATIONS = 4.0
CHUNK = 2048


@lru_cache
def _rotations(dimensions: int, seed: int, count: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
                           for _ in range(count)], axis=1)


def key_bits(vectors: int) -> int:
    """Signs in a key, so that its group stays as large when there are more vectors."""
    return max(1, math.ceil(math.log2(max(vectors, 1) / CROWD)))


def key_count(bits: int) -> int:
    """Keys of ``bits`` signs needed so that a pair at the limit shares one but for the chance ``MISSED``."""
    same = (1 - np.arccos(LIMIT) / np.pi) ** bits
    return int(np.ceil(np.log(MISSED) / np.log(1 - same)))


def _keyed(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Each usable vector's class id, unit vector in double precision and keys."""
    count = key_count(bits)
    for batch in batches:
        usable, units = [], []
        for value in batch.column(1):
            vector = np.array(value.values, np.float64) if value.is_valid else np.zeros(0)
            largest = np.abs(vector).max() if len(vector) else 0.0
            fine = bool(np.isfinite(largest) and largest > 0)
            usable.append(fine)
            units.append((vector / largest) / np.linalg.norm(vector / largest) if fine else None)
        classes, keys = [None] * len(units), [None] * len(units)
        sizes = {len(unit) for unit in units if unit is not None}
        for size in sizes:
            at = [place for place, unit in enumerate(units) if unit is not None and len(unit) == size]
            signs = np.stack([units[place] for place in at]) @ _rotations(
                size, 1, -(-count * bits // size))[:, :count * bits] > 0
            numbers = signs.reshape(len(at), count, bits) @ (1 << np.arange(bits))
            for place, row in zip(at, numbers):
                keys[place] = row.astype(np.int32)
        held = [None if unit is None else unit.tobytes() for unit in units]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(held, pa.binary()), pa.array(keys, pa.list_(pa.int32()))],
            names=["vec_id", "unit", "keys"])


def _estimated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs may reach the limit, by the codes of the left and the right vectors."""
    size = left.shape[1]
    rotation = _rotations(size, 2, 1)
    a, b = left @ rotation, right @ rotation
    code = np.where(a > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(size))
    factor = np.abs(a).sum(axis=1) / np.sqrt(size)
    estimate = (code @ b.astype(np.float32).T) / factor[:, None].astype(np.float32)
    error = DEVIATIONS * np.sqrt((1 - factor ** 2).clip(0) / factor ** 2 / max(size - 1, 1))
    # An error applies to the part of the right vector that is square to the left one.
    return estimate + error[:, None].astype(np.float32) * np.sqrt(1 - LIMIT ** 2) >= LIMIT - 1e-5


def _joined(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``roots`` after each pair's groups have become one; a root is its own root."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _tile(table: pa.Table) -> pa.Table:
    """Links within one tile: two chunks of the vectors that share a key.

    Each linked class comes with the number of its links and the root of the group that links
    within the tile form, so the rows connect all that the links do.
    """
    sizes = np.array([len(value.as_buffer()) for value in table.column("unit")])
    classes, side = (table.column(name).to_numpy() for name in ("class", "side"))
    copies, number = table.column("copies").to_numpy(), table.column("number")[0].as_py()
    keys = np.stack([row.values.to_numpy()[:number + 1] for row in table.column("keys")])
    same_chunk = not side.any()
    n, roots = np.zeros(len(classes), np.int64), np.arange(len(classes))
    for size in np.unique(sizes):
        left = np.flatnonzero((sizes == size) & (side == 0))
        right = left if same_chunk else np.flatnonzero((sizes == size) & (side == 1))
        if not len(left) or not len(right):
            continue
        units = {place: np.frombuffer(table.column("unit")[int(place)].as_buffer(), np.float64)
                 for place in np.union1d(left, right)}
        a, b = (np.stack([units[place] for place in places]) for places in (left, right))
        for begin in range(0, len(left), 512):
            part = a[begin:begin + 512]
            i, j = np.nonzero(_estimated(part, b))
            keep = classes[left[begin + i]] != classes[right[j]]
            if same_chunk:
                keep &= begin + i < j
            i, j = i[keep], j[keep]
            exact = np.concatenate([np.einsum("ij,ij->i", part[i[at:at + 65536]], b[j[at:at + 65536]])
                                    for at in range(0, len(i), 65536)] or [np.zeros(0)])
            i, j = left[begin + i[exact >= LIMIT]], right[j[exact >= LIMIT]]
            fresh = np.ones(len(i), bool)
            for earlier in range(number):
                fresh &= keys[i, earlier] != keys[j, earlier]
            i, j = i[fresh], j[fresh]
            np.add.at(n, i, copies[j])
            np.add.at(n, j, copies[i])
            roots = _joined(roots, i, j)
    linked = np.flatnonzero(n)
    return pa.table({"class": classes[linked], "n": n[linked], "root": classes[roots[linked]]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors link when their cosine is at least 0.9.  A vector that is null, empty or zero, or
    holds a null or a non-finite number, links with nothing; vectors of different lengths don't
    link.  ``component_id`` is the smallest ``vec_id`` that links lead to.
    """
    bits = key_bits(vectors.count())
    rows = checkpointed(vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(
        lambda batches: _keyed(batches, bits), "vec_id long, unit binary, keys array<int>").withColumn(
        "class", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))))
    classes = checkpointed(rows.where("class is not null").groupBy("class").agg(
        F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys")))
    keyed = classes.select("class", F.posexplode("keys").alias("number", "key"))
    chunks = keyed.groupBy("number", "key").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"),
                                                F.count("*").alias("members")).where("members > 1")
    placed = keyed.join(chunks, ["number", "key"]).withColumn(
        "own", F.pmod(F.xxhash64("class", F.lit(7)), F.col("chunks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)"))).select(
        "number", "key", "class", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    found = checkpointed(met.join(classes, "class").groupBy("number", "key", "a", "b").applyInArrow(
        _tile, "class long, n long, root long"))
    links = found.groupBy("class").agg(F.sum("n").alias("n"))
    groups = connected_components(found, "class", "root").withColumnRenamed("node", "class")
    named = (rows.select("vec_id", "class").join(classes.select("class", "copies"), "class", "left")
             .join(links, "class", "left").join(groups, "class", "left")
             .withColumn("group", F.coalesce("component", "class")))
    first = named.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("first"))
    return named.join(first, "group", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("first", "vec_id").alias("component_id"),
        (F.coalesce("first", "vec_id") == F.col("vec_id")).alias("kept"))
