"""Documents that share most of their word n-grams: an exact Jaccard join on Spark.

A document's set holds its distinct runs of five lower-cased words.  Two documents link when
``100 * |common| >= 75 * |either|``.

1. Documents with equal sets form one class, so copies are compared once.
2. Each class gets 64 keys, each of three minimum hashes.  Classes that link share a key but
   for a chance below 10^-15, far less than that of two hashes clashing by accident.
3. Classes that share a key are first compared with one of them, and then those outside the key's
   largest group with one member of it.  This joins most groups of near copies with a row per copy.
   What is left apart is compared in tiles of one key and one band of set
   sizes, each class outside the tile's largest group with all the others, so no link between groups
   is lost and the pairs within a group are never listed.
4. Every comparison starts with 1024-bit signatures: bits that differ are elements that differ,
   which bounds the overlap from above.  Pairs that pass are decided by intersecting their sorted
   arrays.  Arrays lie in blocks of bounded size, each once; a class visits a block once with all
   its partners there.  A block passes on only the links that join two groups, so its output grows
   with its classes, not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import connected_components, with_texts
from threadlens.llm.hashing import mixed, texts_in_slices, words
from threadlens.llm.sieve import Sieve
from threadlens.session import materialized

SHINGLE = 5
SIMILAR = 75
BANDS, ROWS = 64, 3
SIGNATURE_LONGS = 16
TILE = 4096
BLOCK = 1 << 20
"""Elements in a block of arrays, on average."""
_FACTORS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_MIX = mixed(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's set as sorted distinct hashes.

    A text of fewer words has its whole word sequence as the only element; one without words,
    or a null, has an empty set.
    """
    for _, part in texts_in_slices(texts):
        found = words(part, lower=True)
        at, hashed = found.windows(size)
        bounds = np.searchsorted(at, found.first)
        for text in range(len(part)):
            first, last = found.first[text], found.first[text + 1]
            if 0 < last - first < size:
                sequence = np.uint64(last - first)
                for word in found.hash[first:last]:
                    sequence = mixed(np.array([sequence ^ word]))[0]
                yield np.array([sequence], np.uint64)
            else:
                yield np.unique(hashed[bounds[text]:bounds[text + 1]])


def _class_of(elements: np.ndarray) -> int:
    """An id that equal sets share."""
    total = np.add.reduce(mixed(elements), keepdims=True) ^ np.uint64(len(elements))
    return int(mixed(total).view(np.int64)[0])


def _keys(elements: np.ndarray) -> np.ndarray:
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), 1024):
        np.minimum(lowest, (short[begin:begin + 1024, None] * _FACTORS).min(axis=0), out=lowest)
    rows = lowest.astype(np.uint64).reshape(BANDS, ROWS)
    key = _MIX.copy()
    for row in range(ROWS):
        key = mixed(key ^ rows[:, row])
    return key.view(np.int64)


def _signature(elements: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * SIGNATURE_LONGS, np.uint8)
    bits[elements & np.uint64(64 * SIGNATURE_LONGS - 1)] = 1
    return np.packbits(bits).view(np.int64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes, sizes, keys, signatures = [], [], [], []
        for elements in shingle_sets(batch.column(1)):
            sizes.append(len(elements))
            classes.append(_class_of(elements) if len(elements) else None)
            keys.append(_keys(elements) if len(elements) else None)
            signatures.append(_signature(elements) if len(elements) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
            names=["doc_id", "row", "class", "n_shingles", "keys", "signature"])


def _arrays_of(wanted: Sieve):
    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.holds(batch.column(0).to_numpy())))
            held = [elements.tobytes() for elements in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())],
                                             names=["row", "elements"])

    return arrays


def _confirmed(visits: pa.Table, block: pa.Table) -> pa.Table:
    """Links between classes that visit a block and those in it, one for each two groups they join.

    Partners within one group, or joined before, are not compared.
    """
    held = {number: at for at, number in enumerate(block.column("class").to_pylist())}
    arrays = block.column("elements")
    above: dict[int, int] = {}

    def top(group: int) -> int:
        while (higher := above.get(group, group)) != group:
            above[group] = above.get(higher, higher)
            group = higher
        return group

    found = []
    for one, group, elements, others in zip(*(visits.column(name) for name in ("a", "group", "elements", "others"))):
        one, group, left = one.as_py(), group.as_py(), np.frombuffer(elements.as_buffer(), np.uint64)
        for partner in others.as_py():
            other, its = partner["class"], partner["group"]
            if top(group) == top(its):
                continue
            right = np.frombuffer(arrays[held[other]].as_buffer(), np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= SIMILAR * (len(left) + len(right) - common):
                above[top(group)] = top(its)
                found.append((one, other))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _may_link(left: str, right: str) -> Column:
    """Whether two signatures and sizes leave room for a link."""
    differ = sum((F.bit_count(F.col(f"{left}.signature")[i].bitwiseXOR(F.col(f"{right}.signature")[i]))
                  for i in range(SIGNATURE_LONGS)), F.lit(0))
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    overlap = F.least((sizes - differ) / 2, F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles"))
    return 100 * overlap >= SIMILAR * (sizes - overlap)


def _row_id(documents: DataFrame) -> Column:
    """An id of a row's contents; repeated rows share it."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def _arrays(documents: DataFrame, classes: DataFrame, keyed: DataFrame) -> DataFrame:
    """``class, elements`` of every class that shares a key, read from one of its documents."""
    readers = materialized(classes.join(keyed, "class", "left_semi").select("class", "row"))
    return materialized(
        documents.select(_row_id(documents).alias("row"), "text")
        .mapInArrow(_arrays_of(Sieve(readers, "row")), "row long, elements binary")
        .join(readers, "row").dropDuplicates(["class"]).select("class", "elements"))


def _block_of(column: str, blocks: int) -> Column:
    return F.pmod(column, F.lit(blocks)).cast("int")


def _links(visits: DataFrame, arrays: DataFrame, blocks: int) -> DataFrame:
    """Those links among ``a, group, block, others`` that join two groups."""
    visitors = visits.join(arrays.select(F.col("class").alias("a"), F.col("elements").alias("elements")), "a")
    members = arrays.select(_block_of("class", blocks).alias("block"), F.col("class").alias("class"),
                            F.col("elements").alias("elements"))
    return materialized(visitors.groupBy("block").cogroup(members.groupBy("block"))
                        .applyInArrow(_confirmed, "a long, b long"))


def _near_one(keyed: DataFrame, classes: DataFrame, blocks: int) -> DataFrame:
    """Each first class of a key with those that share it and may link: ``a, group, block, others``.

    Every class is a group of its own so far.
    """
    keyed = keyed.select("class", F.explode("keys").alias("key"))
    shared = materialized(keyed.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("last")).where("a < last"))
    pairs = (keyed.join(shared.select("key", "a"), "key").where("a < class")
             .select("a", F.col("a").alias("a_group"), F.col("class").alias("b"), F.col("class").alias("b_group")))
    return _partners(pairs, classes, blocks)


def _near_largest(grouped: DataFrame, classes: DataFrame, blocks: int) -> DataFrame:
    """One member of each key's largest group with the classes outside it that may link to it."""
    largest = (grouped.groupBy("key", "group")
               .agg(F.count("*").alias("n"), F.min_by("class", F.xxhash64("class")).alias("a"))
               .groupBy("key").agg(F.max_by(F.struct("group", "a"), F.struct("n", "group")).alias("of")))
    pairs = (grouped.join(materialized(largest), "key").where("group != of.group")
             .select(F.col("of.a").alias("a"), F.col("of.group").alias("a_group"), F.col("class").alias("b"),
                     F.col("group").alias("b_group")))
    return _partners(pairs, classes, blocks)


def _grouped(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """``keyed`` with the ``group`` that each class belongs to so far."""
    return (keyed.join(groups.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("group", F.coalesce("component", "class")).drop("component"))


def _divided(grouped: DataFrame) -> DataFrame:
    """``key, class, group`` of the keys whose classes lie in several groups.

    The classes of all other keys are linked already, so no later step needs them.
    """
    several = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("key"))
    return materialized(grouped.join(materialized(several), "key"))


def _partners(pairs: DataFrame, classes: DataFrame, blocks: int) -> DataFrame:
    """Pairs whose signatures allow a link, as one row for each ``a`` and block."""
    partner = F.struct(F.col("b").alias("class"), F.col("b_group").alias("group"))
    return (_allowed(pairs.distinct(), classes)
            .groupBy("a", F.col("a_group").alias("group"), _block_of("b", blocks).alias("block"))
            .agg(F.collect_list(partner).alias("others")))


def _allowed(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    left = classes.select(F.col("class").alias("a"), "n_shingles", "signature").alias("left")
    right = classes.select(F.col("class").alias("b"), "n_shingles", "signature").alias("right")
    return pairs.join(left, "a").join(right, "b").where(_may_link("left", "right")).select(pairs.columns)


def _tiles_of(blocks: int):
    def tiles(table: pa.Table) -> pa.Table:
        """Partners within some tiles whose signatures allow a link, between different groups."""
        tile, classes, groups, sizes, apart = (
            table.column(name).to_numpy() for name in ("tile", "class", "group", "n_shingles", "apart"))
        bits = np.concatenate([part.flatten().to_numpy() for part in table.column("signature").chunks]).reshape(
            -1, SIGNATURE_LONGS).view(np.uint64)
        order = np.lexsort((apart, tile))
        begins = np.flatnonzero(np.concatenate([[True], np.diff(tile[order]) != 0]))
        partners: dict[tuple[int, int, int], list[np.ndarray]] = {}
        for begin, end in zip(begins, np.append(begins[1:], len(order))):
            rows = order[begin:end]
            middle = int(np.searchsorted(apart[rows], True))
            others = rows[:middle]
            for one in rows[middle:] if middle else ():
                total = sizes[others] + sizes[one]
                differ = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
                overlap = np.minimum((total - differ) / 2, np.minimum(sizes[others], sizes[one]))
                fits = (100 * overlap >= SIMILAR * (total - overlap)) & (groups[others] != groups[one])
                found = others[fits]
                of = classes[found] % blocks
                for block in np.unique(of):
                    partners.setdefault((int(classes[one]), int(groups[one]), int(block)), []).append(found[of == block])
        a, group, block = zip(*partners) if partners else ((), (), ())
        met = [np.unique(np.concatenate(found)) for found in partners.values()]
        each = np.concatenate([np.zeros(0, np.int64), *met])
        partner = pa.StructArray.from_arrays([pa.array(classes[each]), pa.array(groups[each])], names=["class", "group"])
        offsets = pa.array(np.cumsum([0, *map(len, met)]), pa.int32())
        return pa.table({"a": pa.array(a, pa.int64()), "group": pa.array(group, pa.int64()),
                         "block": pa.array(block, pa.int32()), "others": pa.ListArray.from_arrays(offsets, partner)})

    return tiles


def _across_groups(grouped: DataFrame, classes: DataFrame, blocks: int) -> DataFrame:
    """Partners that share a key and may link but lie in different groups so far: ``a, group, block, others``.

    A tile holds up to some thousand classes of one key and of neighbouring size bands, and all
    those of the key that lie outside its largest group.
    """
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
    mixed_keys = (sizes.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"),
                                           F.ceil(F.sum("n") / TILE).cast("int").alias("tiles")))
    members = materialized(
        grouped.join(mixed_keys, "key").join(classes.select("class", "n_shingles", "signature"), "class")
        .withColumn("band", F.floor(F.log("n_shingles") / math.log(100 / SIMILAR)))
        .withColumn("own", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int"))
        .select("key", "band", "own", "tiles", "class", "group", "largest", "n_shingles", "signature"))
    columns = ["class", "group", "n_shingles", "signature"]
    near = members.select(F.xxhash64("key", "band", "own").alias("tile"), *columns, F.lit(False).alias("apart"))
    apart = (members.where("group != largest")
             .withColumn("band", F.explode(F.expr("array(band - 1, band, band + 1)")))
             .withColumn("own", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select(F.xxhash64("key", "band", "own").alias("tile"), *columns, F.lit(True).alias("apart")))
    bundles = 4 * int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (near.unionByName(apart).groupBy(F.pmod("tile", F.lit(bundles)).alias("bundle"))
            .applyInArrow(_tiles_of(blocks), "a long, group long, block int, "
                                              "others array<struct<class:long,group:long>>")
            .groupBy("a", "group", "block").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    Rows without words, and null texts, have an empty set and link with nothing.  Repeated
    rows stay repeated; other columns of ``documents`` are ignored.
    """
    documents = with_texts(documents).select("doc_id", "text")
    described = materialized(
        documents.select("doc_id", "text", _row_id(documents).alias("row")).mapInArrow(
            _described, "doc_id long, row long, class long, n_shingles long, "
                        "keys array<long>, signature array<long>"))
    classes = materialized(
        described.where("class is not null").groupBy("class")
        .agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"),
             F.first("keys").alias("keys"), F.first("signature").alias("signature")))
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keyed = materialized(keyed.join(shared, "key").groupBy("class").agg(F.collect_list("key").alias("keys")))
    held = classes.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = math.ceil(held / BLOCK) or 1
    arrays = _arrays(documents, classes, keyed)
    links = _links(_near_one(keyed, classes, blocks), arrays, blocks)
    groups = connected_components(links, "a", "b")
    grouped = materialized(_grouped(keyed, groups).select(F.explode("keys").alias("key"), "class", "group"))
    apart = _divided(grouped)
    links = links.unionByName(_links(_near_largest(apart, classes, blocks), arrays, blocks))
    groups = connected_components(links, "a", "b")
    apart = _divided(materialized(_grouped(apart.drop("group"), groups)))
    links = links.unionByName(_links(_across_groups(apart, classes, blocks), arrays, blocks))
    groups = connected_components(links, "a", "b")
    placed = (described.select("doc_id", "class", "n_shingles")
              .join(groups.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("group", F.coalesce("component", "class")))
    first = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return (placed.join(first, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")))
