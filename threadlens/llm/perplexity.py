"""A quality filter: how surprising a document is to a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of words, each predicted from the one
before it.  Its counts come from all trusted documents and stay in Spark, however many there
are.  Pairs that a text has held before surprise no more, so its mean surprise is multiplied by the
share of pairs that are new.  A text's log-probability is a sum over its distinct words and word pairs, so texts are
scored by a join with a table that holds what each word and pair adds.

Texts are dealt to folds, near-copies to the same one, and each is scored by a model of the other
folds.  So no text is judged by a model that has counted it, and trusted texts show how unseen
good ones score.  A
document is rejected if its perplexity lies outside quantiles of the trusted documents of its
language: above for noise, below for text that repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import with_texts
from threadlens.llm.hashing import WINDOW, mixed, texts_in_slices, words
from threadlens.session import materialized

FOLDS = 4
HEAD = 1 << 18
"""Most frequent words and pairs that every task holds; the others are joined."""
DISCOUNT = 0.5
"""Taken from the number of words that a word follows, for words never seen."""
FEW = 20
"""Trusted documents below which a language goes by the limits of all."""
PARTS = 8
"""Parts in which word pairs are counted and looked up; a power of two."""
WHOLE = 1 << 26
"""Bytes of text up to which all pairs are taken at once."""
SLOTS = 1 << 24
"""Places for the ids that a part of the model holds, each of one bit a fold."""
_EDGE = np.uint64(1)


def _pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice its first row and each text's fold, then each pair's text, words and key.

    One edge stands before and after the words of a text, so each word is once left and once right.
    The smallest key decides on the fold; near-copies mostly share it.
    """
    for begin, part in texts_in_slices(texts):
        found = words(part)
        held = np.flatnonzero(np.diff(found.first))
        right = np.insert(found.hash, found.first[held + 1], _EDGE)
        text = np.insert(found.text, found.first[held + 1], held)
        left = np.concatenate([[_EDGE], right[:-1]]).astype(np.uint64)
        key, fold = mixed(left * WINDOW + right), np.zeros(len(part), np.int32)
        if len(held):
            fold[held] = np.minimum.reduceat(key, found.first[held] + np.arange(len(held))) % np.uint64(FOLDS)
        yield begin, fold, text, left, right, key


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What ``_pair_id`` gives in Spark."""
    return left ^ (right << np.uint64(1)) ^ (right >> np.uint64(63))


def _pair_id() -> Column:
    return (F.col("left").bitwiseXOR(F.shiftleft("right", 1)).bitwiseXOR(F.shiftrightunsigned("right", 63)))


def _inside(words: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Where ``words`` belong to one of ``parts``, a power of two."""
    return np.flatnonzero(words & np.uint64(parts - 1) == np.uint64(part))


def _counted(part: int, parts: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each pair with a left word of the part occurs in the texts of each fold."""
        for batch in batches:
            for _, folds, text, left, right, key in _pairs(batch.column(0)):
                own = _inside(left, part, parts)
                fold = folds[text[own]]
                _, first, n = np.unique(key[own] ^ mixed(fold.astype(np.uint64)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fold[first]), *(pa.array(side[own[first]].view(np.int64)) for side in (left, right)), pa.array(n)],
                    names=["fold", "left", "right", "n"])

    return counted


def _known(ids: DataFrame) -> np.ndarray:
    """A set of fixed size for ``_may_know``; with very many ids more are looked up in vain.

    Bit ``f`` of ``outs`` tells that the model without fold ``f`` holds the id in ``key``.
    """
    slot = F.pmod("key", F.lit(SLOTS)).cast("int")
    held = (ids.select(slot.alias("slot"), "outs").groupBy(F.shiftright("slot", 4).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(outs, 4 * (slot & 15))")).alias("bits")).toArrow())
    known = np.zeros(SLOTS // 16, np.int64)
    known[held.column("word").to_numpy()] = held.column("bits").to_numpy()
    return known


def _may_know(known: np.ndarray, ids: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """False only where the model without the fold certainly doesn't hold the id."""
    slot = ids % SLOTS
    return (known[slot >> 4] >> (4 * (slot & 15) + folds)) & 1 == 1


def _discounts(often: list[int]) -> list[float]:
    """What is taken from counts of one, two and more, by how many pairs occur one to four times."""
    ratio = often[0] / max(often[0] + 2 * often[1], 1)
    return [min(max(times - (times + 1) * ratio * often[times] / max(often[times - 1], 1), 0.1), times - 0.1)
            for times in (1, 2, 3)]


def _together(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class Model:
    """What each word and pair adds to a text's log-probability, for each fold left out.

    Words are dealt to parts, and a pair belongs to the part of its left word.  Counting and scoring
    take one part after the other, so only a part of the pairs is shuffled at a time.
    """

    def __init__(self, trusted: DataFrame, parts: int = 1):
        """Learn from the ``text`` of ``trusted``."""
        every, self.parts = range(FOLDS), parts
        # Sorted by the left word, which then takes hardly any room.
        self.pairs = [materialized(
            trusted.select("text").mapInArrow(_counted(part, parts), "fold int, left long, right long, n long")
            .repartition("left").groupBy("left", "right")
            .agg(*(F.sum(F.when(F.col("fold") == fold, F.col("n")).otherwise(0)).alias(f"in{fold}") for fold in every))
            .sortWithinPartitions("left")) for part in range(parts)]
        n = sum((F.col(f"in{fold}") for fold in every), F.lit(0))
        self.pairs = [pairs.select("left", "right", n.alias("n"), *((n - F.col(f"in{out}")).alias(f"n{out}") for out in every))
                      for pairs in self.pairs]
        pairs = _together(self.pairs)
        totals = pairs.agg(*(F.count_if(F.col(f"n{out}") == times).alias(f"n{out}_{times}")
                             for out in every for times in range(1, 5)),
                           *(F.count_if(F.col(f"n{out}") > 0).alias(f"pairs{out}") for out in every)).first()
        taken = [_discounts([totals[f"n{out}_{times}"] for times in range(1, 5)]) for out in every]

        def discount(out: int) -> Column:
            n = F.col(f"n{out}")
            return (F.when(n == 0, 0.0).when(n == 1, taken[out][0]).when(n == 2, taken[out][1])
                    .otherwise(taken[out][2]))

        def described(part: int) -> DataFrame:
            """What follows each word of a part, and how many words it follows."""
            lefts = self.pairs[part].groupBy(F.col("left").alias("word")).agg(F.sum("n").alias("n"), *(
                column for out in every for column in (F.sum(f"n{out}").alias(f"total{out}"),
                                                       F.sum(discount(out)).alias(f"spare{out}"))))
            rights = (pairs.where(F.col("right").bitwiseAND(F.lit(parts - 1)) == part).groupBy(F.col("right").alias("word"))
                      .agg(*(F.count_if(F.col(f"n{out}") > 0).alias(f"follows{out}") for out in every)))
            return materialized(lefts.join(rights, "word"))

        self.symbols = [described(part) for part in range(parts)]
        symbols = _together(self.symbols)
        seen = symbols.agg(*(F.count_if(F.col(f"follows{out}") > 0) for out in every)).first()
        self.empty = not any(seen)
        unknown = [DISCOUNT * seen[out] / totals[f"pairs{out}"] / (seen[out] + 1) if seen[out] else 1.0 for out in every]
        self.unknown = np.log(unknown)

        def alone(out: int) -> Column:
            """A word's probability after any other."""
            return F.greatest(F.col(f"follows{out}") - DISCOUNT, F.lit(0.0)) / max(totals[f"pairs{out}"] or 0, 1) + unknown[out]

        def spared(out: int) -> Column:
            return F.when(F.col(f"total{out}") > 0, F.col(f"spare{out}") / F.col(f"total{out}")).otherwise(1.0)

        def adds(values: list[Column]) -> Column:
            return F.array(*(value.cast("float") for value in values)).alias("adds")

        def table(pairs: DataFrame, lefts: DataFrame) -> DataFrame:
            """``key, adds`` of words, and of pairs whose left words are among them."""
            by_word = lefts.select(F.col("word").alias("key"), "n", adds(
                [F.log(alone(out)) + F.log(spared(out)) - float(self.unknown[out]) for out in every]))
            by_pair = (
                pairs.join(lefts.select(F.col("word").alias("left"), *(f"spare{out}" for out in every)), "left")
                .join(symbols.select(F.col("word").alias("right"), *(alone(out).alias(f"alone{out}") for out in every)), "right")
                .select(_pair_id().alias("key"), "n", adds([F.when(F.col(f"n{out}") > 0, F.log1p(
                    (F.col(f"n{out}") - discount(out)) / (F.col(f"spare{out}") * F.col(f"alone{out}")))).otherwise(0.0)
                    for out in every])))
            return by_word.unionByName(by_pair)

        counts = symbols.select("n").unionByName(pairs.select("n"))
        rows = counts.count()
        self.often = counts.agg(F.percentile_approx("n", 1 - HEAD / rows, 100000)).first()[0] if rows > HEAD else 0
        self.table = table
        head = (table(pairs.where(F.col("n") > self.often), symbols).where(F.col("n") > self.often)
                .select("key", "adds").orderBy("key").toArrow())
        self.keys = head.column("key").to_numpy()
        self.adds = head.column("adds").combine_chunks().flatten().to_numpy().reshape(-1, FOLDS)

    def _rest(self, part: int) -> tuple[DataFrame, np.ndarray]:
        """The words and pairs of a part that tasks do not hold."""
        rare = F.col("n") <= self.often
        pairs, lefts = self.pairs[part].where(rare), self.symbols[part]
        outs = sum((F.when(F.col(f"n{out}") > 0, 1 << out).otherwise(0) for out in range(FOLDS)), F.lit(0))
        ids = pairs.select(_pair_id().alias("key"), outs.cast("long").alias("outs")).unionByName(
            lefts.where(rare).select(F.col("word").alias("key"), F.lit((1 << FOLDS) - 1).cast("long").alias("outs")))
        return self.table(pairs, lefts).where(rare).select("key", "adds"), _known(ids)

    def score(self, texts: DataFrame) -> DataFrame:
        """``row, perplexity`` per word for each different ``row`` of ``row, text`` that has words."""
        head = texts.sparkSession.sparkContext.broadcast((self.keys, self.adds))
        sums = _together([self._part_of_score(texts, part, head) for part in range(self.parts)])
        head.destroy()
        return sums.groupBy("row").agg(F.exp(-F.sum("total") / F.sum("weight")).alias("perplexity"))

    def _part_of_score(self, texts: DataFrame, part: int, head: Broadcast) -> DataFrame:
        """``row, total, weight``: what the words and pairs of one part add; the first has the weights."""
        rest, known_ids = self._rest(part)
        wanted = texts.sparkSession.sparkContext.broadcast(known_ids)
        unknown, parts = self.unknown, self.parts

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, adds = head.value
            for batch in batches:
                rows = batch.column(0).to_numpy()
                for begin, fold, text, left, right, pair in _pairs(batch.column(1)):
                    single, double, count = _inside(right, part, parts), _inside(left, part, parts), len(fold)
                    key = np.concatenate([right[single], _pair_ids(left[double], right[double])]).view(np.int64)
                    owner = np.concatenate([text[single], text[double]])
                    at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                    known = keys[at] == key if len(keys) else np.zeros(len(key), bool)
                    total = np.bincount(owner[known], adds[at[known], fold[owner[known]]], minlength=count)
                    size = np.bincount(text, minlength=count)
                    held = np.flatnonzero(size)
                    weight = np.zeros(len(held))
                    if part == 0:
                        total += size * unknown[fold]
                        # The mean over this many words is the mean surprise times the share of new pairs.
                        new = np.unique(pair ^ mixed(text.astype(np.uint64)), return_index=True)[1]
                        weight = size[held] ** 2 / np.bincount(text[new], minlength=count)[held]
                    rest = np.flatnonzero(~known)
                    rest = rest[_may_know(wanted.value, key[rest], fold[owner[rest]])]
                    _, first, n = np.unique(mixed(key[rest].view(np.uint64)) ^ owner[rest].astype(np.uint64),
                                            return_index=True, return_counts=True)
                    rest = rest[first]
                    of = np.concatenate([held, owner[rest]])
                    none = np.zeros(len(rest))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[begin + of]), pa.array(np.concatenate([rows[begin + held], key[rest]])),
                         pa.array(fold[of]), pa.array(np.concatenate([0 * held, n]).astype(np.int32)),
                         pa.array(np.concatenate([total[held], none])),
                         pa.array(np.concatenate([weight, none]))],
                        names=["row", "key", "fold", "n", "total", "weight"])

        found = texts.select("row", "text").mapInArrow(
            scored, "row long, key long, fold int, n int, total double, weight double")
        # Repeated texts add to both sums alike.
        total = F.sum(F.col("total") + F.when(F.col("n") > 0, F.col("n") * F.coalesce(
            F.get("adds", F.col("fold")), F.lit(0.0))).otherwise(0.0))
        sums = materialized(found.join(rest, "key", "left").groupBy("row").agg(
            total.alias("total"), F.sum("weight").alias("weight")))
        wanted.destroy()
        return sums


def _limits(tail: float) -> Column:
    """Lowest, median and highest perplexity to accept, from those of trusted documents.

    Up to ``1 / tail`` documents the outermost one says little about the quantile at ``tail``.  It is
    then moved outwards as if the tail beyond the tenth part were exponential in the logarithm.
    """
    n = F.count("*")
    at = F.transform(F.percentile_approx("perplexity", F.array(*map(F.lit, (tail, 0.1, 0.5, 0.9, 1 - tail))),
                                         F.lit(10000)), lambda value: F.log(value))
    beyond = F.greatest(-F.log(n * tail), F.lit(0.0)) / F.log(F.greatest(0.1 * n, F.lit(2.0)))
    return F.transform(F.array(at[0] - beyond * (at[1] - at[0]), at[2], at[4] + beyond * (at[4] - at[3])), F.exp)


def judged(documents: DataFrame, trusted_ids: DataFrame, tail: float = 0.001) -> DataFrame:
    """``documents`` with ``perplexity`` and ``accepted``.

    ``trusted_ids`` holds the ``doc_id`` of documents known to be good.  ``tail`` is the share of
    them beyond each of the two quantiles that are a language's limits.  Languages with fewer than
    ``FEW`` trusted documents use the limits of all; without any trusted document everything is
    accepted.  Null texts and texts without words count as average.  Repeated rows stay and are
    judged alike; equal texts are counted as often as they occur.  Columns of the two names are
    replaced.
    """
    documents = with_texts(documents).drop("perplexity", "accepted")
    names = documents.columns
    # Columns travel as one, so that none can clash with those made here.
    documents = documents.select(F.struct(*names).alias("document"), "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                                 F.xxhash64("text").alias("row"), "text")
    texts = documents.select("doc_id", "lang", "row", "text")
    ids = materialized(trusted_ids.select("doc_id").distinct())
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = Model(texts.join(ids, "doc_id", "left_semi"), PARTS if volume > WHOLE else 1)
    kept = [F.col("document")[name].alias(name) for name in names]
    if model.empty:
        return documents.select(*kept, F.lit(None).cast("double").alias("perplexity"), F.lit(True).alias("accepted"))
    scores = materialized(model.score(texts))
    trusted = materialized(texts.join(ids, "doc_id", "left_semi").select("lang", "row").join(scores, "row").drop("row"))
    general = trusted.agg(_limits(tail)).first()[0]
    own = materialized(trusted.groupBy("lang").agg(_limits(tail).alias("limits"), F.count("*").alias("n"))
                       .where(F.col("n") >= FEW).select("lang", "limits"))
    low, middle, high = (F.coalesce(F.col("limits")[at], F.lit(general[at])) for at in range(3))
    return (documents.select("document", "lang", "row").join(scores, "row", "left").join(own, "lang", "left")
            .withColumn("perplexity", F.coalesce("perplexity", middle))
            .select(*kept, "perplexity", F.col("perplexity").between(low, high).alias("accepted")))
