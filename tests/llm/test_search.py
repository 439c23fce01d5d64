"""Ranked search against scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from threadlens.llm import search

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [term.lower() for term in TERM.findall((text or "").encode())]


def every_score(documents, items, limit):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    length = sum(sum(counts.values()) for _, counts in held)
    often = Counter(term for _, counts in held for term in counts)
    ranked = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            damping = 10 + 90 * sum(counts.values()) * len(held) // length
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * often[term] + 1)))
                        * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * damping))
                        for term in set(terms(text)) if term in counts)
            if score > 0:
                scores.append((-score, doc_id))
        ranked |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)}
    return ranked


@pytest.mark.parametrize("shard, bundle", [(4096, 256), (40, 3)])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, shard, bundle):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", bundle)
    draw = np.random.default_rng(3)
    words = np.array([f"w{number}" if number % 3 else f"É{number}X" for number in range(300)])
    chance = 1 / np.arange(1, 301)
    chance /= chance.sum()
    texts = [" ".join(draw.choice(words, draw.integers(1, 60), p=chance)) for _ in range(500)]
    texts += [None, "", "!?", texts[3], texts[3], " ".join(draw.choice(words, 20000, p=chance))] + [texts[4]] * 30
    documents = [(number, text) for number, text in enumerate(texts)]
    items = [(number, texts[17 * number]) for number in range(12)] + [(12, None), (13, "unheard"), (14, "w1 W1, w2")]
    found = search.best_matches(
        spark.createDataFrame([(*row, 1, "x") for row in documents], "doc_id long, text string, row int, shard string"),
        spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int"), 5)
    assert {tuple(row) for row in found.collect()} == every_score(documents, items, 5)


def test_repeated_and_missing_rows(spark):
    documents = spark.createDataFrame([("a", "red fox"), ("a", "red fox"), ("b", "blue")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "red"), (1, "red"), (1, "fox"), (None, "blue")], "item_id int, text string")
    found = [tuple(row)[:3] for row in search.best_matches(documents, items).collect()]
    assert sorted(found, key=str) == [(1, 1, "a"), (1, 2, "a"), (None, 1, "b")]
    assert search.best_matches(documents.limit(0), items).collect() == []
    assert search.best_matches(documents, items.limit(0)).collect() == []
