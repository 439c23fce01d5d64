"""Token counts against the tokenizer library encoding each text whole."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from threadlens.llm import token_counts

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_counts_equal_those_of_whole_texts(spark, model_path):
    # Texts made up for the test: odd spacing, special names, scripts, and long ones with and without spaces.
    some = random.Random(4)
    pieces = ["a", "the ", "  ", "▁", "\n", "é", "日本", "\t", "ing", "<s>", "\x00", "𝐀 ", "."]
    texts = [None, "", " ", "  x", "one two", "one two"]
    texts += ["".join(some.choice(pieces) for _ in range(some.randint(1, 60))) for _ in range(200)]
    texts += ["".join(some.choice(pieces) for _ in range(60000)), "z" * 40000]
    rows = [(number, text, 7, "n") for number, text in enumerate(texts)] + [(5, texts[5], None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes string")
    counted = token_counts.token_counts(documents, model_path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert len(counted) == len(rows)
    for row in counted:
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))


def test_long_texts_are_cut_between_words_only():
    assert list(token_counts.parts("one two  three four", 2)) == ["one", "two  three", "four"]
    assert list(token_counts.parts("x" * 50, 2)) == ["x" * 50]
    assert list(token_counts.parts("", 2)) == [""]


def test_no_documents(spark, model_path):
    documents = spark.createDataFrame([], "doc_id string, text string")
    assert token_counts.token_counts(documents, model_path).collect() == []
