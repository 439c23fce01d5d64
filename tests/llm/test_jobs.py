"""Whole jobs over tables written by the test: digests, patterns, rules and the pipeline.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tests.llm.test_corpus import prose
from threadlens.llm import bpe, hosts, jobs, pii

VOCABULARY = prose(500, 300)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(number: int, size: int = 120) -> str:
    """A clean text of common words in an order of its own."""
    return " ".join(np.random.default_rng(900 + number).choice(VOCABULARY, size))


PASSAGE, COPIED, QUESTION = plain(500, 30).split(), plain(501, 150).split(), plain(502, 20).split()
FOOTER = plain(503, 12)
TEXTS = {number: plain(number) for number in range(60)} | {
    60: " ".join(COPIED), 61: " ".join(COPIED), 62: " ".join([*COPIED[:148], "new", "end"]),
    63: " ".join([*plain(63).split()[:60], *QUESTION, *plain(64).split()[:60]]),
    64: None, 65: "",
    66: " ".join([*plain(66).split(), *PASSAGE]), 67: " ".join([*PASSAGE, *plain(67).split()]),
} | {number: f"{plain(number)}\n{FOOTER}" for number in range(70, 90)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(number, text, "en", "made up", len(text or ""), number) for number, text in TEXTS.items()]
    tables = {
        # The last two columns carry names that the operators use themselves.
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, row long"),
        "labels": ([(number, 1, 0) for number in range(60)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(2, " ".join(QUESTION)), (10, " ".join(QUESTION[5:])), (3, None)], "item_id long, text string"),
    }
    for name, (held, schema) in tables.items():
        spark.createDataFrame(held, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_token_digests_are_those_of_the_tokenizer_library(spark, data_dir):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=jobs.tokenizer_ranks(), special_tokens={})
    rows = jobs.token_ids(spark, data_dir).collect()
    assert {row["doc_id"] for row in rows} == set(TEXTS)
    for row in rows:
        ids = library.encode_ordinary(TEXTS[row["doc_id"]] or "")
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), sha(",".join(map(str, ids))), sha(TEXTS[row["doc_id"]] or ""))


def test_no_documents_give_no_tokens(spark):
    ranks = jobs.tokenizer_ranks()
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(none, ranks), ranks).count() == 0


def test_digests_of_benchmark_items_and_kept_words(spark, data_dir):
    hit = {row["doc_id"]: row for row in jobs.contaminated_documents(spark, data_dir).collect()}
    assert [number for number, row in hit.items() if row["contaminated"]] == [63]
    assert (hit[63]["n_hit"], hit[63]["n_items"], hit[63]["items_sha256"]) == (20, 2, sha("10,2"))
    assert hit[64]["items_sha256"] == sha("")
    kept = {row["doc_id"]: row for row in jobs.repeated_passages(spark, data_dir).collect()}
    assert (kept[67]["n_removed"], kept[67]["kept_sha256"]) == (30, sha(plain(67)))
    assert (kept[61]["n_removed"], kept[61]["kept_sha256"]) == (150, sha(""))
    assert (kept[62]["n_removed"], kept[62]["kept_sha256"]) == (148, sha("new end"))


def expected_spans(text: str) -> list[str]:
    """Spans of the four fixed patterns, by the standard library."""
    def digits(match):
        return [int(char) for char in match.group() if char.isdigit()]

    def card(match):
        held = digits(match)
        doubled = [2 * digit - 9 * (digit > 4) for digit in held[-2::-2]]
        return 16 <= len(held) <= 19 and (sum(held[-1::-2]) + sum(doubled)) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda match: all(int(part) <= 255 for part in match.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
    }
    return [f"{kind}:{match.start()}:{match.end()}" for kind, (pattern, fits) in kinds.items()
            for match in re.finditer(pattern, text) if fits(match)]


def test_private_data_equals_plain_patterns_on_odd_strings(spark, tmp_path):
    random = np.random.default_rng(12)
    texts = ["".join(random.choice(list("0123456789.+-( )@aé𝐀"), random.integers(1, 60),
                                   p=[0.06] * 10 + [0.1, 0.04, 0.04, 0.02, 0.05, 0.02, 0.05, 0.05, 0.02, 0.01]))
             for _ in range(3000)]
    texts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 19, "0" * 20, "1.2.3.4.5.6.7.8", "1.2.3.256", "a@b.c.", ""]
    rows = [*enumerate(texts), (0, texts[0]), (9999, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.private_data(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = expected_spans(texts[row["doc_id"]] if row["doc_id"] < 9999 else "")
        assert row["base_sha256"] == sha(",".join(spans))
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(span.startswith(kind) for span in spans) for kind in ("email", "ip", "card", "phone")]


def test_longest_rule_wins_on_random_addresses(spark):
    random = np.random.default_rng(13)

    def some(*parts):
        return str(random.choice(parts))

    urls = [some("http", "HTTPS", "") + some("://", ":/") + some("", "www.", "a.", "x") + some("example", "Other")
            + some(".com", ".net", ".org") + some("", "/", "/en", "/en/", "/es/1", "/fr/") + some("", "?a=/en/", "#/es/")
            for _ in range(2000)]
    pages = spark.createDataFrame([(number, url, None) for number, url in enumerate(urls)],
                                  "page_id long, url string, bad boolean")
    for row in hosts.judge(pages, jobs.URL_RULES, pages["bad"]).collect():
        url = urls[row["page_id"]]
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in url else ("", "")
        host = host.lower()
        fits = [(len(rule), rule, verdict) for verdict, rule in jobs.URL_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        _, rule, verdict = max(fits, default=(0, None, row["verdict"]))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_a_host_with_few_outcomes_is_judged_by_its_domain(spark):
    # Every host of the first domain has four bad pages in five, every host of the second one in five.
    rows = [(number, f"http://h{number % 40}.bad.org/{number}", number // 40 % 5 > 0) for number in range(400)]
    rows += [(number, f"http://h{number % 40}.good.org/{number}", number // 40 % 5 == 0) for number in range(400, 800)]
    rows += [(900, "http://new.bad.org/", False), (901, "http://new.good.org/", True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {row["page_id"]: row["verdict"] for row in hosts.judge(pages, (), pages["bad"]).collect()}
    assert (found[900], found[901]) == ("block", "allow")


def test_pipeline_from_end_to_end(spark, data_dir):
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, data_dir).collect()}
    # Near-copies, and the text with a benchmark passage, are gone; clean texts stay whole.
    assert not {61, 62, 63} & set(rows)
    assert set(range(61)) | {64, 65} | set(range(70, 90)) <= set(rows)
    assert all(rows[number]["text"] == TEXTS[number] for number in range(61))
    assert all(rows[number]["text"] == plain(number) for number in range(70, 90))
    assert (rows[64]["text"], list(rows[64]["token_ids"])) == ("", [])
