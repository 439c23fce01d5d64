"""Operators of corpus preparation against brute force, round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from threadlens.llm import bpe, contamination, embeddings, hosts, language, line_templates, ngram_join
from threadlens.llm import perplexity, pii, repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, size: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(size)]


BASE = prose(1, 120)
TEXTS = [
    None, "", " \n ", "one", "One two THREE", " ".join(BASE), " ".join(BASE), " ".join(BASE[:118] + ["x", "y"]),
    " ".join(prose(2, 60) + BASE[20:60] + prose(3, 60)), " ".join(prose(4, 3000) + BASE[50:80]),
    "𝐀𝐁 é　日本 \x1c!\x1c  don't", "a " * 40, "a " * 41, "z" * 5000,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, one of them twice, and columns whose names the operators use themselves."""
    rows = [(number, text, "en", "x", 1.0) for number, text in enumerate(TEXTS)] + [(5, TEXTS[5], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, class double").repartition(3)


def test_tokens_equal_those_of_the_tokenizer_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert list(row["token_ids"]) == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_private_data_patterns_and_spans(spark):
    text = "Mail é.b@mail.example.com, +1 (017) 555-7713, 10.0.0.256 10.0.0.1; 4111 1111 1111 1111"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {row["doc_id"]: [(span["kind"], text[span["start"]:span["end"]]) for span in row["spans"]]
             for row in pii.find_private(rows).collect()}
    assert found == {1: [("email", ".b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (017) 555-7713")], 2: [], 3: []}


def test_short_secrets_after_a_telling_word(spark):
    # All of these credentials and numbers are made up for the test.
    texts = [f"api token = {number * 7919 + 10 ** 6:x}fe03ab94c1d27e58 for the build" for number in range(40)]
    texts += [f"see part-{number:04d}-1111-1111 in the list" for number in range(40)]
    texts += ["password = hunter2 was mine", "Passwort: geheim."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [texts[row["doc_id"]][span["start"]:span["end"]] for span in row["spans"]]
             for row in pii.find_private(rows).collect()}
    assert (found[80], found[81]) == (["hunter2"], ["geheim"])
    assert not any(found[number] for number in range(40, 80))


def test_labelers_that_agree_outweigh_one_that_guesses():
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 0], [0, 0, 1]])
    chances = pii.private_chances(votes, np.array([50.0, 50.0, 50.0, 50.0]))
    assert chances[:2].min() > 0.9 and chances[2:].max() < 0.1


def test_near_duplicates_equal_brute_force(documents):
    def shingles(text):
        words = SPACED.findall((text or "").translate(LOWER))
        return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()

    sets = {number: shingles(text) for number, text in enumerate(TEXTS)}
    group = {number: number for number in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {number: new if held == old else held for number, held in group.items()}
    rows = ngram_join.near_duplicates(documents).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all((row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]]) for row in rows)


def test_repeated_passages_equal_brute_force(documents):
    words = [SPACED.findall(text or "") for text in TEXTS]
    first = {}
    for number, held in enumerate(words):
        for at in range(len(held) - 12):
            first.setdefault(tuple(held[at:at + 13]), number)
    for row in repeats.without_repeats(documents).collect():
        held = words[row["doc_id"]]
        keep = [True] * len(held)
        for at in range(len(held) - 12):
            if first[tuple(held[at:at + 13])] < row["doc_id"]:
                keep[at:at + 13] = [False] * 13
        assert row["kept"] == " ".join(word for word, kept in zip(held, keep) if kept)
        assert (row["n_words"], row["n_removed"]) == (len(held), len(held) - sum(keep))


def test_benchmark_passages_equal_brute_force(spark, documents):
    items = {1: " ".join(BASE[30:50]), 2: "one two", 3: None, 4: "", 5: " ".join(BASE[55:64]), 6: "日本"}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return pattern.findall((text or "").translate(LOWER))

    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for row in contamination.contaminated_words(documents, benchmark).collect():
        words, hit, found = split(TEXTS[row["doc_id"]]), set(), set()
        for item, text in items.items():
            held = split(text)
            size = min(10, len(held))
            for start in range(len(held) - size + 1) if held else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == held[start:start + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.25 * random.standard_normal((20, 16)), base[:3]])
    rows = [(number, vector.tolist()) for number, vector in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None]), (104, [])]
    found = {row["vec_id"]: row for row in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    expected = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert [found[number]["n_links"] for number in range(len(vectors))] == expected.tolist()
    assert all(found[number]["n_links"] == 0 and found[number]["kept"] for number in range(100, 105))


def test_comparisons_of_vectors_grow_slower_than_their_pairs():
    def comparisons(vectors):
        bits = embeddings.key_bits(vectors)
        return vectors ** 2 * embeddings.key_count(bits) / 2 ** bits

    assert all(comparisons(4 * vectors) < 7 * comparisons(vectors) for vectors in (5000, 20_000, 10 ** 6, 10 ** 9))


def test_long_keys_miss_few_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CROWD", 8)
    random = np.random.default_rng(14)
    base = np.linalg.qr(random.standard_normal((500, 64, 2)))[0]
    # Pairs of vectors at a cosine just over the limit.
    vectors = np.concatenate([base[:, :, 0], base @ [0.901, np.sqrt(1 - 0.901 ** 2)]])
    found = embeddings.near_vectors(spark.createDataFrame(
        [(number, vector.tolist()) for number, vector in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert embeddings.key_bits(len(vectors)) == 7
    assert found.where("n_links > 0").count() >= 0.99 * len(vectors)


def test_chains_of_near_vectors_stay_whole(spark):
    random = np.random.default_rng(8)
    rows = []
    for chain in range(60):
        flat = np.linalg.qr(random.standard_normal((16, 2)))[0]
        ids = (12 * chain + random.permutation(12)).tolist()
        for step, number in enumerate(ids):
            rows.append((number, (flat @ [np.cos(0.3 * step), np.sin(0.3 * step)]).tolist()))
    units = np.array([vector for _, vector in rows])
    near = units @ units.T >= 0.9
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        lower = np.where(near, group, len(rows)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    first = {held: min(number for (number, _), own in zip(rows, group) if own == held) for held in set(group)}
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {row["vec_id"]: row["component_id"] for row in found} == {
        number: first[held] for (number, _), held in zip(rows, group)}


def test_recurring_lines_go_and_copies_stay(spark):
    own = [" ".join(prose(seed, 30)) for seed in range(100, 120)]
    rows = [(number, f"{text}\nPage {number} of 20 printed") for number, text in enumerate(own)]
    rows += [(number, "A whole text\nthat was copied often") for number in range(30, 45)] + [(50, None), (51, "")]
    kept = {row["doc_id"]: row["text"] for row in line_templates.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == dict(rows) | dict(enumerate(own))


def test_recurring_lines_go_from_short_texts_and_near_copies_stay(spark):
    footer = " ".join(prose(70, 25))
    rows = [(number, f"{' '.join(prose(200 + number, 15))}\n{footer}") for number in range(20)]
    copied = prose(71, 200)
    rows += [(100 + number, "\n".join([" ".join(copied[:100]), " ".join(copied[100:]), f"{prose(300 + number, 1)[0]} end"]))
             for number in range(15)]
    kept = {row["doc_id"]: row["text"] for row in line_templates.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {number: text.removesuffix(f"\n{footer}") for number, text in rows}


def test_lines_of_several_templates_with_the_same_beginning_go(spark):
    names = prose(72, 180)
    forms = ("This page was written by {}", "This page was edited for {}", "This page was checked with {}")
    days = ("Monday", "Tuesday", "Friday")
    rows = [(number, f"{' '.join(prose(400 + number, 30))}\n{forms[number % 3].format(name)}\n"
                     f"This page was {('seen', 'sent')[number % 2]} by {name} on {days[number // 2 % 3]}")
            for number, name in enumerate(names)]
    kept = line_templates.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"] for row in kept} == {number: text.split("\n")[0] for number, text in rows}


def test_texts_that_keep_their_lines_are_not_shuffled(spark):
    footer = " ".join(prose(75, 12))
    rows = [(number, " ".join(prose(500 + number, 30)) + f"\n{footer}" * (number < 12)) for number in range(40)]
    documents = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    before = {row[0]: row[1] for row in documents.select("doc_id", F.spark_partition_id()).collect()}
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        found = line_templates.without_boilerplate(documents).select(
            "doc_id", "text", "dropped_lines", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set(broadcast, usual)
    assert {row["doc_id"]: row["text"] for row in found} == {number: text.split("\n")[0] for number, text in rows}
    assert {row["doc_id"]: row["part"] for row in found if not row["dropped_lines"]} == {
        number: part for number, part in before.items() if number >= 12}


def test_noise_is_rejected_and_trusted_text_is_not(spark):
    random = np.random.default_rng(5)
    rows = [(number, " ".join(random.choice(BASE[:40], 80)), "en") for number in range(60)]
    rows += [(100, "#!%% $$&& ##** " * 20, "en"), (101, None, None), (102, "", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = perplexity.judged(documents, documents.where("doc_id < 50"))
    assert [row["doc_id"] for row in judged.where("not accepted").collect()] == [100]
    assert judged.columns == ["doc_id", "text", "lang", "perplexity", "accepted"]


def test_wrong_order_and_repeated_words_are_rejected(spark):
    random = np.random.default_rng(9)
    vocabulary = prose(73, 60)

    def chain():
        at, held = 0, []
        for _ in range(80):
            at = (2 * at + 1 + random.integers(2)) % 60
            held.append(vocabulary[at])
        return held

    rows = [(number, " ".join(chain()), "en") for number in range(302)]
    rows += [(400, " ".join(random.permutation(chain())), "en"), (401, " ".join([vocabulary[3]] * 80), "en"),
             (402, " ".join(prose(74, 80)), "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = perplexity.judged(documents, documents.where("doc_id < 300"))
    assert {row["doc_id"] for row in judged.where("not accepted and doc_id >= 300").collect()} == {400, 401, 402}


def test_word_pairs_taken_in_parts_score_alike(spark, monkeypatch):
    vocabulary, random = prose(76, 50), np.random.default_rng(3)
    rows = [(number, " ".join(random.choice(vocabulary, 30)), "en") for number in range(60)]
    documents = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string")
    texts = documents.select(F.col("doc_id").alias("row"), "text")

    def scores(parts):
        return dict(map(tuple, perplexity.Model(texts.where("row < 40"), parts).score(texts).collect()))

    whole = scores(1)
    monkeypatch.setattr(perplexity, "HEAD", 20)
    model = perplexity.Model(texts.where("row < 40"), 4)
    held = [{row["left"] for row in pairs.select("left").distinct().collect()} for pairs in model.pairs]
    assert len(held) == 4 and len(set.union(*held)) == sum(map(len, held)) > max(map(len, held))
    assert dict(map(tuple, model.score(texts).collect())) == pytest.approx(whole, rel=1e-6)
    assert len(whole) == 60


def test_languages_of_held_out_texts(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    learning = documents.where("doc_id % 2 = 0")
    model = language.Classifier(learning)
    right = (model.predict(documents).join(documents, "doc_id").where("doc_id % 2 = 1")
             .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0])
    assert right > 0.9
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(row["lang_pred"], row["score"]) for row in model.predict(odd).collect()} == {("und", 0.0)}


def test_rules_come_before_reputation(spark):
    rules = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"))
    rows = [(1, "http://WWW.example.com/en/1?x", None), (2, "http://a.example.com/en/", None),
            (3, "http://a.example.com", None), (4, None, None), (5, "no address", None), (6, "http://xcom/", None)]
    rows += [(number, f"http://bad.example.org/{number}", True) for number in range(10, 60)]
    rows += [(number, f"http://good.example.net/{number}", False) for number in range(60, 110)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {row["page_id"]: row for row in hosts.judge(pages, rules, pages["bad"]).collect()}
    assert [found[page]["rule"] for page in range(1, 7)] == [
        "www.example.com/en/", "example.com/en/", None, None, None, None]
    assert (found[1]["host"], found[1]["path"], found[4]["host"], found[5]["path"]) == ("www.example.com", "/en/1", "", "")
    assert (found[10]["verdict"], found[60]["verdict"], found[2]["verdict"]) == ("block", "allow", "block")


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, bad boolean")
    for result in (ngram_join.near_duplicates(documents), repeats.without_repeats(documents),
                   contamination.contaminated_words(documents, benchmark), embeddings.near_vectors(vectors),
                   line_templates.without_boilerplate(documents), perplexity.judged(documents, documents),
                   language.Classifier(documents).predict(documents), pii.find_private(documents),
                   hosts.judge(pages, (), pages["bad"])):
        assert result.count() == 0
