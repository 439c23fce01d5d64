"""Runnable jobs over the tables of a document collection.

Each takes a session and the folder that holds ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and returns one row a document,
vector, page or match with what the operator found, long values as SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import bpe, contamination, embeddings, hosts, language, line_templates, ngram_join
from threadlens.llm import perplexity, pii, repeats, search
from threadlens.llm import token_counts as lengths
from threadlens.sources.tables import table_path

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def tokenizer_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def piece_model() -> str:
    """Path of the vocabulary of word pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people found good and harmless."""
    return _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    ranks = tokenizer_ranks()
    tokens = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         _digest(listed).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.find_private(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.KINDS),
                        _digest(listed(F.filter("spans", lambda span: span["kind"] != pii.SECRET))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.without_boilerplate(_table(spark, data_dir, "documents")).select(
        "doc_id", "dropped_lines", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each vector belongs to."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = _table(spark, data_dir, "documents")
    predicted = language.Classifier(documents.where(~held_out)).predict(documents)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surprising each document is to a model of trusted text, and whether it is accepted."""
    return perplexity.judged(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)).select(
        "doc_id", "lang", "perplexity", "accepted")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by written rules and the reputation of its host.

    A page's path ends with the id of the document taken from it, whose labels tell how the page
    turned out.
    """
    labels = (_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(hosts.url_path(F.col("url")), r"/([0-9]{1,18})(?:\.[a-z]+|/)?$", 1)
    pages = pages.withColumn("doc_id", F.when(number != "", number).cast("long"))
    pages = pages.join(labels, "doc_id", "left")
    return hosts.judge(pages, URL_RULES, pages["bad"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document repeat passages of the benchmark."""
    found = contamination.contaminated_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return repeats.without_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """How many tokens each document has, and whether that is more than ``limit``."""
    counted = lengths.token_counts(_table(spark, data_dir, "documents"), piece_model())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of the benchmark best."""
    return search.best_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
