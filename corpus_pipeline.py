"""From raw documents to training tokens.

Five stages, each over all that the one before kept: drop documents that read like noise, drop
boilerplate lines, keep one document of each group of near-duplicates, drop documents that hold
benchmark passages, and encode the rest.  Stages before the last return the columns of
``documents``.  A null text passes every filter and encodes to no tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import bpe, contamination, line_templates, ngram_join, perplexity
from threadlens.llm.graph import checkpointed
from threadlens.llm.jobs import tokenizer_ranks, trusted_documents
from threadlens.session import ensure_checkpoint_dir, join_path
from threadlens.sources.tables import table_path


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words surprise a model of trusted text, or repeat too much."""
    return perplexity.judged(docs, trusted_documents(spark, sf_dir)).where("accepted").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the text."""
    kept = line_templates.without_boilerplate(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; repeated rows stay once."""
    groups = ngram_join.near_duplicates(docs)
    later = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(checkpointed(later.distinct()), "doc_id", "left_anti").distinct().select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    hit = contamination.contaminated_words(docs, benchmark).where("n_hit > 0").select("doc_id")
    return docs.join(checkpointed(hit.distinct()), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = tokenizer_ranks()
    tokens = bpe.encode(docs, ranks)
    return bpe.decode(tokens, ranks).select("doc_id", "token_ids", F.decode("decoded", "utf-8").alias("text"))


STAGES = [
    ("quality", keep_readable),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read again."""
    folder = join_path(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
