"""Learning from title words: a high-score classifier, a log-score regression,
and topic clusters.

Titles are bags of tokens hashed into a fixed feature space, so features
depend only on the token multiset and the model size is a parameter, not a
function of the vocabulary.  Training is Spark ML's distributed optimizers
(tree aggregation of gradients); held-out stories are chosen with the salted
hash rule, so the split is reproducible.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import default_stop_words, tokens
from threadlens.operators.cleaning import clean_stories
from threadlens.operators.sampling import passes
from threadlens.session import ensure_checkpoint_dir

HOLDOUT_FRACTION = 0.2
HOLDOUT_SALT = "holdout"


def _title_examples(stories: DataFrame, num_features: int) -> DataFrame:
    clean = clean_stories(stories, ["title", "score"]).where(F.col("score").isNotNull())
    with_tokens = clean.select("id", "score", tokens("title").alias("words"),
                               passes("id", HOLDOUT_FRACTION, HOLDOUT_SALT).alias("held_out"))
    return HashingTF(inputCol="words", outputCol="features",
                     numFeatures=num_features).transform(with_tokens)


def high_score_title_classifier(stories: DataFrame, threshold: int = 100,
                                num_features: int = 1 << 18, reg: float = 0.002,
                                iterations: int = 30) -> DataFrame:
    """Probability that each held-out story scores ``threshold`` or more, from its title words."""
    examples = _title_examples(stories, num_features).withColumn(
        "label", (F.col("score") >= threshold).cast("double"))
    train = examples.where(~F.col("held_out"))
    model = LogisticRegression(maxIter=iterations, regParam=reg, elasticNetParam=0.0,
                               standardization=False).fit(train)
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select("id", vector_to_array("probability")[1].alias("probability"))


def title_score_regression(stories: DataFrame, num_features: int = 1 << 18,
                           reg: float = 0.01, iterations: int = 30) -> DataFrame:
    """Predicted ``ln(1 + max(score, 0))`` of each held-out story from its title words."""
    examples = _title_examples(stories, num_features).withColumn(
        "label", F.log1p(F.greatest(F.col("score"), F.lit(0)).cast("double")))
    train = examples.where(~F.col("held_out"))
    model = LinearRegression(maxIter=iterations, regParam=reg, elasticNetParam=0.0,
                             standardization=False).fit(train)
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select("id", F.col("prediction").cast("double").alias("prediction"))


def title_topic_clusters(stories: DataFrame, topics: int = 10, num_features: int = 1 << 16,
                         iterations: int = 20, seed: int = 7) -> DataFrame:
    """``id, topic`` of each clean story, by the non-stop words of its title and body.

    Words are weighted by how few stories hold them, and k-means groups stories by direction.
    Every word counts, hashed into ``num_features`` places, and every story takes part in the
    fit.  A story without words has a null topic.
    """
    ensure_checkpoint_dir(stories.sparkSession)
    clean = clean_stories(stories, ["title", "text"])
    none = F.array().cast("array<string>")
    stop = list(default_stop_words())
    words = F.filter(F.concat(F.coalesce(tokens("title"), none), F.coalesce(tokens("text"), none)),
                     lambda word: (word != "") & ~word.isin(stop))
    # Every iteration reads the words again; a checkpoint tokenizes once and survives a lost executor.
    words = clean.select("id", words.alias("words")).checkpoint()
    worded, wordless = words.where(F.size("words") > 0), words.where(F.size("words") == 0)
    wordless = wordless.select("id", F.lit(None).cast("int").alias("topic"))
    if worded.isEmpty():
        return wordless
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features).transform(worded)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
    # Words that every story holds weigh nothing; the constant gives such stories a direction too.
    weighted = weighted.withColumn("constant", F.lit(0.001))
    examples = (VectorAssembler(inputCols=["weights", "constant"], outputCol="features")
                .transform(weighted).select("id", "features").checkpoint())
    model = KMeans(k=topics, maxIter=iterations, seed=seed, initSteps=5, distanceMeasure="cosine").fit(examples)
    return model.transform(examples).select("id", F.col("prediction").alias("topic")).unionByName(wordless)
