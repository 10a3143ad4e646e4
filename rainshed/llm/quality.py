"""Document quality classifier: a small calibrated neural network over pooled word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainshed.llm.network import Network, fit_network
from rainshed.llm.rows import bounded_sample, broadcast_if_small, staging_settings
from rainshed.llm.word_vectors import WordVectors, learn_word_vectors
from rainshed.llm.words import to_list_array, broadcast_per_worker, text_udf
from rainshed.storage.scratch import scratch_scope, stage

MAX_EXAMPLES = 50_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Text quality model. If fitted on no examples, it has no network and scores every text 1."""

    vectors: WordVectors
    network: Network | None

    def probabilities(self, texts: pa.Array) -> pa.Array:
        if self.network is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Train word vectors on all texts, and the network on ``labels`` (``doc_id``, ``quality``).

    The network is trained on at most ``max_examples`` labelled documents, sampled by id hash.
    Labels that are null or match no document are ignored. An id with multiple labels uses the
    lowest, and an id with multiple texts contributes only one of them.
    """
    spark = docs.sparkSession
    with staging_settings(spark), scratch_scope(spark):
        vectors = learn_word_vectors(docs, seed=seed)
        get_vectors = broadcast_per_worker(spark, vectors)
        pool_udf = text_udf(
            lambda texts: to_list_array(get_vectors().pool(texts), float),
            "array<double>",
        )

        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.min(col("quality") > 0).alias("good"))
            .dropna()
        )
        matched = stage(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled"
        )
        sample = broadcast_if_small(
            bounded_sample(matched, ["doc_id"], max_examples), max_examples
        )
        examples = (
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .select("doc_id", "good", pool_udf("text").alias("features"))
            .groupBy("doc_id", "good")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    if not len(examples):
        return QualityModel(vectors, None)
    features = np.stack(examples["features"].to_numpy())
    return QualityModel(
        vectors, fit_network(features, examples["good"].to_numpy(), seed=seed)
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str
) -> Column:
    """Return the probability that the full text is high quality. Null and blank score the same."""
    get_model = broadcast_per_worker(spark, model)
    return text_udf(lambda texts: get_model().probabilities(texts), "double")(text)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``. Scores depend only on each row's text."""
    return docs.filter(
        quality_score(docs.sparkSession, model, docs["text"]) >= threshold
    )
