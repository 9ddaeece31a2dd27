"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

The model is trained on a bounded sample and has a fixed size, so it is serialized in the task closure.
Every text is scored in full in a single scan. Language is not a model feature; it only selects the
threshold, which is calibrated on all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from lotwatch.distributed.keyed import selective_join
from lotwatch.llm.arrays.logistic import sigmoid
from lotwatch.llm.arrays.ragged import Ragged
from lotwatch.llm.arrays.text_cnn import (
    Activations,
    CnnSettings,
    HashedTexts,
    Weights,
    train_cnn,
)
from lotwatch.llm.arrays.words import text_batches
from lotwatch.llm.documents import with_small_arrow_batches
from lotwatch.llm.training import sample_labelled_documents
from lotwatch.session import reliable_checkpoint

DEFAULT_THRESHOLD = 0.5

# Regularizes each language's threshold toward the default: a shift of 0.1 costs as much as one misclassification.
_ERRORS_PER_SHIFT = 10

_SAMPLE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CNN toxicity classifier."""

    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null texts and texts without words score lowest."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches(batches):
                hashed_texts = HashedTexts.of(texts, len(self.weights["embeddings"]))
                yield pa.array(sigmoid(Activations(self.weights, hashed_texts).margins))

        return toxicity(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet, one row per array. ``path`` must not already exist."""
        rows = [
            {
                "name": name,
                "type": value.dtype.str,
                "shape": value.shape,
                "data": value.tobytes(),
            }
            for name, value in self.weights.items()
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load the model that ``save`` wrote to ``path``."""
        rows = spark.read.parquet(path).collect()
        return cls(
            {
                row.name: np.frombuffer(row.data, row.type).reshape(row.shape)
                for row in rows
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    *,
    max_documents: int = 12_000,
    max_bytes: int = 24 * 2**20,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` from ``get_binary_labels``, where 1 means toxic.

    The sample is capped at ``max_documents`` untruncated texts and ``max_bytes``, up to half per class.
    With no toxic examples every text scores near 0; with only toxic examples, near 1.
    """
    sample_df = reliable_checkpoint(
        sample_labelled_documents(docs, labels, max_documents).fillna("", "text")
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        sample_df.select("draw", "doc_id", "label", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    train_table = (
        sample_df.join(broadcast(selected_ids_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    batches = list(text_batches(train_table["text"].chunks, _SAMPLE_BATCH_BYTES)) or [
        Ragged.from_bytes([])
    ]
    hashed_texts = HashedTexts.concatenated(
        [HashedTexts.of(batch, settings.buckets) for batch in batches]
    )
    return ToxicityModel(
        train_cnn(hashed_texts, train_table["label"].to_numpy(), settings)
    )


def language_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang, threshold``, minimizing each language's regularized error count on labelled ``scores``.

    Thresholds are searched in steps of 0.01 over a score histogram, so a dominant language causes no skew.
    """
    labelled_df = scores.select(
        "doc_id", "lang", floor(col("score") * 100).alias("step")
    ).join(labels, "doc_id")
    histogram_df = labelled_df.groupBy("lang", "step", "label").count()
    candidates_df = histogram_df.withColumn("cut", explode(sequence(lit(1), lit(99))))
    error_count = when(
        (col("step") >= col("cut")) != (col("label") == 1), col("count")
    ).otherwise(0)
    errors_df = candidates_df.groupBy(
        "lang", (col("cut") / 100).alias("threshold")
    ).agg(F.sum(error_count).alias("errors"))
    shift = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    cost = struct(
        F.round(col("errors") + _ERRORS_PER_SHIFT * shift, 6), shift, "threshold"
    )
    return errors_df.groupBy("lang").agg(min_by("threshold", cost).alias("threshold"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, labels: DataFrame
) -> DataFrame:
    """Return ``doc_id, score, threshold, rejected`` for every row of ``docs``, including duplicates.

    A row is rejected if its score is at or above its language's threshold. Null languages and
    languages without ``labels`` use the default threshold.
    """
    scores_df = reliable_checkpoint(_score_documents(docs, model))
    joined_df = _join_thresholds(scores_df, language_thresholds(scores_df, labels))
    is_rejected = col("score") >= col("threshold")
    return joined_df.select(
        "doc_id", "score", "threshold", is_rejected.alias("rejected")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` would reject, preserving all columns.

    Labelled documents are scored first to calibrate the thresholds, so filtering is one scan without a shuffle.
    """
    labelled_df = selective_join(
        docs.select("doc_id", "lang", "text"), labels, ["doc_id"], "left_semi"
    )
    rows_df = docs.select("doc_id", "lang", struct("*").alias("row"))
    joined_df = _join_thresholds(
        rows_df, language_thresholds(_score_documents(labelled_df, model), labels)
    )
    return joined_df.filter(model.score("row.text") < col("threshold")).select("row.*")


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return with_small_arrow_batches(docs).select(
        "doc_id", "lang", model.score("text").alias("score")
    )


def _join_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined_df = selective_join(
        df, reliable_checkpoint(thresholds), ["lang"], "left", spread_by=["doc_id"]
    )
    return joined_df.fillna(DEFAULT_THRESHOLD, "threshold")
