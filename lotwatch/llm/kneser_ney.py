"""An interpolated modified Kneser-Ney language model for scoring document perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Spark writes n-gram counts to a shared directory. Scoring is a shuffle-free scan in which workers
memory-map those counts. The model is never collected or broadcast.
"""

import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from lotwatch.llm.arrays.hash_arrays import HashArrays, column_hashes, extend_hashes
from lotwatch.llm.arrays.ragged import Ragged
from lotwatch.llm.arrays.words import text_batches
from lotwatch.llm.documents import with_small_arrow_batches
from lotwatch.llm.ngram_counts import (
    START,
    CountStats,
    count_ngrams,
    count_words,
    padded_tokens,
)
from lotwatch.sources.files import HadoopFolder

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_MANIFEST = "model.json"


def discounts(stats: CountStats) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to half of each if the corpus is too small."""
    if all(stats[:4]):
        ratio = stats.once / (stats.once + 2 * stats.twice)
        estimates = [
            count - (count + 1) * ratio * stats[count] / stats[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, 0.5, 1, 1.5])


def _interpolate_probabilities(
    counts: np.ndarray,
    context: np.ndarray,
    backoff_probs: np.ndarray | float,
    stats: CountStats,
) -> np.ndarray:
    """Compute probabilities by discounting ``counts`` and redistributing that mass by the lower-order ``backoff_probs``."""
    discount, (total, *successor_counts) = discounts(stats), context
    backoff_mass = sum(
        amount * num_successors
        for amount, num_successors in zip(discount[1:], successor_counts)
    )
    discounted_counts = counts - discount[np.minimum(counts, 3)]
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * backoff_probs) / np.maximum(total, 1),
        backoff_probs,
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """The persisted vocabulary and n-gram tables, lowest order first, with their count statistics."""

    words: HashArrays
    word_tally: CountStats
    grams: list[HashArrays]
    gram_tallies: list[CountStats]

    @classmethod
    def fit(
        cls, docs: DataFrame, path: str, order: int = 3, slice_tokens: int = 1_000_000
    ) -> "KneserNeyModel":
        """Fit a model on ``docs``, including duplicates, and write it to a new shared directory at ``path``.

        Text is split on ASCII whitespace and A-Z is lowercased. Each text is padded with start tokens
        and an end token; a null or empty text contributes only the end token. ``slice_tokens`` limits
        per-task memory, not model size. A model fitted on no documents gives every token probability 1.
        """
        folder = HadoopFolder(docs.sparkSession, path)
        if folder.exists():
            raise FileExistsError(folder.uri)
        words, word_stats = count_words(
            with_small_arrow_batches(docs), f"{folder.uri}/words", slice_tokens
        )
        ngrams, ngram_stats = count_ngrams(
            docs, words, word_stats, order, f"{folder.uri}/grams", slice_tokens
        )
        manifest = [
            [astuple(table), stats]
            for table, stats in zip([words, *ngrams], [word_stats, *ngram_stats])
        ]
        folder.write_text(_MANIFEST, json.dumps(manifest))
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        """Load a model written by a completed ``fit``."""
        manifest = json.loads(HadoopFolder(spark, path).read_text(_MANIFEST))
        words, *ngrams = (HashArrays(*table) for table, _ in manifest)
        word_stats, *ngram_stats = (CountStats(*stats) for _, stats in manifest)
        return cls(words, word_stats, ngrams, ngram_stats)

    def measure(self, text: Column | str) -> Column:
        """Score a full text, returning a struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Scores are log10 probabilities: ``base_score`` under a unigram baseline with additive smoothing,
        and ``score`` under this model. Both treat all out-of-vocabulary words as a single unknown token.
        """
        vocab_size = self.word_tally.distinct + 1
        unigrams = self.gram_tallies[0]
        empty_context = [
            unigrams.total,
            unigrams.once,
            unigrams.twice,
            unigrams.distinct - unigrams.once - unigrams.twice,
        ]

        @arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double")
        def kneser_ney(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            look_up_words = self.words.reader()
            readers = [table.reader() for table in self.grams]
            for texts in text_batches(batches):
                tokens, indices = padded_tokens(texts, len(self.grams) - 1)
                ids, counts = look_up_words(column_hashes(tokens[None]))
                baseline = (counts + BASELINE_SMOOTHING) / (
                    self.word_tally.total + BASELINE_SMOOTHING * vocab_size
                )

                # Look up unigrams once per distinct token, and higher-order n-grams at every position.
                ids = np.append(ids, START).astype(np.uint64)
                keys = column_hashes(ids[None])
                entries = readers[0](keys)
                probs = _interpolate_probabilities(
                    entries[0], np.array(empty_context), 1 / vocab_size, unigrams
                )
                ids, keys, entries, probs = (
                    array.take(indices.values, -1)
                    for array in (ids, keys, entries, probs)
                )
                for look_up_ngrams, stats in zip(readers[1:], self.gram_tallies[1:]):
                    context, keys = np.roll(entries[1:], 1, axis=1), extend_hashes(
                        np.roll(keys, 1), ids
                    )
                    entries = look_up_ngrams(keys)
                    probs = _interpolate_probabilities(
                        entries[0], context, probs, stats
                    )

                token_metrics = {
                    "n_tokens": 1,
                    "n_known": (counts > 0)[indices.values],
                    "base_score": np.log10(baseline)[indices.values],
                    "score": np.log10(probs),
                }
                sums = [
                    Ragged(value * (indices.values >= 0), indices.bounds).sums()
                    for value in token_metrics.values()
                ]
                yield pa.StructArray.from_arrays(sums, list(token_metrics))

        return kneser_ney(text)


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id``, the ``measure`` fields and ``perplexity`` for each row. Null text is treated as empty."""
    scored = with_small_arrow_batches(docs).select(
        "doc_id", model.measure("text").alias("measures")
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scored.select("doc_id", "measures.*").withColumn("perplexity", perplexity)
