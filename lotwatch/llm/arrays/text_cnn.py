"""A convolutional network over hashed word embeddings, with manual backpropagation.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014). Filters of several
widths are convolved over the words, and their activations are max-pooled over short regions. Each
filter contributes two features per text: its maximum over regions and its maximum sum over a passage
of regions. The latter distinguishes an isolated word from a run of such words, regardless of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from lotwatch.llm.arrays.logistic import sigmoid
from lotwatch.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges
from lotwatch.llm.arrays.words import SPLIT_ON_PUNCTUATION, hash_words, split_words

REGION_WORDS = 8
PASSAGE_REGIONS = 32

# A word vector sums four embedding rows: two for the word, to mitigate hash collisions, and one per prefix length.
_PREFIX_BYTES = (5, 7)
_WORDS_PER_STEP = 2**13

# Z-scores for the Wilson bound. With so many buckets tested, a low z-score admits false positives. Use the highest
# one that any bucket passes, because all-zero embeddings activate no filters and the network cannot learn.
_EVIDENCE_DEVIATIONS = (4.0, 3.0, 2.0, 1.0)
_COMMON_TEXTS = 50

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    weight_decay: float = 0.02
    word_dropout: float = 0.15
    seed: int = 0


class HashedTexts(NamedTuple):
    """The embedding buckets of each distinct word, and each text encoded as word indices."""

    buckets: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, texts: Ragged, n_buckets: int) -> "HashedTexts":
        """Tokenize and hash a batch of UTF-8 texts."""
        vocabulary, word_ids = split_words(texts, SPLIT_ON_PUNCTUATION)
        hashes = hash_words(vocabulary)
        prefixes = (
            pc.binary_slice(vocabulary, 0, size).dictionary_encode()
            for size in _PREFIX_BYTES
        )
        keys = [
            hashes,
            hashes >> 32,
            *(
                hash_words(prefix.dictionary)[prefix.indices] >> 16
                for prefix in prefixes
            ),
        ]
        return cls((np.array(keys) % n_buckets).astype(np.int32), word_ids)

    @classmethod
    def concatenated(cls, batches: Sequence["HashedTexts"]) -> "HashedTexts":
        """Concatenate one or more batches. Words are not deduplicated across batches."""
        offsets = lengths_to_offsets(
            [batch.buckets.shape[1] for batch in batches]
        ).tolist()
        word_ids = np.concatenate(
            [batch.texts.values + offset for batch, offset in zip(batches, offsets)]
        )
        text_offsets = lengths_to_offsets(
            np.concatenate([batch.texts.lengths for batch in batches])
        )
        return cls(
            np.hstack([batch.buckets for batch in batches]),
            Ragged(word_ids, text_offsets),
        )

    def take(self, indices: np.ndarray) -> "HashedTexts":
        """Select the texts at ``indices`` and drop unused words from the vocabulary."""
        texts = self.texts.take(indices)
        unique_ids, remapped_ids = np.unique(texts.values, return_inverse=True)
        return HashedTexts(
            self.buckets[:, unique_ids], Ragged(remapped_ids, texts.bounds)
        )


class Activations:
    """A forward pass over one batch. ``margins`` holds the log-odds of each text.

    Words where ``drop_mask`` is true are treated as padding. ``filters`` has one matrix per position
    in the widest filter, and narrower filters are zero-padded at the end.
    """

    def __init__(
        self, weights: Weights, batch: HashedTexts, drop_mask: np.ndarray | bool = False
    ):
        self._weights = weights
        self._buckets = batch.buckets
        lengths = batch.texts.lengths
        max_width = len(weights["filters"])

        # Pad each text to a whole number of regions, with enough padding that filters never overlap the next text.
        region_counts = -(-(lengths + max_width) // REGION_WORDS)
        self._text_regions = lengths_to_offsets(region_counts)
        self._words = np.full(
            self._text_regions[-1] * REGION_WORDS + max_width, -1, np.int32
        )
        self._words[concat_ranges(self._text_regions[:-1] * REGION_WORDS, lengths)] = (
            np.where(drop_mask, -1, batch.texts.values)
        )
        vectors = sum(
            weights["embeddings"].take(rows, axis=0) for rows in batch.buckets
        )
        self._vectors = np.pad(vectors, [(0, 1), (0, 0)])

        n_positions = len(self._words) - max_width
        chunks = [
            (start, min(start + _WORDS_PER_STEP, n_positions))
            for start in range(0, n_positions, _WORDS_PER_STEP)
        ]
        self._regions = np.concatenate(
            [self._responses(*chunk).max(axis=0) for chunk in chunks]
        )
        passage_counts = -(-region_counts // PASSAGE_REGIONS)
        self._text_passages = lengths_to_offsets(passage_counts)
        relative_starts = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * PASSAGE_REGIONS
        )
        passage_starts = (
            np.repeat(self._text_regions[:-1], passage_counts) + relative_starts
        )
        self._passage_regions = np.append(passage_starts, len(self._regions))
        self._passages = np.add.reduceat(self._regions, passage_starts)

        region_max = np.maximum.reduceat(self._regions, self._text_regions[:-1])
        passage_max = np.maximum.reduceat(self._passages, self._text_passages[:-1])
        self._pooled = np.hstack([region_max, passage_max])
        self.margins = (
            np.log1p(self._pooled, dtype=np.float64) @ weights["output"]
            + weights["output_bias"]
        )

    def _responses(self, start: int, stop: int) -> np.ndarray:
        """Return ReLU activations for a range of words, indexed by (position in region, region, filter)."""
        positions = np.arange(start, stop).reshape(-1, REGION_WORDS).T
        filters = self._weights["filters"]
        activations = (
            self._windows(positions) @ filters.reshape(-1, filters.shape[2])
            + self._weights["filter_bias"]
        )
        activations[self._words[positions] < 0] = 0
        return np.maximum(activations, 0, out=activations)

    def _windows(self, positions: np.ndarray) -> np.ndarray:
        words = self._words[
            positions[..., None] + np.arange(len(self._weights["filters"]))
        ]
        return self._vectors.take(words, axis=0).reshape(
            *positions.shape, words.shape[-1] * self._vectors.shape[1]
        )

    def gradients(self, margin_grads: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of ``margin_grads @ margins`` and the row indices of the sparse embedding gradient."""
        filters = self._weights["filters"]
        region_max_grads, passage_max_grads = np.hsplit(
            np.outer(margin_grads, self._weights["output"]) / (1 + self._pooled), 2
        )
        passage_grads = _max_pool_backward(
            passage_max_grads, self._passages, self._text_passages
        )
        region_grads = _max_pool_backward(
            region_max_grads, self._regions, self._text_regions
        )
        region_grads += np.repeat(passage_grads, np.diff(self._passage_regions), axis=0)
        region_grads *= self._regions > 0

        active = np.flatnonzero(region_grads.any(axis=1))
        max_indices = self._responses(0, len(region_grads) * REGION_WORDS)[
            :, active
        ].argmax(axis=0)
        offsets = np.arange(REGION_WORDS)[:, None]
        conv_grads = (
            (max_indices == offsets[..., None]) * region_grads[active]
        ).reshape(-1, filters.shape[2])
        positions = (active * REGION_WORDS + offsets).ravel()

        vector_grads = np.zeros_like(self._vectors)
        for offset, matrix in enumerate(filters):
            np.add.at(
                vector_grads, self._words[positions + offset], conv_grads @ matrix.T
            )
        return {
            "embeddings": np.tile(vector_grads[:-1], (len(self._buckets), 1)),
            "filters": (self._windows(positions).T @ conv_grads).reshape(filters.shape),
            "filter_bias": conv_grads.sum(axis=0),
            "output": margin_grads @ np.log1p(self._pooled),
            "output_bias": margin_grads.sum(keepdims=True),
        }, self._buckets.ravel()


def _max_pool_backward(
    output_grads: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Backpropagate each group's gradient to the rows that hold its maximum, splitting it evenly among ties."""
    sizes = np.diff(offsets)
    is_maximum = values == np.repeat(
        np.maximum.reduceat(values, offsets[:-1]), sizes, axis=0
    )
    grads_per_max = output_grads / np.add.reduceat(
        is_maximum, offsets[:-1], dtype=np.int32
    )
    return is_maximum * np.repeat(grads_per_max.astype(values.dtype), sizes, axis=0)


def initial_weights(settings: CnnSettings, rng: np.random.Generator) -> Weights:
    """Return zero embeddings and small random filters, with extra weight on the first embedding dimension."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.1, (widths.max(), settings.dimensions, len(widths)))
    filters[:, 0] += 1
    weights = {
        "embeddings": np.zeros((settings.buckets, settings.dimensions)),
        "filters": filters * (np.arange(len(filters))[:, None, None] < widths),
        "filter_bias": -np.tile(
            np.linspace(0, 2, settings.filters_per_width), len(settings.widths)
        ),
        "output": np.full(2 * len(widths), 0.05),
        "output_bias": np.array([-3.0]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _initial_embeddings(
    sample: HashedTexts,
    labels: np.ndarray,
    settings: CnnSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return embeddings whose first dimension conservatively scores each bucket's association with the positive class.

    Max pooling passes gradients to few words, so a randomly initialised network tends to memorise
    rare words instead of finding predictive ones. The score is the amount by which the Wilson lower
    bound of the positive rate among a bucket's texts exceeds the base rate. Only buckets that occur in
    many positive texts get random values in the other dimensions, used to learn phrases of common words.
    """
    counts = np.zeros((2, settings.buckets))
    for row, label in enumerate(labels):
        counts[
            label, sample.buckets[:, sample.texts.part(slice(row, row + 1)).values]
        ] += 1
    doc_freqs = counts.sum(axis=0)
    for z in _EVIDENCE_DEVIATIONS:
        error_term = z * np.sqrt(
            counts.prod(axis=0) / np.maximum(doc_freqs, 1) + z * z / 4
        )
        lower_bound = (counts[1] + z * z / 2 - error_term) / (doc_freqs + z * z)
        scores = np.maximum(
            lower_bound - (counts[1].sum() + 1) / (doc_freqs.sum() + 2), 0
        )
        if scores.any():
            break

    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    is_common = counts[1] >= _COMMON_TEXTS
    embeddings[is_common] = rng.normal(0, 0.1, embeddings[is_common].shape)
    embeddings[:, 0] = scores / max(scores.max(), 0.1)
    return embeddings


def train_cnn(
    sample: HashedTexts, labels: np.ndarray, settings: CnnSettings
) -> Weights:
    """Minimise log loss on stratified mini-batches, using SGD for the embeddings and AdamW for the other weights.

    If there are no positive examples, every text scores near 0. If all examples are positive, it scores near 1.
    """
    rng = np.random.default_rng(settings.seed)
    weights = initial_weights(settings, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output_bias"][:] = 10 if labels.any() else -10
        return weights

    weights["embeddings"] = _initial_embeddings(sample, labels, settings, rng)
    filter_mask = weights["filters"] != 0
    moments = {
        name: np.zeros((2, *value.shape))
        for name, value in weights.items()
        if name != "embeddings"
    }
    n_positive = settings.texts_per_step // 4
    for step in range(1, settings.steps + 1):
        rows = np.concatenate(
            list(
                map(
                    rng.choice,
                    class_indices,
                    (settings.texts_per_step - n_positive, n_positive),
                )
            )
        )
        batch = sample.take(rows)
        activations = Activations(
            weights, batch, rng.random(len(batch.texts.values)) < settings.word_dropout
        )
        gradients, buckets = activations.gradients(
            (sigmoid(activations.margins) - labels[rows]) / len(rows)
        )
        gradients["filters"] *= filter_mask

        lr_scale = min(1, 2 * (1 - (step - 1) / settings.steps))
        np.add.at(
            weights["embeddings"],
            buckets,
            -lr_scale * settings.embedding_rate * gradients["embeddings"],
        )
        for name, (exp_avg, exp_avg_sq) in moments.items():
            exp_avg += 0.1 * (gradients[name] - exp_avg)
            exp_avg_sq += 0.01 * (gradients[name] ** 2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= (
                lr_scale
                * settings.learning_rate
                * (direction + settings.weight_decay * weights[name])
            )
    return weights
