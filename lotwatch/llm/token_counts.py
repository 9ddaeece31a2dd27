"""Token counting for a byte-level BPE ``tokenizer.json``, using vectorized merges in rank order.

The pre-tokens of a batch are stored in one ragged array. Each iteration finds the lowest-ranked pair
in every sequence and merges all its occurrences at once. Token strings are never materialized: the
count is the number of remaining symbols. The job is a single scan without a shuffle.
"""

import json
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotwatch.llm.arrays.pair_ranks import BOUNDARY, NO_MERGE, PairRanks
from lotwatch.llm.arrays.pieces import map_pieces
from lotwatch.llm.arrays.ragged import Ragged, lengths_to_offsets
from lotwatch.llm.documents import with_small_arrow_batches


def count_symbols_after_merges(
    sequences: Ragged, pair_ranks: PairRanks, merged_symbols: np.ndarray
) -> np.ndarray:
    """Count the symbols in each sequence after all BPE merges. A pair of rank r merges into ``merged_symbols[r]``."""
    symbol_counts = sequences.lengths
    active_indices = np.arange(len(sequences))
    symbols = np.insert(sequences.values, sequences.bounds[1:], BOUNDARY)
    lengths = sequences.lengths + 1
    ranks = pair_ranks.of(symbols, np.roll(symbols, -1))
    while len(active_indices):
        symbol_counts[active_indices] = lengths - 1
        starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        can_merge = min_ranks != NO_MERGE
        keep_mask = np.repeat(can_merge, lengths)
        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[pair_starts], ranks[pair_starts], keep_mask[pair_starts + 1] = (
            merged_symbols[ranks[pair_starts]],
            -1,
            False,
        )

        active_indices = active_indices[can_merge]
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        merged_indices = np.flatnonzero(ranks < 0)
        stale_indices = np.concatenate([merged_indices - 1, merged_indices])
        ranks[stale_indices] = pair_ranks.of(
            symbols[stale_indices], symbols[stale_indices + 1]
        )
    return symbol_counts


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in runs such as ``aaaa`` where adjacent pairs share a symbol."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would, without adding BOS and EOS tokens.

    Each distinct piece of text goes through the tokenizer file's normalizer and pre-tokenizer. A special
    token counts as one token wherever it appears. Raises ``ValueError`` for a tokenizer whose counts
    this implementation cannot reproduce.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = PairRanks(
            {
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            }
        )
        self._merged_symbols = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        # Character-to-symbol lookup tables for non-final and final positions in a pre-token.
        self._inner, self._final = np.zeros(
            (2, ord(max(ByteLevel.alphabet())) + 1), np.int32
        )
        for char in ByteLevel.alphabet():
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + word_suffix],
            )

    def count(self, text: Column | str) -> Column:
        """Count the tokens in ``text`` without truncation. Null and empty texts return 0."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for counts, texts in map_pieces(batches, self._count_pieces):
                yield pa.array(
                    Ragged(
                        np.array(counts, np.int64)[texts.values], texts.bounds
                    ).sums()
                )

        return count_tokens(text)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        words, word_bounds, special_counts = [], [0], []
        for segments in map(self._specials.split, pieces):
            for segment in segments:
                words += [
                    word
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(
                        normalize(segment)
                    )
                ]
            word_bounds.append(len(words))
            special_counts.append(len(segments) - 1)

        char_codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        bounds = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner[char_codes]
        word_ends = bounds[1:] - 1
        symbols[word_ends] = self._final[char_codes[word_ends]]
        symbol_counts = count_symbols_after_merges(
            Ragged(symbols, bounds), self._pairs, self._merged_symbols
        )
        return (
            Ragged(symbol_counts, np.array(word_bounds)).sums() + special_counts
        ).tolist()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    if "merges" not in model or any(unsupported_options):
        raise ValueError("the model must be plain BPE")
    splits_words = len(steps) > 1 or steps[-1].get("use_regex", True)
    if (
        steps[-1].get("type") != "ByteLevel"
        or steps[-1]["add_prefix_space"]
        or not splits_words
    ):
        raise ValueError(
            "the pre-tokenizer must split words, map their bytes and add no space"
        )
    for token in config["added_tokens"]:
        is_literal = not (token["lstrip"] or token["rstrip"] or token["single_word"])
        is_delimited = token["content"][0] in string.punctuation and token[
            "content"
        ].split() == [token["content"]]
        if not (is_literal and is_delimited) or (
            token["normalized"] and config["normalizer"]
        ):
            raise ValueError(
                f"the added token {token['content']!r} depends on the text around it"
            )


def count_tokens(docs: DataFrame, counter: TokenCounter, max_tokens: int) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``, including duplicates.

    Null text is treated as empty. ``over_limit`` is false for a text of exactly ``max_tokens`` tokens.
    """
    counts_df = with_small_arrow_batches(docs).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)
