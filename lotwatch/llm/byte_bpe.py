"""Byte-level BPE encoding and decoding using a tiktoken rank file.

Both are column functions that require no shuffle. Other columns never leave the JVM, so their names
are unrestricted, and duplicate rows get the same result. The vocabulary is serialized with the
tasks and takes a few megabytes regardless of corpus size.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lotwatch.llm.arrays.pair_ranks import PairRanks
from lotwatch.llm.arrays.pieces import map_pieces
from lotwatch.llm.arrays.ragged import Ragged, bounded_slices, lengths_to_offsets
from lotwatch.llm.arrays.segment_merge import merge_sequences
from lotwatch.llm.documents import with_small_arrow_batches

# Pre-tokenization pattern for GPT-2 and related vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_VALUES_PER_STEP = 2**17


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks_path: str):
        lines = map(bytes.split, Path(ranks_path).read_bytes().strip().splitlines())
        self._ids = ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        splits = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
        self._pairs = PairRanks(
            {(ids[a], ids[b]): ids[a + b] for a, b in splits if a in ids and b in ids}
        )
        tokens = {rank: token for token, rank in ids.items()}
        self._spellings = Ragged.from_bytes(
            [tokens.get(rank, "\ufffd".encode()) for rank in range(max(tokens) + 2)]
        )
        # This regex engine matches the same Unicode letters and digits as tiktoken's, unlike Python's or Java's.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as ``array<int>`` ids, with no special tokens. Null or empty text gives an empty array."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(batches)

        # Mark as nondeterministic so Spark does not re-encode the text for each Python UDF that reads its ids.
        return bpe_encode.asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to ``binary``, since a token sequence can end partway through a character.

        A null array decodes to empty bytes. A null or unknown id decodes to the bytes of U+FFFD.
        """

        @arrow_udf("binary")
        def bpe_decode(ids: pa.Array) -> pa.Array:
            return self._decoded(ids)

        return bpe_decode(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        @arrow_udf("token_ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decoded(ids)], ["token_ids", "decoded"]
                )

        return bpe_round_trip(text)

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded_pieces, texts in map_pieces(batches, self._encode_pieces):
            ids_by_piece = Ragged.from_bytes(encoded_pieces, np.int32)
            for chunk in map(
                texts.part, bounded_slices(texts.lengths, _VALUES_PER_STEP)
            ):
                ids = ids_by_piece.take(chunk.values).joined(chunk.bounds)
                yield pa.ListArray.from_arrays(ids.bounds.astype(np.int32), ids.values)

    def _decoded(self, token_ids: pa.Array) -> pa.Array:
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        unknown_id = len(self._spellings) - 1
        chunks = []
        for rows in bounded_slices(lengths, _VALUES_PER_STEP):
            ids = token_ids[rows].flatten().fill_null(-1).to_numpy()
            token_bytes = self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            chunks.append(
                token_bytes.joined(lengths_to_offsets(lengths[rows]))
                .to_arrow()
                .cast(pa.binary())
            )
        return pa.concat_arrays(chunks)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Return each piece's token ids, packed as 32-bit integers."""
        words, words_per_piece = [], []
        for matches in map(self._splitter.pre_tokenize_str, pieces):
            words += [match.encode() for match, _ in matches]
            words_per_piece.append(len(matches))

        # A pre-token found in the vocabulary starts as a single symbol, even if no merges would produce it.
        word_ids = np.array([self._ids.get(word, -1) for word in words])
        word_bytes = Ragged.from_bytes(
            [
                word if token < 0 else word[:1]
                for word, token in zip(words, word_ids.tolist())
            ]
        )
        symbols = self._byte_ids[word_bytes.values]
        symbols[word_bytes.bounds[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]
        merged = merge_sequences(Ragged(symbols, word_bytes.bounds), self._pairs)
        return merged.joined(lengths_to_offsets(words_per_piece)).to_bytes()


def encode_documents(docs_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs_df``.

    ``ids_sha256`` is the digest of the space-separated decimal ids. ``decoded_sha256`` is the digest
    of the decoded bytes, so it matches that of the original text if the round trip is lossless.
    """
    encoded_df = with_small_arrow_batches(docs_df).select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    return encoded_df.select("doc_id", "trip.*").select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
