"""A positional inverted index of a corpus, stored as Parquet, for exact phrase and proximity search.

Each task indexes its input in segments of a few megabytes of whole documents. One row holds the
posting list of one term in one segment, so building needs no shuffle and even the most frequent
term's postings are spread across all segments. A search groups by segment only the posting lists
of the query terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    translate,
)

from lotwatch.distributed.keyed import selective_join
from lotwatch.llm.arrays.postings import (
    Postings,
    delta_decode,
    build_inverted_index,
    delta_encode,
)
from lotwatch.llm.arrays.ragged import Ragged, bounded_slices, lengths_to_offsets
from lotwatch.llm.arrays.words import SPLIT_ON_PUNCTUATION, split_words
from lotwatch.llm.documents import doc_key, with_small_arrow_batches
from lotwatch.session import reliable_checkpoint

SEGMENT_BYTES = 8 * 2**20
PHRASES_PER_BLOCK = 100_000

# Each document gets a row under this sentinel term, holding only the position of its first word.
_DOCUMENT_TERM = ""
_DOC_KEY = "struct<doc_id: bigint, text_hash: bigint>"
_SCHEMA = f"segment bigint, term string, occurrences bigint, gaps array<int>, doc_key {_DOC_KEY}"


def index_terms(text: Column | str) -> Column:
    """Tokenize text into index terms: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index backed by Parquet."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word in ``docs`` and write it to the new directory ``path``. Null text is treated as empty."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_id = TaskContext.get().partitionId() << 32
            for batch in batches:
                texts = Ragged.from_arrow(batch["text"])
                for doc_slice in bounded_slices(texts.lengths, segment_bytes):
                    segment_id += 1
                    yield from _segment_rows(
                        segment_id, batch["doc_key"][doc_slice], texts.part(doc_slice)
                    )

        index_df = (
            with_small_arrow_batches(docs)
            .select(doc_key().cast(_DOC_KEY), "text")
            .mapInArrow(index_partition, _SCHEMA)
        )
        index_df.write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Open an existing index at ``path``."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment, first_word, doc_key, n_words`` per document. The first two identify a non-empty document."""
        doc_rows = self.rows.filter(col("term") == _DOCUMENT_TERM)
        return doc_rows.select(
            "segment",
            col("gaps")[0].alias("first_word"),
            "doc_key",
            col("occurrences").alias("n_words"),
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``segment, first_word, doc_id, phrase_id, start, stop`` for every match of ``phrase_id, terms``.

        ``terms`` must be tokenized as by ``index_terms``; an empty phrase matches nothing. Phrases may
        share an id. A match contains the terms in order within one document, with at most ``slop`` other
        words between them, and spans the document's word positions ``[start, stop)``. Matches may overlap.

        Each phrase is searched only in segments that contain its rarest term. Phrases are processed in
        blocks of about ``phrases_per_block``, so task memory is independent of the size of either input.
        """
        queries = reliable_checkpoint(
            phrases.select("phrase_id", "terms").filter(size("terms") > 0).distinct()
        )
        block_id = pmod(
            F.hash("phrase_id", "terms"),
            lit(max(1, math.ceil(queries.count() / phrases_per_block))),
        )
        query_terms = queries.select(
            "*", block_id.alias("block"), explode(array_distinct("terms")).alias("term")
        )
        term_blocks = reliable_checkpoint(
            query_terms.groupBy("term").agg(collect_set("block").alias("blocks"))
        )
        posting_lists = selective_join(
            self.rows, term_blocks, ["term"], spread_by=["segment"]
        )

        frequencies = reliable_checkpoint(
            posting_lists.groupBy("term").agg(F.sum("occurrences").alias("frequency"))
        )
        terms_with_frequency = selective_join(
            query_terms, frequencies, ["term"], "left", spread_by=["terms"]
        ).fillna(0, "frequency")
        rarest_terms = terms_with_frequency.groupBy("phrase_id", "terms", "block").agg(
            min_by("term", "frequency").alias("term")
        )
        candidates = selective_join(
            self.rows,
            reliable_checkpoint(rarest_terms),
            ["term"],
            spread_by=["segment"],
        )
        candidates = reliable_checkpoint(
            candidates.select("segment", "block", "phrase_id", "terms")
        )

        candidate_keys = reliable_checkpoint(
            candidates.select("segment", "block").distinct()
        )
        block_postings = posting_lists.withColumn("block", explode("blocks")).drop(
            "blocks"
        )
        postings = selective_join(
            block_postings,
            candidate_keys,
            ["segment", "block"],
            "left_semi",
            spread_by=["term"],
        ).unionByName(
            selective_join(
                self.rows.filter(col("term") == _DOCUMENT_TERM),
                candidate_keys,
                ["segment"],
                spread_by=["doc_key"],
            )
        )
        id_type = queries.schema["phrase_id"].dataType.simpleString()
        schema = f"segment bigint, first_word bigint, doc_id bigint, phrase_id {id_type}, start bigint, stop bigint"
        cogrouped = postings.groupBy("segment", "block").cogroup(
            candidates.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(
            lambda index_rows, query_block: _search_segment(
                index_rows, query_block, slop
            ),
            schema,
        )


def _segment_rows(
    segment_id: int, keys: pa.Array, texts: Ragged
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        terms: pa.Array, occurrences: np.ndarray, positions: Ragged, doc_keys: pa.Array
    ) -> pa.RecordBatch:
        gaps = pa.ListArray.from_arrays(
            positions.bounds.astype(np.int32), delta_encode(positions).values
        )
        columns = [np.full(len(terms), segment_id), terms, occurrences, gaps, doc_keys]
        return pa.record_batch(
            columns, ["segment", "term", "occurrences", "gaps", "doc_key"]
        )

    vocabulary, words = split_words(texts, SPLIT_ON_PUNCTUATION)
    doc_offsets = Ragged(words.bounds[:-1], np.arange(len(keys) + 1))
    yield build_batch(
        pa.repeat(_DOCUMENT_TERM, len(keys)), words.lengths, doc_offsets, keys
    )
    positions = build_inverted_index(words.values)
    terms = vocabulary.cast(pa.binary()).view(pa.string())
    yield build_batch(
        terms, positions.lengths, positions, pa.nulls(len(terms), keys.type)
    )


def _to_ragged(column: pa.ChunkedArray, values: pa.ChunkedArray) -> Ragged:
    return Ragged(
        values.to_numpy().astype(np.int64),
        lengths_to_offsets(pc.list_value_length(column).to_numpy()),
    )


def _search_segment(index_rows: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    """Find all matches for one block of phrases in one segment."""
    is_document = pc.equal(index_rows["term"], _DOCUMENT_TERM)
    posting_lists = index_rows.filter(pc.invert(is_document))
    docs = index_rows.filter(is_document).filter(pc.field("occurrences") > 0)
    docs = docs.append_column(
        "first_word", pc.list_flatten(docs["gaps"]).cast(pa.int64())
    ).sort_by("first_word")
    doc_offsets = docs["first_word"].to_numpy()
    word_counts = docs["occurrences"].to_numpy()

    phrases = _to_ragged(
        queries["terms"],
        pc.index_in(pc.list_flatten(queries["terms"]), posting_lists["term"]).fill_null(
            -1
        ),
    )
    candidate_indexes = np.flatnonzero(
        Ragged(phrases.values < 0, phrases.bounds).sums() == 0
    )
    postings = Postings(
        delta_decode(
            _to_ragged(posting_lists["gaps"], pc.list_flatten(posting_lists["gaps"]))
        )
    )
    phrase_indexes, start, stop = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *postings.matches(phrases.take(candidate_indexes), slop),
        ]
    )

    doc_indexes = np.searchsorted(doc_offsets, start, "right") - 1
    matches = {
        "segment": docs["segment"].take(doc_indexes),
        "first_word": doc_offsets[doc_indexes],
        "doc_id": pc.struct_field(docs["doc_key"], "doc_id").take(doc_indexes),
        "phrase_id": queries["phrase_id"].take(candidate_indexes[phrase_indexes]),
        "start": start - doc_offsets[doc_indexes],
        "stop": stop - doc_offsets[doc_indexes],
    }
    return pa.table(matches).filter(matches["stop"] <= word_counts[doc_indexes])
