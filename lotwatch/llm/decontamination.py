"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
)

from lotwatch.llm.documents import drop_rejected_docs
from lotwatch.llm.positional_index import PositionalIndex, index_terms
from lotwatch.session import reliable_checkpoint, new_scratch_path

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

_POSITION_COLUMNS = ["segment", "first_word"]


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Split ``item_id, text`` rows into sliding windows of ``window_words`` words, as ``phrase_id, terms``.

    A shorter item yields a single window. An item with no words yields an empty window, which never matches.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("phrase_id"),
        index_terms("text").alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "phrase_id", F.slice("words", col("start"), window_words).alias("terms")
    )


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id, doc_key, n_words, n_hit, item_ids, contaminated`` per indexed row, including duplicates.

    A word counts as a hit if it falls within any match of a benchmark window. A match may contain up
    to ``slop`` intervening words, which also count as hits. ``item_ids`` holds the distinct IDs of the
    matched items as sorted strings. Items with a null ID contribute hits but are not listed.
    """
    matches = index.search(benchmark_windows(benchmark, window_words), slop)
    preceding = (
        Window.partitionBy(*_POSITION_COLUMNS)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding)), lit(0)
    )
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.sum("new_words").alias("n_hit"),
            array_sort(collect_set("phrase_id")).alias("item_ids"),
        )
    )

    # A document with no words has the same position as the next one, so add has_words to the join key.
    docs = index.documents().withColumn("has_words", col("n_words") > 0)
    report = docs.join(
        hits.withColumn("has_words", lit(True)),
        [*_POSITION_COLUMNS, "has_words"],
        "left",
    ).fillna(0, "n_hit")
    return report.select(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        "n_hit",
        coalesce("item_ids", array()).alias("item_ids"),
        ((col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words"))).alias(
            "contaminated"
        ),
    )


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Build a single-use index of ``docs`` in the session's shared scratch directory."""
    return PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``detect_contamination``, preserving all columns."""
    report = detect_contamination(build_temp_index(docs), benchmark)
    return drop_rejected_docs(
        docs, reliable_checkpoint(report.filter("contaminated").select("doc_key"))
    )
