"""Entry points that run each corpus operator with production settings, given a session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lotwatch.llm.byte_bpe import ByteBpe, encode_documents
from lotwatch.llm.decontamination import detect_contamination, build_temp_index
from lotwatch.llm.documents import in_fold, ensure_min_parallelism, read_corpus_table
from lotwatch.llm.embedding_dedup import find_near_duplicate_vectors
from lotwatch.llm.kneser_ney import KneserNeyModel, score_documents
from lotwatch.llm.quality import (
    MIN_QUALITY_SCORE,
    RuleEnsemble,
    fit_quality,
    score_quality,
)
from lotwatch.llm.resharding import Layout, even_capacities, reshard
from lotwatch.llm.simhash import find_near_duplicates
from lotwatch.llm.token_counts import TokenCounter, count_tokens
from lotwatch.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from lotwatch.llm.training import get_binary_labels
from lotwatch.session import new_scratch_path

SHARDS = 40
CONTEXT_TOKENS = 2048

# The fold excluded from each model's training data, as (number of folds, held-out fold).
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (10, 0)

# DuckDB reference query for the expected output of ``benchmark_contamination``.
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text(encoding="utf-8")
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels, excluding the held-out fold."""
    return get_binary_labels(
        read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD)),
        "toxic",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity network on the documents labelled in ``toxicity_labels``."""
    return fit_toxicity(
        _read_documents(spark, data_dir), toxicity_labels(spark, data_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the rule ensemble to the quality labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_FOLD)
    )
    return fit_quality(
        _read_documents(spark, data_dir), get_binary_labels(labels, "quality")
    )


def byte_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """The ranks ``byte_bpe_50k.tiktoken`` of a folder, by default that in ``TOKENIZER_DIR``."""
    return ByteBpe(_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents table into shards of nearly equal size and return each document's new location."""
    source_layout = Layout.of_table(spark, f"{data_dir}/documents.parquet")
    target_layout = reshard(
        source_layout,
        even_capacities(source_layout.sizes().total(), SHARDS),
        new_scratch_path(spark, "shards"),
    )
    return target_layout.read().select(
        "row.doc_id",
        "size",
        crc32(coalesce("row.text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both the default and the per-language threshold."""
    docs = ensure_min_parallelism(_read_documents(spark, data_dir))
    scores = score_toxicity(
        docs, toxicity_model(spark, data_dir), toxicity_labels(spark, data_dir)
    )
    return scores.select(
        *_prediction_columns(TOXICITY_FOLD, DEFAULT_THRESHOLD), "threshold", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trigram model and return each document's log10 probability and perplexity, with a unigram baseline."""
    docs = ensure_min_parallelism(_read_documents(spark, data_dir))
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = KneserNeyModel.fit(
        docs.filter(~held_out), new_scratch_path(spark, "ngrams")
    )
    train_tokens = lit(model.word_tally.total).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of good quality."""
    scores = score_quality(
        ensure_min_parallelism(_read_documents(spark, data_dir)),
        quality_model(spark, data_dir),
    )
    return scores.select(*_prediction_columns(QUALITY_FOLD, MIN_QUALITY_SCORE))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's number of tokens under ``word_bpe_49k.json``, and whether it overflows the context."""
    counter = TokenCounter(_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return count_tokens(
        ensure_min_parallelism(_read_documents(spark, data_dir)),
        counter,
        CONTEXT_TOKENS,
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate component."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    components = find_near_duplicates(
        ensure_min_parallelism(_read_documents(spark, data_dir))
    )
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark passages and a digest of the matched item ids."""
    index = build_temp_index(ensure_min_parallelism(_read_documents(spark, data_dir)))
    return detect_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with a cosine similarity of at least 0.9 and flag the representative kept for each component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    docs = ensure_min_parallelism(_read_documents(spark, data_dir))
    return encode_documents(docs, byte_vocabulary(tokenizer_dir)).drop("token_ids")
