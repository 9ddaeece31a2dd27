"""Corpus preprocessing: quality and toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The classifiers are trained on that directory's
labelled documents. The four filter stages only drop rows and leave all columns unchanged. They treat
null text as an empty string and return an empty DataFrame for empty input.
"""

import argparse
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.llm import queries
from lotwatch.llm.byte_bpe import encode_documents
from lotwatch.llm.decontamination import drop_contaminated
from lotwatch.llm.documents import ensure_min_parallelism, read_corpus_table
from lotwatch.llm.quality import drop_low_quality
from lotwatch.llm.simhash import drop_near_duplicates
from lotwatch.llm.toxicity import drop_toxic
from lotwatch.session import build_session, new_scratch_path
from lotwatch.sources.files import HadoopFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble classifies as low quality."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(
        docs,
        queries.toxicity_model(spark, sf_dir),
        queries.toxicity_labels(spark, sf_dir),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the content."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded bytes."""
    return encode_documents(docs, queries.byte_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads.
    ``output_dir`` is their new parent directory and defaults to one in the session's shared scratch space.

    With ``resume``, ``output_dir`` must come from an interrupted run over the same tables. Completed stages
    are read back. Partial output is left in place, and that stage is rerun into a numbered directory.
    """
    output = HadoopFolder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = ensure_min_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        stage_dir = _resolve_output_dir(output, name) if resume else name
        if not (resume and output.exists(stage_dir)):
            stage(spark, docs, sf_dir).write.parquet(f"{output.uri}/{stage_dir}")
        docs = spark.read.parquet(f"{output.uri}/{stage_dir}")
    return docs


def _resolve_output_dir(output: HadoopFolder, name: str) -> str:
    """Return the first of ``name``, ``name-2``, ... that has a ``_SUCCESS`` marker or does not exist yet."""
    candidates = itertools.chain(
        [name], (f"{name}-{attempt}" for attempt in itertools.count(2))
    )
    return next(
        folder
        for folder in candidates
        if output.exists(f"{folder}/_SUCCESS") or not output.exists(folder)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or spark-submit, and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Filter a corpus and encode what is left as token ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that takes the result of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    encoded_df = run(spark, options.data, options.output, resume=options.resume)
    doc_count, token_count = encoded_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
