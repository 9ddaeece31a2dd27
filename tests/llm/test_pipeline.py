"""Test the corpus pipeline and built-in queries on synthetic cases and the sample tables."""

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

import corpus_pipeline
from lotwatch.llm import queries
from lotwatch.llm.documents import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import generate_low_quality_text, inject_toxic_words


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "aa")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_drops_exactly_the_expected_documents(spark, dice, tmp_path):
    texts, benchmark_text = {
        n: generate_text(dice, dice.randint(60, 200)) for n in range(600)
    }, generate_text(dice, 30)
    dropped_ids_by_stage = [
        set(range(stage_index, 600, 10)) for stage_index in range(4)
    ]
    for n in dropped_ids_by_stage[0]:
        texts |= {
            n: generate_low_quality_text(dice),
            n + 1: inject_toxic_words(dice, texts[n + 1]),
            n + 3: f"{texts[n + 3]} {benchmark_text}",
        }
        texts[n + 2] = texts[-1 - n] = texts[n + 2]
    labels = [
        (n, int(n not in dropped_ids_by_stage[0]), int(n in dropped_ids_by_stage[1]))
        for n in range(400)
    ]
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        labels,
        [(1, benchmark_text)],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").filter(
        "doc_id < 9000"
    )
    remaining_ids = set(texts)
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/stages/{name}"),
            remaining_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted(
            row.doc_id for row in stage_df.filter("doc_id < 9000").collect()
        ) == sorted(remaining_ids), name
    digests = {n: hashlib.sha256(texts[n].encode()).hexdigest() for n in remaining_ids}
    assert dict(encoded_df.select("doc_id", "decoded_sha256").collect()) == digests


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_stage(name, n_tokens_expr):
        def run_stage(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.selectExpr("doc_id", f"{n_tokens_expr} AS n_tokens")

        return name, run_stage

    write_corpus(spark, tmp_path, [(n, "text") for n in range(5)], [], [])
    args = ["--data", str(tmp_path), "--output", f"{tmp_path}/all stages"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "3"), make_stage("second", "n_tokens div doc_id")],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.main(args)

    started_stages.clear()
    corpus_pipeline.STAGES[1] = make_stage("second", "n_tokens * 2")
    for _ in range(2):
        corpus_pipeline.main([*args, "--resume"])
        assert capsys.readouterr().out == "5 documents, 30 tokens\n"
    assert started_stages == ["second"]
    assert {stage_dir.name for stage_dir in (tmp_path / "all stages").iterdir()} == {
        "first",
        "second",
        "second-2",
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_queries_return_one_non_null_result_per_document(spark, tmp_path, rows):
    write_corpus(
        spark, tmp_path, rows, [(None, 1, 1), (9004, None, None)], [(None, None)]
    )
    for query in (
        queries.reshard_documents,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.quality_scores,
        queries.token_counts,
        queries.simhash_components,
        queries.benchmark_contamination,
        queries.bpe_round_trip,
    ):
        actual = (
            query(spark, str(tmp_path)).drop("grown_shard", "component_id").collect()
        )
        assert Counter(row.doc_id for row in actual) == Counter(
            doc_id for doc_id, _ in rows
        ), query
        assert all(None not in row[1:] for row in actual), query


def test_task_retries_do_not_affect_results(spark, dice, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    texts = [generate_text(dice, 40) for _ in range(50)]
    write_corpus(spark, tmp_path, list(enumerate(texts * 2)), [], [(1, texts[0])])
    jobs = (
        queries.language_model_scores,
        queries.simhash_components,
        queries.benchmark_contamination,
    )
    expected = [sort_rows(job(spark, str(tmp_path)).collect()) for job in jobs]

    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: fail_first_attempt(func(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert [sort_rows(job(spark, str(tmp_path)).collect()) for job in jobs] == expected


def test_contamination_matches_reference_sql(spark, data_root):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{data_root}/sf0.001/{table}.parquet").create_view(table)
    actual = queries.benchmark_contamination(spark, f"{data_root}/sf0.001").toArrow()
    assert_same_rows(
        actual, conn.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    )
    assert any(actual["contaminated"].to_pylist())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_the_sample_corpus(spark, data_root, query, label):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.9
