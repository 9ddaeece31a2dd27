"""Tests that the quality and toxicity classifiers generalize to held-out documents."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lotwatch.llm.arrays.logistic import sigmoid
from lotwatch.llm.arrays.ragged import Ragged
from lotwatch.llm.arrays.rule_fit import fit_lasso_logistic, evaluate_rule
from lotwatch.llm.arrays.text_cnn import (
    Activations,
    CnnSettings,
    HashedTexts,
    initial_weights,
    train_cnn,
)
from lotwatch.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    drop_low_quality,
    fit_quality,
    score_quality,
    with_statistics,
)
from lotwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    language_thresholds,
    score_toxicity,
)
from lotwatch.llm.training import get_binary_labels, sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["grrblat", "snarkle", "vexwort", "zzorgle"]


def generate_low_quality_text(rng):
    words = generate_text(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [" ".join(words).upper(), "$$$ ".join(words), " ".join(words[:2] * 40)]
    )


def inject_toxic_words(rng, text):
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def hash_texts(texts, settings):
    return HashedTexts.of(
        Ragged.from_bytes([text.encode() for text in texts]), settings.buckets
    )


def test_labels_are_cleaned_and_sample_is_bounded_and_deterministic(spark):
    edge_case_labels = [(0, 1), (1, None), (None, 1), (2, 7), (999, 1)]
    raw_labels = spark.createDataFrame(
        [*((n, int(n % 10 == 9)) for n in range(100)), *edge_case_labels], LABELS_SCHEMA
    )
    labels = get_binary_labels(raw_labels, "label")
    rows = [(n, str(n)) for n in range(100)] * 2
    first, second = (
        sample_labelled_documents(
            documents(spark, rows, num_partitions), labels, 40
        ).collect()
        for num_partitions in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second)
    assert (
        sorted((row.label, row.class_size) for row in first)
        == [(0, 89)] * 20 + [(1, 11)] * 11
    )


def test_quality_model_is_sparse_avoids_udfs_and_generalizes(spark, dice, capsys):
    rows = [
        (
            n,
            (
                generate_low_quality_text(dice)
                if n % 5 == 0
                else generate_text(dice, dice.randint(30, 400))
            ),
        )
        for n in range(600)
    ]
    rows += [
        (601, generate_text(dice, 300_000)),
        (605, generate_text(dice, 500) + " BUY NOW" * 200_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    model = fit_quality(
        docs,
        spark.createDataFrame([(n, int(n % 5 > 0)) for n in range(300)], LABELS_SCHEMA),
    )
    assert 0 < len(model.weights) == len(model.describe()) <= 20

    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert {row.doc_id for row in filtered_docs.where("doc_id < 9000").collect()} == {
        n for n, _ in rows if n % 5
    }
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]

    stats_pdf = (
        with_statistics(docs.select("text"))
        .withColumn("score", model.score())
        .toPandas()
    )
    contributions = (
        weight * evaluate_rule(rule, stats_pdf[list(STATISTICS)].to_numpy())
        for rule, weight in model.weights.items()
    )
    np.testing.assert_allclose(
        stats_pdf.score, sigmoid(model.intercept + sum(contributions))
    )
    plan = get_query_plan(filtered_docs, capsys)
    assert "Python" not in plan and plan.count("p{Ll}") == 1


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((30, 2000)) < 0.4
    weights = np.full(2000, 1 / 2000)
    labels = rng.random(2000) < sigmoid(3.0 * features[0] - 2.0 * features[1])
    intercept, coefficients = fit_lasso_logistic(
        features, labels, weights, np.full(30, 0.02)
    )
    gradients = features @ (
        weights * (sigmoid(intercept + coefficients @ features) - labels)
    )
    assert np.flatnonzero(coefficients).tolist() == [0, 1]
    np.testing.assert_allclose(gradients[:2], [-0.02, 0.02], atol=1e-4)
    assert np.abs(gradients[2:]).max() <= 0.02


def test_cnn_gradients_match_finite_differences(dice):
    settings = CnnSettings(buckets=997, dimensions=3, filters_per_width=2)
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initial_weights(settings, rng).items()
    }
    batch = hash_texts(
        [generate_text(dice, 600), "", "one", generate_text(dice, 9)], settings
    )
    output_grads = np.array([0.5, 1, -2, 1])
    gradients, buckets = Activations(weights, batch).gradients(output_grads)
    for name, value in weights.items():
        delta = rng.normal(0, 1e-7, value.shape)
        margins_plus, margins_minus = (
            Activations({**weights, name: value + step}, batch).margins
            for step in (delta, -delta)
        )
        expected = (
            gradients[name] * (delta[buckets] if name == "embeddings" else delta)
        ).sum()
        assert output_grads @ (margins_plus - margins_minus) / 2 == pytest.approx(
            expected, rel=1e-4
        ), name


def test_cnn_learns_word_order_and_scores_batched_texts_independently(dice):
    settings = replace(CnnSettings(), buckets=2**14, word_dropout=0)
    labels = np.arange(600) % 2
    texts = [
        f"{generate_text(dice, 6, 30)} {'get lost' if label else 'lost get'} {generate_text(dice, 6, 30)}"
        for label in labels
    ]
    weights = train_cnn(hash_texts(texts[:400], settings), labels[:400], settings)
    assert (
        (Activations(weights, hash_texts(texts[400:], settings)).margins > 0)
        == labels[400:]
    ).mean() > 0.95
    adjacent_texts = ["a b c d e f g get", "lost a"]
    unbatched_margins = [
        Activations(weights, hash_texts([text], settings)).margins[0]
        for text in adjacent_texts
    ]
    np.testing.assert_allclose(
        Activations(weights, hash_texts(adjacent_texts, settings)).margins,
        unbatched_margins,
        atol=1e-5,
    )


def test_cnn_learns_from_small_training_set(dice):
    settings = CnnSettings()
    labels = np.arange(240) % 2
    texts = [
        (
            inject_toxic_words(dice, generate_text(dice, 60))
            if label
            else generate_text(dice, 60)
        )
        for label in labels
    ]
    weights = train_cnn(hash_texts(texts[:40], settings), labels[:40], settings)
    assert (
        (Activations(weights, hash_texts(texts[40:], settings)).margins > 0)
        == labels[40:]
    ).mean() > 0.9


def test_drops_toxic_documents_regardless_of_toxic_word_position(spark, dice, capsys):
    texts = [generate_text(dice, dice.randint(20, 150)) for _ in range(600)]
    rows = [
        (n, inject_toxic_words(dice, text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    rows += [
        (601, generate_text(dice, 700_000)),
        (
            605,
            f"{generate_text(dice, 700_000)} {inject_toxic_words(dice, texts[0]).upper()}!",
        ),
    ]
    language = when(col("doc_id") % 3 > 0, (col("doc_id") % 3).cast("string"))
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)).withColumn(
        "lang", language
    )
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in [*range(300), 9001, 9006]], LABELS_SCHEMA
    )
    model = fit_toxicity(docs, labels)

    scores = score_toxicity(docs, model, labels).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_docs = drop_toxic(docs, model, labels)
    clean_rows = [row for row in rows if row[0] % 5] + EDGE_CASE_ROWS
    assert filtered_docs.columns == docs.columns
    assert sort_rows(filtered_docs.select("doc_id").collect()) == sort_rows(
        row[:1] for row in clean_rows
    )
    assert sorted(row.doc_id for row in scores if row.rejected) == [
        n for n, _ in rows if n % 5 == 0
    ]
    plan = get_query_plan(filtered_docs, capsys)
    assert plan.count("toxicity(") == 1 and "hashpartitioning" not in plan


def test_saved_models_round_trip_and_cannot_be_overwritten(spark, dice, tmp_path):
    rows = [
        (
            n,
            (
                inject_toxic_words(dice, generate_low_quality_text(dice))
                if n % 2
                else generate_text(dice, 60)
            ),
        )
        for n in range(80)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    quality_model = fit_quality(docs, labels)
    toxicity_model = fit_toxicity(docs, labels, CnnSettings(steps=20))
    for name, model in (("rules", quality_model), ("network", toxicity_model)):
        model.save(spark, f"{tmp_path}/{name}")
        with pytest.raises(Exception, match="already exists"):
            model.save(spark, f"{tmp_path}/{name}")

    assert (
        quality_model.weights
        and RuleEnsemble.load(spark, f"{tmp_path}/rules") == quality_model
    )
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/network")
    fitted_scores, loaded_scores = zip(
        *docs.select(toxicity_model.score("text"), loaded_model.score("text")).collect()
    )
    assert fitted_scores == loaded_scores and len(set(loaded_scores)) > 1


def test_thresholds_are_calibrated_per_language(spark):
    groups = [
        ("aa", 0.1, 0),
        ("aa", 0.9, 1),
        ("bb", 0.655, 0),
        ("bb", 0.9, 1),
        ("cc", 0.1, 0),
        ("cc", 0.305, 1),
    ]
    rows = [(n, *row) for n, row in enumerate([*groups * 20, ("dd", 0.95, 0)])]
    df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, label int"
    )
    thresholds = language_thresholds(df, df.select("doc_id", "label"))
    assert dict(thresholds.collect()) == {"aa": 0.5, "bb": 0.66, "cc": 0.3, "dd": 0.5}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows).withColumn("lang", lit("aa"))
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert drop_low_quality(docs, fit_quality(docs, labels)).count() == len(rows)
    assert drop_toxic(docs, fit_toxicity(docs, labels), labels).count() == len(rows)


def test_fit_handles_uninformative_texts(spark):
    docs = documents(spark, [(n, None) for n in range(8)]).withColumn("lang", lit("aa"))
    labels = spark.createDataFrame([(n, n % 2) for n in range(8)], LABELS_SCHEMA)
    assert score_quality(
        docs, fit_quality(docs, labels)
    ).first().score == pytest.approx(0.5)
    assert (
        0 < score_toxicity(docs, fit_toxicity(docs, labels), labels).first().score < 1
    )
