"""Tests that embedding deduplication has no false positives and meets its recall target."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, count_distinct, lit, randn, when

from lotwatch.llm import embedding_dedup
from lotwatch.llm.arrays import itq
from lotwatch.llm.arrays.itq import BinaryCoder, learn_rotation
from lotwatch.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import sort_rows
from tests.llm.graphs import find_connected_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_similar_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_matches(spark, vectors, **options):
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>"
    )
    actual = find_near_duplicate_vectors(df, **options).toPandas().sort_values("vec_id")
    return actual, (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0), (64, 1.5), (300, 0), (5, 0)])
def test_meets_recall_target_without_false_positives_near_threshold(
    spark, width, offset
):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(offset, 1, (1200, width)))
    vectors = np.vstack(
        [
            base,
            generate_similar_vectors(base[:600], 0.901, rng),
            generate_similar_vectors(base[600:], 0.899, rng),
        ]
    )
    actual, expected_adjacency = get_actual_and_expected_matches(
        spark, vectors * rng.uniform(0.1, 9, (len(vectors), 1))
    )
    assert (actual.n_links.to_numpy() <= expected_adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.95 * expected_adjacency.sum()


@pytest.mark.parametrize("most_balls", [0, 64])
def test_dense_clusters_have_exact_link_counts_across_blocks_and_balls(
    spark, monkeypatch, most_balls
):
    monkeypatch.setattr(itq, "_MOST_BALLS", most_balls)
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.normal(size=(600, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(generate_similar_vectors(chain[-1], 0.94, rng))
    dense_cluster = generate_similar_vectors(base[[1] * 400], 0.995, rng)
    duplicates = base[[1] * 100 + [2] * 50]
    border_points = generate_similar_vectors(base[[1] * 90], 0.974, rng)
    neighbours = generate_similar_vectors(border_points[[0] * 90], 0.999, rng)
    vectors = rng.permutation(
        np.vstack(
            [base, *chain[1:], dense_cluster, duplicates, border_points, neighbours]
        )
    )
    actual, expected_adjacency = get_actual_and_expected_matches(
        spark, vectors, block_rows=64, recall=1
    )
    assert actual.n_links.tolist() == expected_adjacency.sum(axis=1).tolist()
    assert (
        actual.component_id.tolist()
        == find_connected_components(expected_adjacency).tolist()
    )
    assert actual.kept.tolist() == (actual.vec_id == actual.component_id).tolist()


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    entry_counts = []

    def tiles_spy(encoded_df, hash_tables, block_rows):
        entry_counts.append(
            original_tiles(encoded_df, hash_tables, block_rows).count()
            / len(hash_tables.masks)
        )
        return original_tiles(encoded_df, hash_tables, block_rows)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    coordinates = [
        randn(axis) + when(col("id") % 3 == 0, 20).otherwise(0) for axis in range(64)
    ]
    actual = find_near_duplicate_vectors(
        spark.range(30_000)
        .select("id", array(*coordinates))
        .toDF("vec_id", "embedding")
    )
    assert dict(
        actual.groupBy("n_links").agg(count_distinct("component_id")).collect()
    ) == {0: 20_000, 9999: 1}
    assert entry_counts[0] < 2 * 30_000


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [2.0, 0.1, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (25, [0.0, 1.0]),
        (25, [0.0, 1.0]),
        (None, [3.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    conflicting_df = df.withColumns(
        {name: lit(name) for name in ("vector", "digest", "node", "n_links", "kept")}
    )
    expected = [(n, 0, n, True) for n in [*range(12), 24]] + [(25, 1, 25, True)] * 2
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert sort_rows(
        find_near_duplicate_vectors(conflicting_df).collect()
    ) == sort_rows(expected)
    assert find_near_duplicate_vectors(df.where("vec_id < 0")).collect() == []
    assert (
        sort_rows(find_near_duplicate_vectors(df.where("vec_id = 25")).collect())
        == [(25, 1, 25, True)] * 2
    )


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    points = np.random.default_rng(1).normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)

    def compute_quantisation_error(steps):
        rotated = points @ learn_rotation(points, np.random.default_rng(2), steps)
        return np.square(np.sign(rotated) - rotated).sum()

    assert (
        compute_quantisation_error(30)
        < compute_quantisation_error(1)
        < compute_quantisation_error(0)
    )
    codes = BinaryCoder.fit(points + 5, np.random.default_rng(2)).encode(points + 5)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.05
    )
