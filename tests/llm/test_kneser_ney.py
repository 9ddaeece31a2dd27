"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from lotwatch.llm import ngram_counts
from lotwatch.llm.arrays.hash_arrays import (
    HashArrays,
    group_by_shard,
    get_mmap_path,
    hash_slice_ids,
)
from lotwatch.llm.kneser_ney import KneserNeyModel, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_query_plan,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*tokenize_on_whitespace(text), ""]
        )
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, discounts = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                discounts = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = (
                [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [None] * (self.order - 1) + tokenize_on_whitespace(text) + [""]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        backoff_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if not (next_word_counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_word_counts.values()
        )

    def measure(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        score = sum(
            freq * math.log10(self.chance(ngram))
            for ngram, freq in Counter(self.grams(text)).items()
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
            score,
        )


@pytest.mark.parametrize(
    ("order", "slice_tokens", "limits"),
    [
        (1, 10**6, {}),
        (2, 2000, {"FAN_OUT": 3}),
        (3, 9000, {}),
        (5, 20_000, {"FAN_OUT": 2}),
        (3, 1000, {"ENOUGH_SHARDS": 1}),
        (3, 4000, {"ENOUGH_SHARDS": 1, "MOST_SLICES": 3, "FAN_OUT": 2}),
    ],
)
def test_scores_match_reference_model(
    spark, dice, tmp_path, monkeypatch, order, slice_tokens, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(ngram_counts, name, limit)
    train_rows = [
        *((n, generate_text(dice, dice.randint(1, 80), 200)) for n in range(150)),
        (150, "la " * 40_000),
        *EDGE_CASE_ROWS,
    ]
    eval_rows = [
        *train_rows[140:],
        *((n, generate_text(dice, 40, 400)) for n in range(200, 220)),
    ]
    KneserNeyModel.fit(
        with_conflicting_columns(documents(spark, train_rows)),
        f"{tmp_path}/a model",
        order,
        slice_tokens,
    )
    model = KneserNeyModel.load(spark, f"{tmp_path}/a model")
    reference = ReferenceModel([text for _, text in train_rows], order)

    assert (model.word_tally.total, model.word_tally.distinct) == (
        reference.words.total(),
        len(reference.words),
    )
    actual_df = (
        score_documents(with_conflicting_columns(documents(spark, eval_rows)), model)
        .fillna(-1)
        .drop("perplexity")
    )
    expected = [
        (-1 if doc_id is None else doc_id, *reference.measure(text))
        for doc_id, text in eval_rows
    ]
    np.testing.assert_allclose(sorted(actual_df.collect()), sorted(expected), rtol=1e-9)


def test_reference_probabilities_sum_to_one(dice):
    reference = ReferenceModel([generate_text(dice, 60, 100) for _ in range(60)], 3)
    for context in [(None, None), ("de", "de"), ("never", "de"), ("de", "never")]:
        assert sum(
            reference.chance((*context, word)) for word in [*reference.words, "never"]
        ) == pytest.approx(1)


def test_model_learns_word_order_and_scores_without_shuffle(spark, tmp_path, capsys):
    model = KneserNeyModel.fit(
        documents(spark, [(n, f"the cat sat on mat {n}") for n in range(50)]),
        f"{tmp_path}/m",
    )
    unseen_df = spark.createDataFrame(
        [(0, "the cat sat on mat"), (1, "mat on sat cat the")],
        "doc_id int, text string",
    )
    scores_df = score_documents(unseen_df, model)
    fluent, scrambled = scores_df.collect()
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.perplexity * 10 < scrambled.perplexity
    plan = get_query_plan(scores_df, capsys)
    assert plan.count("kneser_ney(") == 1 and "Exchange" not in plan


def test_empty_model_has_perplexity_one_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = documents(spark, [])
    model = KneserNeyModel.fit(empty_df, f"{tmp_path}/m")
    assert score_documents(empty_df, model).collect() == []
    assert tuple(score_documents(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(empty_df, f"{tmp_path}/m")


def test_empty_slices_do_not_affect_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_counts, "ENOUGH_SHARDS", 1)
    text = "la " * 31
    docs_df = documents(spark, [(1, text)])
    actual = score_documents(
        docs_df, KneserNeyModel.fit(docs_df, f"{tmp_path}/m", slice_tokens=1)
    ).first()
    assert actual[1:5] == pytest.approx(ReferenceModel([text], 3).measure(text))


@pytest.mark.parametrize("slices", [1, 5])
@pytest.mark.parametrize("whole_hashes", [False, True])
def test_hash_arrays_return_stored_counts_and_zeros_for_missing_keys(
    tmp_path, whole_hashes, slices
):
    rng = np.random.default_rng(1)
    table = HashArrays(tmp_path.as_uri(), 3, 2, whole_hashes)
    stored_keys, missing_keys = np.sort(
        rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    )
    stored_keys[[0, -1]] = 0, 2**64 - 1
    counts = np.array(
        [
            rng.integers(4, size=len(stored_keys)),
            rng.integers(2**40, size=len(stored_keys)),
        ],
        np.uint64,
    )
    for shard, shard_indices in [*group_by_shard(stored_keys, 3)] * 2:
        with table.writer(shard, slices) as write_slice:
            for _, slice_indices in group_by_shard(
                hash_slice_ids(stored_keys[shard_indices], slices), slices
            ):
                write_slice(
                    stored_keys[shard_indices[slice_indices]],
                    counts[:, shard_indices[slice_indices]],
                )
    assert np.array_equal(table.reader()(stored_keys[::-1]), counts[:, ::-1])
    assert not table.reader()(missing_keys).any()


def test_remote_file_is_copied_once(spark, tmp_path):
    (tmp_path / tmp_path.name).write_bytes(b"counts")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    local_path = get_mmap_path(remote_fs, tmp_path.name)
    (tmp_path / tmp_path.name).write_bytes(b"not read again")
    with open(get_mmap_path(remote_fs, tmp_path.name), "rb") as file:
        assert (file.name, file.read()) == (local_path, b"counts")
