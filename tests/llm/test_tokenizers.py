"""Test BPE encoding, decoding and token counting against the tiktoken and tokenizers libraries."""

import base64
import hashlib
import json

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwatch.llm.arrays import pieces
from lotwatch.llm.arrays.pair_ranks import PairRanks
from lotwatch.llm.arrays.ragged import Ragged, lengths_to_offsets
from lotwatch.llm.arrays.segment_merge import merge_sequences
from lotwatch.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents
from lotwatch.llm.token_counts import (
    TokenCounter,
    count_symbols_after_merges,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t  　\x85\x1caAéΣİ1²你😀.'́",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "ing",
]

# A toy vocabulary over the symbols 0 and 1, with overlapping and competing merges.
MERGES = {(0, 0): 2, (0, 1): 3, (1, 0): 4, (2, 2): 5, (3, 1): 6, (2, 0): 7, (4, 3): 8}


@pytest.fixture
def rows(dice):
    mixed_texts = ["".join(dice.choices(FRAGMENTS, k=25)) for _ in range(1500)]
    characters = [
        chr(code_point)
        for code_point in range(1, 0x33000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    long_texts = [
        generate_text(dice, 700_000),
        "a" * 20_000,
        "".join(dice.choices("ab", k=9000)),
        " " * 3000 + "x",
    ]
    return [
        *enumerate([*mixed_texts, " a".join(characters), *long_texts]),
        *EDGE_CASE_ROWS,
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merged_slowly(symbols):
    while candidates := [
        (MERGES[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in MERGES
    ]:
        rank, i = min(candidates)
        symbols = [*symbols[:i], rank, *symbols[i + 2 :]]
    return symbols


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=20), max_size=8),
    st.sampled_from([1, 20]),
)
def test_both_merge_implementations_match_reference(sequences, repeats):
    sequences = sequences * repeats
    ragged = Ragged(
        np.array(sum(sequences, []), np.int32),
        lengths_to_offsets(list(map(len, sequences))),
    )
    expected = list(map(merged_slowly, sequences))
    merged = merge_sequences(ragged, PairRanks(MERGES))
    assert [
        np.frombuffer(row, np.int32).tolist() for row in merged.to_bytes()
    ] == expected
    assert count_symbols_after_merges(
        ragged, PairRanks(MERGES), np.arange(9)
    ).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_dir, rows, name):
    lines = map(bytes.split, (tokenizer_dir / name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        token_ids = reference.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), ByteBpe(tokenizer_dir / name)
    )
    assert sort_rows(encoded_df.drop("token_ids").collect()) == sort_rows(expected)


def test_encode_and_decode_work_as_separate_expressions(spark, tokenizer_dir):
    bpe = ByteBpe(tokenizer_dir / "byte_bpe_50k.tiktoken")
    encoded_df = documents(spark, [(1, "Hello world"), (2, None)]).select(
        bpe.encode("text").alias("ids")
    )
    assert sorted(encoded_df.select("ids", bpe.decode("ids")).collect()) == [
        ([], b""),
        ([15496, 995], b"Hello world"),
    ]


def test_decode_replaces_unknown_ids_and_preserves_invalid_utf8(spark, tokenizer_dir):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([15496, None, -1, 99999],), ([127],)], "ids array<int>"
    )
    decoded = ids_df.select(
        ByteBpe(tokenizer_dir / "byte_bpe_50k.tiktoken").decode("ids")
    ).collect()
    assert [row[0] for row in decoded] == [b"", b"", "Hello���".encode(), b"\xc3"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_library(spark, tokenizer_dir, rows, name):
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = []
    for doc_id, text in rows:
        num_tokens = len(reference.encode(text or "", add_special_tokens=False))
        expected.append(
            (doc_id, len((text or "").encode()), num_tokens, num_tokens > 30)
        )
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        TokenCounter(tokenizer_dir / name),
        30,
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add no space"):
        TokenCounter(tmp_path / "altered.json")


def test_piece_cache_eviction_does_not_affect_results(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 2)
    columns = [
        Ragged.from_bytes([text]).to_arrow() for text in (b"a b c d", b"d c e", b"e d")
    ]
    mapped = pieces.map_pieces(
        columns, lambda uncached_pieces: [piece.upper() for piece in uncached_pieces]
    )
    assert [
        "".join(results[i] for i in piece_ids.values) for results, piece_ids in mapped
    ] == ["A B C D", "D C E", "E D"]


def test_handles_empty_tables_and_encodes_each_text_once(spark, tokenizer_dir, capsys):
    bpe = ByteBpe(tokenizer_dir / "byte_bpe_50k.tiktoken")
    counter = TokenCounter(tokenizer_dir / "word_bpe_49k.json")
    assert encode_documents(documents(spark, []), bpe).collect() == []
    assert count_tokens(documents(spark, []), counter, 1).collect() == []
    plan = get_query_plan(
        encode_documents(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), bpe
        ),
        capsys,
    )
    assert plan.count("bpe_round_trip(") == 1 and "Exchange" not in plan
