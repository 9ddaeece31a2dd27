"""Tests that index search and contamination detection match a brute-force sliding-window reference."""

import re

import pytest
from pyspark.sql.functions import lit

from lotwatch.distributed import keyed
from lotwatch.llm.decontamination import detect_contamination, drop_contaminated
from lotwatch.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_reference_matches(words, terms, slop=0):
    for start in (pos for pos, word in enumerate(words) if terms and word == terms[0]):
        remaining_terms = list(terms)
        for pos, word in enumerate(words[start : start + len(terms) + slop], start):
            if word == remaining_terms[0] and not (
                remaining_terms := remaining_terms[1:]
            ):
                yield start, pos + 1
                break


def build_reference_report(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = tokenize(item_text)
        for offset in range(max(len(terms) - 12, 1)):
            for start, stop in find_reference_matches(
                words, terms[offset : offset + 13]
            ):
                matched_positions.update(range(start, stop))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_matches_within_document_boundaries(
    spark, dice, tmp_path, slop
):
    rows = [
        *(
            (n, " ".join(dice.choices("aaaabbbccde", k=dice.randint(0, 30))))
            for n in range(60)
        ),
        *EDGE_CASE_ROWS,
    ]
    phrases = [
        *enumerate(dice.choices("abcdef", k=dice.randint(0, 6)) for _ in range(60)),
        (60, ["its", "id"]),
    ]
    PositionalIndex.build(
        documents(spark, rows), f"{tmp_path}/index", segment_bytes=200
    )
    queries = spark.createDataFrame(
        [*phrases, (61, None), (62, ["a", None])], "phrase_id int, terms array<string>"
    )
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").search(
        queries, slop, phrases_per_block=20
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, terms in phrases
        for span in find_reference_matches(tokenize(text), terms, slop)
    ]
    assert sort_rows(
        matches.select("doc_id", "phrase_id", "start", "stop").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [keyed.BROADCAST_BYTES, -1])
def test_report_and_filtered_documents_match_brute_force(
    spark, dice, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    passage = generate_text(dice, 30).split()
    other_text = generate_text(dice, 13)
    ngram = " ".join(passage[5:18])
    items = [
        (2, " ".join(passage)),
        (10, f"x {ngram}"),
        (3, "ÉCOLE, İ"),
        (4, "la " * 20),
        (None, other_text),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "same row twice"),
        (7, "same row twice"),
        (8, "école"),
    ]
    texts = [
        "--".join(passage).upper(),
        " ".join(passage[:12]),
        " ".join(passage[12:]),
        f"{ngram} {'z ' * 247}",
        f"{ngram} {'z ' * 248}",
        f"{ngram} z {ngram} {other_text}",
        f"{generate_text(dice, 50_000)} {ngram}",
        "la " * 3000,
        *(generate_text(dice, 50) for _ in range(20)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = [(doc_id, *build_reference_report(text, items)) for doc_id, text in rows]
    assert [row[-1] for row in expected[:8]] == [
        True,
        False,
        True,
        True,
        False,
        True,
        False,
        True,
    ]

    report = detect_contamination(
        PositionalIndex.build(docs, f"{tmp_path}/index"),
        benchmark.withColumn("terms", lit(1)),
    )
    assert sort_rows(report.drop("doc_key").collect()) == sort_rows(expected)
    filtered_docs = drop_contaminated(docs, benchmark)
    clean_rows = [row for row, report_row in zip(rows, expected) if not report_row[-1]]
    assert filtered_docs.columns == docs.columns
    assert sort_rows(filtered_docs.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), spark.createDataFrame([(1, "one")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame([], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
