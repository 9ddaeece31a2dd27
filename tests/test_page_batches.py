"""Test that Python workers hold only a few pages in memory at a time, regardless of how many a task reads."""

import pyarrow as pa
import pytest

from lotwatch.operators import pages
from lotwatch.queries.registry import QUERIES
from lotwatch.session import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING, session_setting
from lotwatch.sources.tables import SNAPSHOTS
from tests.market import (
    make_dataframe,
    make_history_row_html,
    make_item_html,
    url,
    values,
)

PAGE_QUERIES = [
    "refresh_with_liquidity",
    "refresh_market",
    "load_page_deals",
    "scrape_health",
    "extract_deal_rows",
    "classify_snapshots",
    "stream_buy_signals",
]


@pytest.fixture
def parsers(spark, monkeypatch):
    """Record the function passed to each subsequent mapInArrow call, along with its session's Arrow batch size."""
    calls, df_class = [], type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_call(df, parse, schema):
        calls.append((parse, df.sparkSession.conf.get(ARROW_BATCH_SETTING, None)))
        return original_map_in_arrow(df, parse, schema)

    monkeypatch.setattr(df_class, "mapInArrow", record_call)
    spark.conf.unset(ARROW_BATCH_SETTING)
    return calls


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_page_queries_limit_arrow_batch_size_and_parse_in_slices(
    spark, odd_dir, parsers, name
):
    QUERIES[name](spark, odd_dir)
    # Synthetic pages, padded so that two fill a slice.
    padded_pages = [
        make_item_html(str(i)).ljust(pages.SLICE_BYTES // 2) for i in range(5)
    ]
    batch = pa.record_batch({"page_id": range(6), "html": [*padded_pages, None]})
    assert parsers
    for parse, batch_bytes in parsers:
        assert batch_bytes == str(ARROW_BATCH_BYTES)
        slices = list(parse(iter([batch.slice(0, 0), batch])))
        assert [batch_slice["page_id"].to_pylist() for batch_slice in slices] == [
            [0, 1],
            [2, 3],
            [4, 5],
        ]
        assert [batch_slice["quote_text"].to_pylist() for batch_slice in slices] == [
            ["0", "1"],
            ["2", "3"],
            ["4", None],
        ]


def test_oversized_page_is_not_split_and_custom_batch_size_is_preserved(spark):
    row_counts = [1, pages.SLICE_BYTES // 50, 2]
    snapshots = [
        {
            "url": url("a"),
            "html": make_item_html(rows=[make_history_row_html("x", "1")] * row_count),
        }
        for row_count in row_counts
    ]
    with session_setting(spark, ARROW_BATCH_SETTING, "100000"):
        deal_rows_df = pages.extract_deal_rows(
            pages.parse_item_pages(
                make_dataframe(spark, SNAPSHOTS, snapshots).coalesce(1)
            )
        )
        assert values(
            deal_rows_df.groupBy("page_id").count(), "page_id", "count"
        ) == list(enumerate(row_counts, 1))
        assert spark.conf.get(ARROW_BATCH_SETTING) == "100000"
