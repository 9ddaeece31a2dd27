"""Test that every query expressible in SQL returns exactly the same rows as its reference SQL."""

import pyarrow.compute as pc
import pytest

from lotwatch.distributed.hot_keys import HOT_KEY_ROWS_CONF
from lotwatch.queries import estimates, models
from lotwatch.queries.registry import QUERIES
from lotwatch.queries.sql import load_sql
from lotwatch.session import session_setting
from tests.comparison import assert_same_rows, connect

EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ not in (estimates.__name__, models.__name__)
]
ORDERED_QUERIES = {
    "rare_items",
    "rank_by_liquidity",
    "color_counts",
    "item_deal_history",
    "top_bargains",
}

# Query name -> (generated ID column, table whose max ID the new IDs must exceed). The reference SQL omits these IDs.
GENERATED_ID_COLUMNS = {
    "load_page_deals": ("deal_id", "deals"),
    "stream_ingest_deals": ("deal_id", "deals"),
    "migrate_legacy_deals": ("deal_id", "deals"),
    "log_quote_prices": ("obs_id", "price_log"),
}


def assert_matches_sql(spark, data_dir, name):
    connection = connect(data_dir)
    actual = QUERIES[name](spark, data_dir).toArrow()
    if name in GENERATED_ID_COLUMNS:
        id_column, table = GENERATED_ID_COLUMNS[name]
        assert len(actual[id_column].drop_null().unique()) == len(actual)
        inserted_rows = (
            actual.filter(pc.field("source") == "legacy")
            if "source" in actual.column_names
            else actual
        )
        [(max_id,)] = connection.sql(
            f"SELECT coalesce(max({id_column}), 0) FROM {table}"
        ).fetchall()
        assert all(new_id > max_id for new_id in inserted_rows[id_column].to_pylist())
        actual = actual.drop_columns(id_column)
    assert_same_rows(
        actual,
        connection.sql(load_sql(name)).to_arrow_table(),
        ordered=name in ORDERED_QUERIES,
    )
    return actual


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if not name.startswith("stream_")]
)
def test_batch_query_matches_reference_sql(spark, data_root, name):
    assert_matches_sql(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_edge_cases_with_hot_key(
    spark, odd_dir, large_tables, name
):
    with session_setting(spark, HOT_KEY_ROWS_CONF, "70"):
        assert len(assert_matches_sql(spark, odd_dir, name)) > 0
