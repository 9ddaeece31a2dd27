"""Test that resharding preserves rows, balances shards, minimizes data movement and reuses unaffected files."""

from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.min_cost_flow import Edge, min_cost_flow
from lotwatch.llm.resharding import Layout, even_capacities, plan_transfers, reshard
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, sort_rows

SMALL_INTS = st.integers(0, 3)


def write_files(table_dir, *rows_per_file):
    table_dir.mkdir()
    for file_index, rows in enumerate(rows_per_file):
        columns = {
            "doc_id": pa.array([r[0] for r in rows], pa.int64()),
            "text": pa.array([r[1] for r in rows], "string"),
        }
        columns |= {
            name: pa.array([name] * len(rows), "string")
            for name in [*CONFLICTING_COLUMN_NAMES, "_metadata"]
        }
        pq.write_table(pa.table(columns), table_dir / f"part [{file_index:02}].parquet")
    return str(table_dir)


def reshard_evenly(layout, num_shards, path):
    return reshard(
        layout, even_capacities(layout.sizes().total(), num_shards), str(path)
    )


def assert_balanced_and_complete(layout, expected_rows, num_shards):
    records = layout.read().collect()
    assert sort_rows(record.row[:2] for record in records) == sort_rows(expected_rows)
    assert all(
        record.row[2:] == (*CONFLICTING_COLUMN_NAMES, "_metadata") for record in records
    )
    assert all(
        record.size == len((record.row.text or "").encode()) + 16 for record in records
    )
    sizes = [record.size for record in records]
    for shard in {*range(num_shards), *layout.sizes()}:
        shard_records = [record for record in records if record.shard == shard]
        assert shard < num_shards and sorted(
            record.slot for record in shard_records
        ) == list(range(len(shard_records)))
        assert (
            abs(sum(record.size for record in shard_records) - sum(sizes) / num_shards)
            <= max(sizes) + 1
        )


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Edge, SMALL_INTS, SMALL_INTS, st.integers(0, 2), SMALL_INTS),
        max_size=7,
    )
)
def test_min_cost_max_flow_matches_brute_force(edges):
    def score_flows(flows):
        net_flow = Counter()
        for edge, flow in zip(edges, flows):
            assert 0 <= flow <= edge.capacity
            net_flow[edge.tail] -= flow
            net_flow[edge.head] += flow
        return (
            net_flow[1] == net_flow[2] == 0,
            net_flow[3],
            -sum(edge.cost * flow for edge, flow in zip(edges, flows)),
        )

    all_flows = product(*(range(edge.capacity + 1) for edge in edges))
    assert score_flows(min_cost_flow(edges, 0, 3)) == max(map(score_flows, all_flows))


@given(
    st.lists(st.integers(0, 99), max_size=9), st.lists(st.integers(0, 150), max_size=9)
)
def test_transfers_only_bytes_over_capacity(sizes, capacities):
    size_by_shard = Counter(dict(enumerate(sizes)))
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    if sum(capacities) < sum(sizes):
        with pytest.raises(ValueError, match="capacities"):
            plan_transfers(size_by_shard, capacities)
        return
    transfers = plan_transfers(size_by_shard, capacities)
    assert (
        sum(transfer.size for transfer in transfers)
        == (size_by_shard - capacity_by_shard).total()
    )
    for source, target, size in transfers:
        size_by_shard.update({source: -size, target: size})
    assert all(
        0 <= size <= capacity_by_shard[shard] for shard, size in size_by_shard.items()
    )


@pytest.mark.parametrize("shards", [1, 5, 13, 60])
def test_reshard_balances_skewed_files(spark, dice, tmp_path, shards):
    row_counts = [1, 150, 0, 3, 40, 40, 1, 1, 9, 20, 20, 20]
    files = [
        [(1000 * n + k, "é" * dice.randint(0, 60)) for k in range(count)]
        for n, count in enumerate(row_counts)
    ]
    old_layout = Layout.of_table(
        spark, write_files(tmp_path / "old table", *files, EDGE_CASE_ROWS)
    )
    assert_balanced_and_complete(
        reshard_evenly(old_layout, shards, tmp_path / "new"),
        sum(files, EDGE_CASE_ROWS),
        shards,
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, dice, tmp_path):
    files = [
        [(100 * n + k, "x" * size) for k, size in enumerate(dice.sample(range(60), 60))]
        for n in range(12)
    ]
    new_layout = reshard_evenly(
        Layout.of_table(spark, write_files(tmp_path / "old", *files)),
        13,
        tmp_path / "new",
    )
    assert_balanced_and_complete(new_layout, sum(files, []), 13)
    assert all(
        record.shard == 12 or divmod(record.row.doc_id, 100) == record[:2]
        for record in new_layout.read().collect()
    )


def test_unaffected_files_are_reused_and_saved_layout_can_be_resharded(spark, tmp_path):
    files = [
        [(100 * n + k, "abcd") for k in range(count)]
        for n, count in enumerate([10, 4, 16])
    ]
    old_layout = Layout.of_table(spark, write_files(tmp_path / "old", *files))
    new_layout = reshard_evenly(old_layout, 3, tmp_path / "new")
    assert new_layout.files[:2] == old_layout.files[:2]
    assert [(file.shard, file.rows) for file in new_layout.files] == [
        (0, 10),
        (1, 4),
        (1, 6),
        (2, 10),
    ]
    loaded_layout = Layout.load(spark, f"{tmp_path}/new")
    assert (
        loaded_layout.files
        == new_layout.files
        == reshard_evenly(loaded_layout, 3, tmp_path / "same").files
    )
    assert_balanced_and_complete(
        reshard_evenly(loaded_layout, 10, tmp_path / "again"), sum(files, []), 10
    )


def test_reshard_handles_oversized_row_and_empty_table(spark, tmp_path):
    rows = [(1, "a"), (2, "b" * 3_000_000), (3, None)]
    skewed_layout = Layout.of_table(spark, write_files(tmp_path / "huge", rows))
    assert_balanced_and_complete(
        reshard_evenly(skewed_layout, 40, tmp_path / "new"), rows, 40
    )
    assert (
        reshard_evenly(
            Layout.of_table(spark, write_files(tmp_path / "empty", [])),
            4,
            tmp_path / "none",
        )
        .read()
        .isEmpty()
    )
