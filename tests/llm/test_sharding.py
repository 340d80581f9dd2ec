"""Tests for planning transfers between shards and for the files that resharding writes."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm.flow import plan_transfers
from ebbline.llm.sharding import (
    file_layout,
    load_layout,
    read_shards,
    reshard,
    text_size,
)
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents_df

AMOUNTS_STRATEGY = st.lists(st.integers(0, 50), min_size=1, max_size=9)


@given(AMOUNTS_STRATEGY, AMOUNTS_STRATEGY, st.integers(1, 3))
def test_transfers_minimize_cross_shard_and_cross_zone_bytes(
    sizes, capacities, num_zones
):
    capacities[-1] += max(0, sum(sizes) - sum(capacities))
    transfers = plan_transfers(sizes, capacities, lambda shard: shard % num_zones)
    sent, received = Counter(), Counter()
    for transfer in transfers:
        sent[transfer.donor] += transfer.size
        received[transfer.receiver] += transfer.size
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    assert sent == Counter(dict(enumerate(sizes))) and received <= capacity_by_shard
    assert (
        sum(t.size for t in transfers if t.donor != t.receiver)
        == (sent - capacity_by_shard).total()
    )
    min_cross_zone_bytes = sum(
        max(0, sum(sizes[zone::num_zones]) - sum(capacities[zone::num_zones]))
        for zone in range(num_zones)
    )
    assert (
        sum(t.size for t in transfers if (t.donor - t.receiver) % num_zones)
        == min_cross_zone_bytes
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers([5], [2, 2])


def write_shards(output_dir: Path, row_counts: list[int]) -> list[tuple]:
    output_dir.mkdir()
    shards = [
        [(n, "x" * 92, "en", str(shard)) for n in range(num_rows)]
        for shard, num_rows in enumerate(row_counts)
    ]
    for shard, rows in enumerate(shards):
        pq.write_table(
            make_arrow_table(rows, DOCUMENT_SCHEMA), output_dir / f"{shard}.parquet"
        )
    return [row for rows in shards for row in rows]


def validate_and_measure_shards(spark, layout, expected_rows) -> dict[int, int]:
    """Assert that the layout holds exactly the expected rows in contiguous slots, and return each shard's size."""
    sharded_rows = read_shards(spark, layout).withColumn("size", text_size()).collect()
    assert_same_rows([row.row for row in sharded_rows], expected_rows)
    shards = {row.shard for row in sharded_rows}
    for shard in shards:
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    return {
        shard: sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in shards
    }


def test_rewrites_only_affected_shards_and_supports_repeated_resharding(
    spark, tmp_path
):
    rows = write_shards(tmp_path / "old 100%", [100, 160, 40, 100])
    old_files = {path: path.read_bytes() for path in (tmp_path / "old 100%").iterdir()}

    balanced = reshard(
        spark,
        file_layout(spark, str(tmp_path / "old 100%")),
        [1, 1, 1, 1],
        str(tmp_path / "even"),
    )
    assert (balanced.moved_bytes, balanced.rewritten) == (6_000, [1, 2])
    assert validate_and_measure_shards(spark, balanced.layout, rows) == dict.fromkeys(
        range(4), 10_000
    )
    assert load_layout(spark, str(tmp_path / "even")) == balanced.layout
    assert (
        reshard(spark, balanced.layout, [1, 1, 1, 1], str(tmp_path / "same")).rewritten
        == []
    )

    coalesced = reshard(
        spark, balanced.layout, [1, 1, 2], str(tmp_path / "fewer"), blocks_per_shard=8
    )
    assert (coalesced.moved_bytes, coalesced.rewritten) == (10_000, [2])
    assert validate_and_measure_shards(spark, coalesced.layout, rows) == {
        0: 10_000,
        1: 10_000,
        2: 20_000,
    }
    assert {path: path.read_bytes() for path in old_files} == old_files
    with pytest.raises(FileExistsError):
        reshard(spark, coalesced.layout, [1], str(tmp_path / "even"))


def test_receive_only_shards_keep_files_and_slots_and_can_later_send_rows(
    spark, tmp_path
):
    rows = write_shards(tmp_path / "old", [40] * 5)
    old_layout = file_layout(spark, str(tmp_path / "old"))

    coalesced = reshard(spark, old_layout, [1] * 4, str(tmp_path / "fewer"))
    assert coalesced.moved_bytes == coalesced.written_bytes == 4_000
    assert spark.read.parquet(str(tmp_path / "fewer")).count() == 40
    assert coalesced.layout.files == old_layout.files[:4]
    assert validate_and_measure_shards(spark, coalesced.layout, rows) == dict.fromkeys(
        range(4), 5_000
    )
    unmoved_df = read_shards(spark, coalesced.layout).filter("slot < 40")
    assert_same_rows(
        unmoved_df, read_shards(spark, old_layout).filter("shard < 4").collect()
    )

    skewed = reshard(
        spark,
        load_layout(spark, str(tmp_path / "fewer")),
        [1, 5, 5, 9],
        str(tmp_path / "uneven"),
    )
    assert (skewed.moved_bytes, skewed.written_bytes) == (4_000, 5_000)
    assert validate_and_measure_shards(spark, skewed.layout, rows) == {
        0: 1_000,
        1: 5_000,
        2: 5_000,
        3: 9_000,
    }


def test_skips_transfers_when_imbalance_is_within_slack(spark, tmp_path):
    write_shards(tmp_path / "old", [52, 48])
    old_layout = file_layout(spark, str(tmp_path / "old"))
    assert not reshard(
        spark, old_layout, [1, 1], str(tmp_path / "new"), slack=0.05
    ).moved_bytes


def test_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents_df(spark).selectExpr("*", "1 AS _metadata")
    docs.write.parquet(str(tmp_path / "old"))
    result = reshard(
        spark,
        file_layout(spark, str(tmp_path / "old")),
        [1] * 24,
        str(tmp_path / "new"),
    )
    assert set(
        validate_and_measure_shards(spark, result.layout, docs.collect())
    ) <= set(range(24))
