"""Tests for filtering rows with bitmaps of their positions in the source files."""

import re

import pytest

from ebbline.llm.rows import with_row_locations, select_rows_at, exclude_rows_at
from ebbline.plans import sizing
from tests.comparing import assert_same_rows

TARGET_POSITIONS = [0, 63, 64, 4_095, 4_096, 5_000, 19_999, 39_999]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rows") / "docs")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS doc_id", "'text' AS text", "1 AS _metadata"
    )
    df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("limit", [2**20, 500])
def test_selection_splits_files_into_batches_without_shuffle(
    docs, monkeypatch, capsys, limit
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", limit)
    df = with_row_locations(
        docs.filter("doc_id != 7").select("doc_id", "text"), "doc_id", "text"
    )
    batches = [
        batch.select("id")
        for batch in select_rows_at(df, df.filter(df.id.isin(TARGET_POSITIONS)))
    ]

    assert set(df.inputFiles()) == set(docs.inputFiles()) and (len(batches) > 1) == (
        limit == 500
    )
    assert (
        sorted(row.id for batch in batches for row in batch.collect())
        == TARGET_POSITIONS
    )
    assert sum(batch.rdd.getNumPartitions() for batch in batches) <= 8
    for batch in batches:
        batch.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


@pytest.mark.usefixtures("either_plan")
def test_rows_exploded_after_scan_get_unique_locations(docs):
    df = with_row_locations(
        docs.filter("doc_id < 2").selectExpr(
            "doc_id", "explode(array('a', 'b')) AS text"
        ),
        "doc_id",
        "text",
    )
    assert_same_rows(
        exclude_rows_at(df, df.filter("id = 1 AND row.text = 'a'")),
        [(0, "a"), (0, "b"), (1, "b")],
    )


def test_bitmaps_over_broadcast_limit_are_applied_without_shuffle(
    spark, tmp_path, monkeypatch
):
    spark.range(1_200, numPartitions=24).selectExpr(
        "id AS doc_id", "string(id) AS text"
    ).write.parquet(f"{tmp_path}/d")
    df = with_row_locations(spark.read.parquet(f"{tmp_path}/d"), "doc_id", "text")
    sizes, broadcast = [], sizing.broadcast_if_small
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 3_200)
    monkeypatch.setattr(
        sizing,
        "broadcast_if_small",
        lambda side, size: sizes.append(size) or broadcast(side, size),
    )

    filtered_df = exclude_rows_at(df, df.filter("id % 3 = 0"))

    assert len(sizes) > 1 and max(sizes) <= sizing.MAX_BROADCAST_BYTES < sum(sizes)
    assert sorted(filtered_df.collect()) == [
        (doc_id, str(doc_id)) for doc_id in range(1_200) if doc_id % 3
    ]
