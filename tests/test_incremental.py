"""Tests for incremental merges of late-arriving lines and recovery from interrupted runs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ebbline import ChurnConfig
from ebbline.jobs.daily_store import DailyStore
from ebbline.jobs.refresh import publish_history, refresh_features
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import clipped_features
from ebbline.operators.rollup import daily_rollup
from ebbline.sources import keyed_table
from ebbline.sources.keyed_table import KeyedTable, Partitioning
from tests.building import (
    make_edge_case_lines,
    make_feed_df,
    make_line,
    make_lines_df,
    make_feed_line,
    table,
)
from tests.comparing import assert_same_rows


def make_clean_history(spark, sales):
    return clean_lines(make_lines_df(spark, sales))


def make_clean_batch(spark, sales):
    return clean_lines(
        make_feed_df(
            spark,
            [make_feed_line(i, "2022-01-01", sale) for i, sale in enumerate(sales)],
        )
    )


def test_merge_inserts_updates_deletes_and_reinserts_daily_rows(spark, tmp_path):
    history = [
        make_line(1, "2011-01-05"),
        make_line(2, "2011-02-05"),
        make_line(3, "2011-03-05", 1, 10),
        make_line(3, "2011-03-05", -1, -10, invoice_no="C1"),
        make_line(4, "2011-04-05"),
    ]
    batch = [
        make_line(1, "2011-01-05"),
        make_line(2, "2011-02-05", -1, -10),
        make_line(3, "2011-03-05", 5),
        make_line(5, "2011-05-05"),
    ]
    store = DailyStore(spark, str(tmp_path))
    store.load_history(make_clean_history(spark, history))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "daily").rglob("*.parquet")
    }
    assert store.dates().count() == 3
    expected = daily_rollup(make_clean_history(spark, history + batch)).collect()
    assert sorted(row.customer_id for row in expected) == ["1", "3", "4", "5"]

    for _ in range(2):
        store.merge(make_clean_batch(spark, batch))
        assert_same_rows(store.daily.read(), expected)
        assert_same_rows(store.dates(), [(row.invoice_date, 1) for row in expected])
    assert (
        original_mtimes
        and {path: path.stat().st_mtime_ns for path in original_mtimes}
        == original_mtimes
    )

    store.load_history(make_clean_history(spark, history))
    assert_same_rows(store.daily.read(), expected)


def count_stored_rows(directory) -> int:
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_merge_write_volume_is_independent_of_store_size_and_replay_is_noop(
    spark, tmp_path
):
    batch_df = make_clean_batch(
        spark,
        [make_line(1, f"2011-0{month}-05") for month in (1, 2, 3)]
        + [make_line(7_000, "2011-02-09")],
    )
    rows_written = []
    for customer_count in (50, 500):
        store_dir = tmp_path / str(customer_count)
        store = DailyStore(spark, str(store_dir))
        sales = [
            make_line(customer, f"2011-0{month}-05")
            for customer in range(customer_count)
            for month in (1, 2, 3)
        ]
        store.load_history(make_clean_history(spark, sales))
        for _ in range(2):
            count_before = count_stored_rows(store_dir)
            store.merge(batch_df)
            rows_written.append(count_stored_rows(store_dir) - count_before)
    assert rows_written == [12, 0, 12, 0]


def make_notes_table(spark, directory) -> KeyedTable:
    return KeyedTable(
        spark,
        str(directory),
        {"id": "int", "note": "string"},
        ["id"],
        Partitioning("tens", "id DIV 10"),
    )


def make_notes_df(spark, *values):
    return table(spark, values, "id int, note string")


def test_failed_or_partial_write_loses_no_rows(spark, tmp_path):
    notes = make_notes_table(spark, tmp_path)
    notes.overwrite(make_notes_df(spark, (1, "old"), (2, "bystander")))
    for write in (notes.upsert, notes.overwrite):
        with pytest.raises(PySparkException, match="on purpose"):
            write(
                spark.range(3).selectExpr(
                    "id", "if(id = 2, raise_error('stopped on purpose'), 'new') AS note"
                )
            )
    # Simulate a partial write: a corrupt file with no success marker.
    (tmp_path / "000002-000002").mkdir(exist_ok=True)
    (tmp_path / "000002-000002" / "part-0.parquet").write_text("half written")
    assert_same_rows(notes.read(), [(1, "old"), (2, "bystander")])

    notes.upsert(make_notes_df(spark, (1, "new")))
    assert_same_rows(notes.read(), [(1, "new"), (2, "bystander")])


def test_minor_and_major_compaction_preserve_updates_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLDED_TOGETHER", 2)
    notes = make_notes_table(spark, tmp_path)
    notes.overwrite(
        make_notes_df(spark, (1, "deleted"), (2, "revived"), (30, "bystander"))
    )
    notes.upsert(
        make_notes_df(spark, (4, "first")),
        cleared=make_notes_df(spark, (1, None), (2, None)),
    )
    for rows in (
        [(4, "second")],
        [(2, "back")],
        [(4, "third"), (4, "beside it")],
        [(31, "last")],
    ):
        notes.upsert(make_notes_df(spark, *rows))
    expected = [
        (2, "back"),
        (4, "third"),
        (4, "beside it"),
        (30, "bystander"),
        (31, "last"),
    ]
    assert_same_rows(notes.read(), expected)
    assert_same_rows(notes.read([3]), expected[-2:])

    obsolete_paths = notes.compact()
    (base_path,) = {str(path) for path in tmp_path.iterdir()} - set(obsolete_paths)
    assert_same_rows(spark.read.parquet(base_path).drop("tens"), expected)


@pytest.mark.parametrize(
    ("feed", "period"),
    [
        pytest.param(
            [make_line(7, "2021-01-20", 9, 900)],
            "202001_202106",
            id="late line in the same period",
        ),
        pytest.param(
            [make_line(7, "2021-12-01")],
            "202001_202112",
            id="line that completes earlier windows",
        ),
        pytest.param(
            [make_line(99, "2019-12-17")],
            "201912_202106",
            id="line that moves the calendar",
        ),
    ],
)
def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, feed, period):
    history = make_edge_case_lines(300, "2020-01-01", 540, seed=9)
    store = DailyStore(spark, str(tmp_path / "store"))
    published = publish_history(
        store, make_clean_history(spark, history), str(tmp_path)
    )
    original_rows = published.read(spark).collect()

    refresh_features(store, published, make_clean_batch(spark, feed))
    refreshed = refresh_features(store, published, make_clean_batch(spark, feed))

    assert refreshed.period == period
    assert_same_rows(
        refreshed.read(spark),
        clipped_features(make_clean_history(spark, history + feed)),
    )
    if period != published.period:
        assert_same_rows(published.read(spark), original_rows)


def test_refresh_includes_batch_from_interrupted_run_and_ignores_stale_datasets(
    spark, tmp_path
):
    history = make_edge_case_lines(300, "2020-01-01", 540, seed=9)
    backfill_line = make_line(7, "2020-02-20", 9, 900)
    new_line = make_line(8, "2021-08-01")
    latest_line = make_line(8, "2021-08-02")
    batches = [
        clean_lines(make_feed_df(spark, [make_feed_line(n, "2022-01-01", sale)]))
        for n, sale in enumerate([backfill_line, new_line, latest_line])
    ]
    store = DailyStore(spark, str(tmp_path / "store"))
    initial_dataset = publish_history(
        store, make_clean_history(spark, history), str(tmp_path)
    )

    store.merge(batches[0])
    refreshed_dataset = refresh_features(store, initial_dataset, batches[1])
    assert_same_rows(
        refreshed_dataset.read(spark),
        clipped_features(
            make_clean_history(spark, [*history, backfill_line, new_line])
        ),
    )

    all_lines_df = make_clean_history(
        spark, [*history, backfill_line, new_line, latest_line]
    )
    for config in (ChurnConfig(), ChurnConfig(churn_threshold=5)):
        final_dataset = refresh_features(store, initial_dataset, batches[2], config)
        assert_same_rows(
            final_dataset.read(spark), clipped_features(all_lines_df, config)
        )
