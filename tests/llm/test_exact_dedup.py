"""Tests for exact deduplication: candidate detection by fingerprint exchange, then byte-level comparison."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm import golomb
from ebbline.llm.exact_dedup import (
    ExactDedupSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
    mark_duplicate_candidates,
)
from ebbline.llm.rows import with_row_locations
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 5)))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    docs = make_documents_df(
        spark,
        [f"text {n}" for n in range(2_000)]
        + ["text 1", "t e x t 2"]
        + ["text 3"] * 1_000,
    )
    marked = mark_duplicate_candidates(
        with_row_locations(docs, "doc_id", "text"), ExactDedupSettings()
    )
    candidate_ids = {row.id for row in marked.filter("suspect").collect()}
    assert (
        candidate_ids >= {1, 2, 3, *range(2_000, 3_002)}
        and len(candidate_ids) < 1_005 + 20
    )


@pytest.mark.parametrize(
    "settings",
    [
        ExactDedupSettings(),
        ExactDedupSettings(spare_bits=0, rows_per_sender=1, rows_per_owner=3),
    ],
)
def test_byte_comparison_resolves_fingerprint_collisions(spark, settings):
    texts = [
        "ab",
        "a b",
        "a\tb",
        "é é",
        "éé\n\v",
        "a\xa0b",
        "Ab",
        *map(str, range(100)),
    ]
    canonical_ids = [1, 1, 1, 4, 4, *range(5, len(texts))]
    expected = [
        (
            n,
            canonical_id,
            canonical_ids.count(canonical_id),
            n == canonical_id,
            hashlib.sha256(b"".join(text.encode().split())).digest(),
        )
        for n, (text, canonical_id) in enumerate(zip(texts, canonical_ids))
    ]
    assert (
        sorted(
            find_exact_duplicates(make_documents_df(spark, texts), settings).collect()
        )
        == expected
    )


def test_removes_duplicates_across_row_and_message_batches(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1)
    deduplicated = drop_exact_duplicates(
        make_documents_df(small_batch_session, [str(n % 20) for n in range(60)]),
        ExactDedupSettings(rows_per_sender=1),
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(20))


def test_deduplicates_with_string_ids_and_no_ignored_characters(spark):
    docs = table(
        spark, [("b", "x y"), ("a", "x y"), ("c", "xy")], "url string, body string"
    )
    assert_same_rows(
        drop_exact_duplicates(docs, ExactDedupSettings(b""), "url", "body"),
        [("a", "x y"), ("c", "xy")],
    )


@pytest.mark.usefixtures("either_plan")
def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    unique_rows = [(n, n, 1, True) for n in (4, 5, None, -8, 9)]
    blank_rows = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    duplicate_rows = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)]
    assert_same_rows(
        find_exact_duplicates(docs).drop("sha256"),
        unique_rows + blank_rows + duplicate_rows,
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(n, "kept") for n in (3, 4, 5, 5, None, -8, 9)],
    )
