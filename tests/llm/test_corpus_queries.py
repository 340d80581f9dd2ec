"""Tests for the built-in corpus queries and pipeline on the shared test tables, edge-case rows and empty tables."""

import hashlib
import zlib
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from ebbline.llm import queries
from ebbline.llm.piece_model import tokenizer_file
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import make_edge_case_documents_df
from tests.llm.test_simhash import all_pairs_components, reference_simhash

QUERIES = [
    queries.page_texts,
    queries.simhash_components,
    queries.exact_duplicate_groups,
    queries.toxicity_scores,
    queries.source_mix,
    queries.embedding_components,
    queries.token_length_histogram,
    queries.balanced_shards,
    queries.piece_round_trip,
    queries.document_languages,
    corpus_pipeline.run,
]


def run_all_queries(spark, folder) -> dict:
    def run_query(query):
        return materialize(query(spark, str(folder)))

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, [partial(run_query, query) for query in QUERIES]),
        )
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all_queries(spark, folder)


@pytest.fixture(scope="module")
def beside_documents(results, folder):
    docs = pd.read_parquet(folder / "documents.parquet").merge(
        pd.read_parquet(folder / "labels.parquet"), "left"
    )
    return lambda query: docs.merge(
        results[query].toPandas(), "outer", "doc_id", validate="1:1"
    ).sort_values("doc_id")


def assign_folds(ids: pd.Series, fold_count: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold_count)


def test_empty_input_returns_no_rows_with_same_schema(spark, results, folder, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(folder / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    for query, empty_result in run_all_queries(spark, tmp_path).items():
        assert empty_result.isEmpty() and empty_result.dtypes == results[query].dtypes


def test_page_texts_extracts_article_content(results, folder):
    pages = pd.read_parquet(folder / "pages.parquet").merge(
        results[queries.page_texts].toPandas(), "outer"
    )
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "<[^>]*>", " ", regex=True
    )
    expected = articles.str.replace("&quot;", '"').str.replace("&amp;", "&")
    assert pages.text.str.split().tolist() == expected.str.split().tolist()
    assert (pages.n_chars == pages.text.str.len()).all()


def test_simhash_components_match_all_pairs_reference(beside_documents):
    rows = beside_documents(queries.simhash_components)
    assert rows.fingerprint[:100].tolist() == [
        f"{reference_simhash(text):016x}" for text in rows.text[:100]
    ]
    root_indices = all_pairs_components(
        [int(hex_value, 16) for hex_value in rows.fingerprint], 4
    )
    assert rows.component_id.tolist() == rows.doc_id.iloc[root_indices].tolist()


def test_exact_duplicate_groups_match_reference_sql(results, folder):
    expected = (
        connect_duckdb(folder).execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )
    assert_same_rows(results[queries.exact_duplicate_groups], expected)


def test_toxicity_f1_on_held_out_labels(beside_documents):
    rows = beside_documents(queries.toxicity_scores)
    assert (rows.held_out == (assign_folds(rows.doc_id, 4) == 2)).all() and (
        rows.predicted == (rows.score >= 0.3)
    ).all()
    test_set = rows[rows.held_out & rows.toxic.notna()]
    assert (
        2
        * (test_set.predicted * test_set.toxic).sum()
        / (test_set.predicted.sum() + test_set.toxic.sum())
        >= 0.85
    )


def test_language_detection_accuracy_on_held_out_documents(beside_documents):
    rows = beside_documents(queries.document_languages)
    assert (rows.held_out == (assign_folds(rows.doc_id, 5) == 0)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98


def test_source_mix_is_within_half_a_document_of_targets(beside_documents):
    rows = beside_documents(queries.source_mix)
    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
        and (rows.taken <= 2 * rows["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_shards_are_balanced_and_contain_all_documents(beside_documents):
    rows = beside_documents(queries.balanced_shards)
    assert rows.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in rows.text]
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.02 * sizes.min()


def test_round_trip_digests_match_sentencepiece(beside_documents):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_MODEL))
    )
    for row in beside_documents(queries.piece_round_trip).itertuples():
        ids = tokenizer.encode(row.text)
        expected = (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == expected


def test_pipeline_output_excludes_toxic_documents_and_near_duplicates(
    results, beside_documents
):
    doc_counts = (
        results[corpus_pipeline.run].select("doc_id").toPandas().doc_id.value_counts()
    )
    assert set(doc_counts) == {1, 2} and len(doc_counts) > 500
    scores = beside_documents(queries.toxicity_scores)
    simhashes = beside_documents(queries.simhash_components)
    assert not scores.predicted[scores.doc_id.isin(doc_counts.index)].any()
    fingerprints = [
        int(hex_value, 16)
        for hex_value in simhashes.fingerprint[simhashes.doc_id.isin(doc_counts.index)]
    ]
    assert all_pairs_components(fingerprints, 4) == list(range(len(fingerprints)))


def test_every_stage_handles_edge_case_rows(spark, folder):
    docs = make_edge_case_documents_df(spark)
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(folder)))
        row_counts.append(docs.count())
    assert row_counts[:3] == [11, 7, 7] and row_counts[3] == row_counts[4] > 7
