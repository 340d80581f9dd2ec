"""Tests for model training queries on a small synthetic dataset where activity drops before churn."""

import datetime
import random
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier

from ebbline.models import classifiers
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.queries import sql, training
from ebbline.queries.catalog import all_queries
from ebbline.schemas import CLEAN_TYPES, LINE_TYPES, to_ddl
from tests.brute_force import pairwise_auc
from tests.building import (
    CSV_HEADER,
    EXPORT_SCHEMA,
    make_arrow_table,
    make_edge_case_lines,
    day,
    make_line,
)

TRAINING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == training.__name__ and not sql.has_statement(name)
}


def make_churning_customer_lines() -> list[dict]:
    """Generate lines for customers who buy every ten days and then stop, making recency a strong churn predictor."""
    rng = random.Random(3)
    lines = make_edge_case_lines(100, "2020-01-01", 540, seed=4)
    for customer_id in range(100, 400):
        start_offset = rng.randrange(0, 450)
        for offset in range(
            start_offset, min(start_offset + rng.randrange(20, 300), 560), 10
        ):
            lines.append(
                make_line(
                    customer_id,
                    str(day("2020-01-01") + datetime.timedelta(offset)),
                    rng.randint(1, 5),
                )
            )
    return lines


def write_shop_dataset(tmp_path_factory, lines: list[dict]) -> str:
    """Write the invoice lines, plus regular customers' sales as raw exports and a prepared table; return the directory."""
    data_dir = tmp_path_factory.mktemp("shop")
    regular_sales = [sale for sale in lines if 100 <= (sale["customer_id"] or 0) < 400]
    # "cut" is a synthetic truncated record added for the test.
    csv_lines = [
        CSV_HEADER,
        "cut",
        *(",".join(map(str, sale.values())) for sale in regular_sales),
    ]
    export_rows = [
        ("till.csv", line_no, text) for line_no, text in enumerate(csv_lines, start=1)
    ]
    prepared_rows = [
        {
            **sale,
            "customer_id": f"W{sale['customer_id']:.0f}",
            "invoice_date": sale["invoice_date"].date(),
        }
        for sale in regular_sales
    ]
    pq.write_table(
        make_arrow_table(export_rows, EXPORT_SCHEMA),
        data_dir / "invoice_exports.parquet",
    )
    pq.write_table(
        make_arrow_table(prepared_rows, to_ddl(LINE_TYPES | CLEAN_TYPES)),
        data_dir / "prepared_lines.parquet",
    )
    pq.write_table(
        make_arrow_table(lines, to_ddl(LINE_TYPES)), data_dir / "invoice_lines.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each training query's result by name. Boosting is capped at five trees, enough for this strong signal."""
    data_dir = write_shop_dataset(tmp_path_factory, make_churning_customer_lines())

    def run_query(query):
        return materialize(query(spark, data_dir))

    with pytest.MonkeyPatch.context() as mp:
        original_fit = GBTClassifier._fit
        mp.setattr(
            GBTClassifier,
            "_fit",
            lambda estimator, df: original_fit(estimator.setMaxIter(5), df),
        )
        return dict(
            zip(
                TRAINING_QUERIES,
                run_concurrently(
                    spark,
                    [partial(run_query, query) for query in TRAINING_QUERIES.values()],
                ),
            )
        )


@pytest.mark.usefixtures("spark")
def test_default_candidate_hyperparameters():
    candidates = classifiers.default_candidates()
    assert list(candidates) == [
        "logistic",
        "random_forest",
        "boosted_deep",
        "boosted_light",
    ]
    _, forest, *boosters = candidates.values()
    assert (forest.getNumTrees(), forest.getFeatureSubsetStrategy()) == (100, "sqrt")
    assert [(b.getMaxIter(), b.getMaxDepth(), b.getStepSize()) for b in boosters] == [
        (100, 6, 0.3),
        (100, 5, 0.1),
    ]


def test_empty_input_preserves_output_schema(spark, results, tmp_path_factory):
    data_dir = write_shop_dataset(tmp_path_factory, [])
    empty_results = run_concurrently(
        spark, [partial(query, spark, data_dir) for query in TRAINING_QUERIES.values()]
    )
    assert [result.dtypes for result in empty_results] == [
        result.dtypes for result in results.values()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "train_logistic",
        "train_random_forest",
        "train_boosted_deep",
        "train_boosted_light",
    ],
)
def test_holdout_auc_exceeds_threshold(results, name):
    splits = dict(list(results[name].toPandas().groupby("split_name")))
    assert set(splits) == {"validation", "test"}
    assert all(pairwise_auc(pdf.score, pdf.churn) > 0.8 for pdf in splits.values())


def test_reloaded_model_scores_match_fitted_model(results):
    reloaded_rows, fitted_rows = (
        sorted(results[name].collect())
        for name in ("model_roundtrip", "train_logistic")
    )
    np.testing.assert_allclose(
        [row.score for row in reloaded_rows],
        [row.score for row in fitted_rows],
        atol=1e-3,
    )


def test_pipeline_evaluates_best_candidate(results):
    candidates = results["train_candidates"].orderBy("list_position").collect()
    best = max(candidates, key=lambda row: row.validation_auc)
    assert [row for row in candidates if row.is_best] == [best]

    scores_pdf = results["train_and_evaluate"].toPandas()
    best_metrics = {
        row.model_name: row for row in results["compare_trained_models"].collect()
    }[best.model_name]
    assert set(scores_pdf.model_name) == {best.model_name}
    assert scores_pdf.test_auc.unique() == pytest.approx(
        [pairwise_auc(scores_pdf.score, scores_pdf.churn)]
    )
    assert (best_metrics.test_rows, best_metrics.test_churners) == (
        len(scores_pdf),
        scores_pdf.churn.sum(),
    )
    assert best_metrics.roc_auc == pytest.approx(scores_pdf.test_auc[0], abs=0.01)


def test_current_customers_get_one_score_each(results):
    scores_pdf = results["train_and_score_current"].toPandas()
    assert (
        len(scores_pdf) > 20
        and scores_pdf.customer_id.is_unique
        and scores_pdf.score.between(0, 1).all()
    )
    assert scores_pdf.score.max() - scores_pdf.score.min() > 0.3


def test_pipeline_is_consistent_across_csv_and_table_sources(results):
    results_by_source = dict(
        list(results["full_flow_by_source"].toPandas().groupby("source"))
    )
    assert sorted("W" + results_by_source["csv"].customer_id) == sorted(
        results_by_source["table"].customer_id
    )
    assert set(results_by_source["csv"].accepted_lines) == set(
        results_by_source["table"].accepted_lines
    )
    assert [set(pdf.rejected_lines) for pdf in results_by_source.values()] == [{1}, {0}]
    for pdf in results_by_source.values():
        assert pdf.test_auc.unique() == pytest.approx(
            [pairwise_auc(pdf.score, pdf.churn)]
        )
        assert pdf.test_auc.min() > 0.8 and set(pdf.dataset) == {
            "data_202001_202107.parquet"
        }
