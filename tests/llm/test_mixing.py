"""Tests for source mixing: targets checked against iterative budget redistribution, and Pareto sampling properties."""

import random
from dataclasses import replace

import pytest

from ebbline.llm.mixing import MixSettings, allocate_copies, mix_sources
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents_df

MIX_SETTINGS = MixSettings((5, 2, 1), budget=1.5, max_copies=2)


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets = {}
    while pending_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        unit_share = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, pending_sources)
        )
        capped = {
            s: max_copies * sizes[s]
            for s in pending_sources
            if unit_share * weights[s] > max_copies * sizes[s]
        }
        targets |= capped or {
            source: unit_share * weights[source] for source in pending_sources
        }
    return dict.fromkeys(sizes, 0) | targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["B", "a", "a", "a", "b", "\uffff", "\U00010000", "", None]
    return [
        (n, "w " * rng.choice([0, 1, 4, 16, 64]), "en", rng.choice(sources))
        for n in range(6_000)
    ]


def allocate(spark, rows, settings, partitions=2):
    allocations = allocate_copies(
        table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions), settings
    ).toPandas()
    allocations = allocations.sort_values("doc_id", ignore_index=True)
    return allocations.assign(
        source=[repr(row[3]) for row in rows],
        taken=allocations["size"] * allocations.copies,
    )


@pytest.mark.parametrize(
    ("settings", "weights"),
    [
        (MIX_SETTINGS, [5, 2, 1, 5, 2, 1, 5]),
        (MixSettings({"a": 3, "b": 0.5, None: 4}, budget=0.4), [0, 0, 3, 0.5, 0, 0, 4]),
        (MixSettings((1, 2), budget=9, max_copies=3), [1, 2, 1, 2, 1, 2, 1]),
    ],
)
def test_every_source_meets_its_target_after_redistribution(
    spark, rows, settings, weights
):
    allocations = allocate(spark, rows, settings)
    by_source = allocations.groupby("source")
    sorted_sources = map(repr, ["", "B", "a", "b", "\uffff", "\U00010000", None])
    sizes = by_source["size"].sum().to_dict()
    targets = reference_mix_targets(
        sizes, dict(zip(sorted_sources, weights)), settings.budget, settings.max_copies
    )
    assert by_source.source_size.max().to_dict() == sizes
    assert by_source.target.max().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, abs=33)
    assert allocations.copies.between(0, settings.max_copies).all()


def test_samples_have_fixed_size_and_unequal_inclusion_probabilities(spark, rows):
    settings = MixSettings({"a": 1}, budget=0.29, size_exponent=1, fixed="documents")
    allocations = allocate(spark, rows, settings).query("target > 0")
    assert allocations.copies.sum() == round(allocations.inclusion.sum())
    by_size = allocations.groupby("size")[["inclusion", "copies"]].mean()
    assert by_size.inclusion[64] == by_size.copies[64] == 1
    assert by_size.inclusion[16] == pytest.approx(4 * by_size.inclusion[4])
    assert by_size.copies.tolist() == pytest.approx(
        by_size.inclusion.tolist(), abs=0.05
    )


def test_allocation_depends_on_seed_but_not_partitioning(spark, rows):
    baseline = allocate(spark, rows, MIX_SETTINGS)
    assert baseline.copies.equals(
        allocate(spark, rows, MIX_SETTINGS, partitions=7).copies
    )
    assert not baseline.copies.equals(
        allocate(spark, rows, replace(MIX_SETTINGS, seed=1)).copies
    )


def test_sampling_favours_high_priority_documents(spark):
    priority_expr = "if(id < 100, 50, NULL) AS merit"
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source", priority_expr
    )
    mixed_df = mix_sources(docs, MixSettings([1], budget=0.2, priority_col="merit"))
    assert dict(mixed_df.groupBy("merit").count().collect()) == {50: 100, None: 80}


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    allocations = allocate_copies(docs, MIX_SETTINGS).collect()
    mixed_df = mix_sources(docs, MIX_SETTINGS)
    assert len(allocations) == 11 and sorted(
        row.doc_id for row in allocations if not row.size
    ) == [1, 2, 3]
    assert all(bool(row.copies) == bool(row.size) for row in allocations)
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in allocations for _ in range(row.copies)],
    )
