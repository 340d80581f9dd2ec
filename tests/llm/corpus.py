"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "id row file position bitmap node kept size pool rank copies score shard slot place a.b".split()


def make_random_text(word_count: int, seed: int) -> str:
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices(["ka", "ro", "mi", "ne", "su", "ta", "lo", "vé"], k=3))
        for _ in range(word_count)
    )


def make_documents_df(spark: SparkSession, texts, source: str = "web") -> DataFrame:
    return table(
        spark,
        [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, duplicates, and an ID with two texts."""
    return [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\r\n", "en", "web"),
        (4, make_random_text(70_000, 4), "en", "web"),
        (5, make_random_text(40, 5), "de", None),
        (5, make_random_text(40, 5), "de", None),
        (5, make_random_text(40, 6), "de", "web"),
        (None, make_random_text(40, 5), "en", "web"),
        (None, make_random_text(40, 7), None, "web"),
        (-8, "x" * 300_000, "en", "é"),
        (9, "\U0001f600 \x00 İ ▁", "fr", "web"),
    ]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from ``make_edge_case_rows`` with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        table(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
        .repartition(2)
        .select("*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS))
    )


def reference_connected_components(node_count: int, edges) -> list[int]:
    """Label each node in ``range(node_count)`` with the smallest node ID in its connected component."""
    labels = list(range(node_count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
