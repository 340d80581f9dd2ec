"""Tests comparing each query with its reference SQL on the shop, edge-case and empty datasets."""

import datetime
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbline.plans.materialize import materialize
from ebbline.queries import sql
from ebbline.queries.catalog import all_queries
from ebbline.schemas import CLEAN_TYPES, FEED_TYPES, LINE_TYPES, SCORE_LOG_TYPES, to_ddl
from tests.building import (
    CSV_HEADER,
    EXPORT_SCHEMA,
    NAN,
    TERM_SCHEMA,
    make_arrow_table,
    make_edge_case_lines,
    make_feed_line,
)
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]

# Single-step queries are projections of what the composite queries compute, so one dataset is enough to cover them.
COMPOSITE_QUERIES = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("steps")
]
CASES = [("shop", name) for name in QUERIES_WITH_SQL]
CASES += [("awkward", name) for name in COMPOSITE_QUERIES if name in QUERIES_WITH_SQL]
CASES += [("empty", name) for name in COMPOSITE_QUERIES]

SCHEMAS = {
    "invoice_lines": to_ddl(LINE_TYPES),
    "invoice_feed": to_ddl(FEED_TYPES),
    "prepared_lines": to_ddl(LINE_TYPES | CLEAN_TYPES),
    "invoice_exports": EXPORT_SCHEMA,
    "score_log": to_ddl(SCORE_LOG_TYPES),
    "model_candidates": "model_name string, list_position int",
    "model_terms": TERM_SCHEMA,
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def make_edge_case_exports() -> list[tuple]:
    def to_csv_line(sale: dict) -> str:
        return ",".join(
            "NA" if value is None else f'"{value}"' for value in sale.values()
        )

    # Simulate malformed input: a truncated line, an unclosed quote, a missing header and a header-only file.
    body = [
        to_csv_line(sale)
        for sale in make_edge_case_lines(300, "2020-08-31", 400, seed=3)
    ]
    files = {
        "a.csv": [CSV_HEADER, *body[:150], "", "1,A", '1,"A', CSV_HEADER],
        "_odd/name=1 %.csv": [CSV_HEADER, *body[150:], f"{body[0]}\n{body[0]}"],
        "header only.csv": [CSV_HEADER],
        "marked.csv": [f"\ufeff{CSV_HEADER}", *body[:20]],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rows + [
        ("headless.csv", line_no, line)
        for line_no, line in enumerate([CSV_HEADER, *body[:20]], start=2)
    ]


def make_edge_case_score_log() -> list[tuple]:
    choice = random.Random(4).choice
    timestamps = [
        None,
        *(
            datetime.datetime(2023, 12, 30, 23) + datetime.timedelta(days)
            for days in range(3)
        ),
    ]
    scores = [
        None,
        NAN,
        -0.1,
        1.5,
        0.0,
        0.5,
        0.5,
        1.0,
        0.07,
        0.29,
        0.58,
        *(i / 37 for i in range(37)),
    ]
    rows = [
        (
            i,
            choice([None, 1, 2, 3]),
            choice([None, "a", "A ", "b"]),
            choice(timestamps),
            choice(scores),
            choice([None, -1, 0, 1, 1]),
        )
        for i in range(400)
    ]
    tied_model_rows = [(*row[:2], "twin", *row[3:]) for row in rows if row[2] == "a"]
    return (
        rows
        + tied_model_rows
        + [
            (1, 3, "all stayed", timestamps[1], 0.2, 0),
            (1, 3, 'all "left"', timestamps[1], 0.2, 1),
        ]
        * 2
    )


def make_edge_case_tables() -> dict[str, list]:
    # The feed starts before the historical data, so it shifts every window in the calendar.
    sales = make_edge_case_lines(200, "2019-11-21", 700, seed=2)
    feed = [
        make_feed_line(i, f"2021-0{6 + i % 3}-15 12:00:00", sale)
        for i, sale in enumerate(sales)
    ]
    prepared_lines = [
        {
            **sale,
            "customer_id": f"W{sale['customer_id']}",
            "invoice_date": invoice_ts and invoice_ts.date(),
        }
        for sale in make_edge_case_lines(300, "2020-01-31", 400, seed=5)
        for invoice_ts in [sale["invoice_date"]]
    ]
    terms = [
        ("it's ${odd}", "intercept", 0.5, 0.0, 0.4),
        ("it's ${odd}", "recency_days", 30.0, 20.0, 0.7),
        ("it's ${odd}", "customer_longevity", 100.0, 30.0, 0.1),
        ("it's ${odd}", "return_value_rate", 0.0, 0.0, -2.0),
        ("it's ${odd}", "month_frecuency_4", 0.1, 0.3, 0.2),
        ("it's ${odd}", "value_buys", NAN, 1.0, 1.0),
        ("retired", "coupons", 0.0, 1.0, 3.0),
    ]
    return {
        "invoice_lines": make_edge_case_lines(900, "2019-11-30", 600, seed=1),
        "invoice_feed": feed + feed[::7],
        "prepared_lines": prepared_lines,
        "invoice_exports": make_edge_case_exports(),
        "score_log": make_edge_case_score_log(),
        "model_candidates": [
            ("twin", 1),
            ("a", 1),
            ("b", 2),
            ("all stayed", 3),
            ("never scored", 4),
        ],
        "model_terms": terms,
    }


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    data_dirs = {"shop": data_root / "sf0.001"}
    for kind, tables in {"awkward": make_edge_case_tables(), "empty": {}}.items():
        data_dirs[kind] = tmp_path_factory.mktemp(kind)
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(tables.get(name, []), schema),
                data_dirs[kind] / f"{name}.parquet",
            )
    return data_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since stage latency dominates query time on tables this small."""

    def run_query(kind: str, name: str):
        query_df = QUERIES[name](spark, str(folders[kind]))
        return query_df, materialize(query_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["kind"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("kind", "name"), CASES)
def test_query(kind, name, results, folders, capsys):
    query_df, materialized_df = results[kind, name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(materialized_df, name, folders[kind])
    else:
        assert materialized_df.columns and materialized_df.isEmpty()
    query_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ]
