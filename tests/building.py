"""Builders for small test tables. All customers, invoices and scores are synthetic."""

import datetime
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.schemas import FEATURES, FEED_TYPES, LINE_TYPES, to_ddl

NAN = float("nan")
CSV_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,IsCancelled,TotalPrice"
EXPORT_SCHEMA = "file_name string, line_no bigint, raw_line string"
TERM_SCHEMA = (
    "model_name string, feature string, center double, spread double, weight double"
)
SCORE_SCHEMA = "model_name string, window_id int, score double, outcome int"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_line(customer_id, invoice_date, quantity=1, value=10, **overrides) -> dict:
    """Build a raw invoice line, using defaults for unspecified fields."""
    return {
        "invoice_no": "100",
        "stock_code": "A",
        "description": "MUG",
        "quantity": quantity,
        "invoice_date": invoice_date and datetime.datetime.fromisoformat(invoice_date),
        "unit_price": Decimal(1),
        "customer_id": None if customer_id is None else float(customer_id),
        "country": "UK",
        "is_cancelled": False,
        "total_price": None if value is None else Decimal(str(value)),
        **overrides,
    }


def make_feed_line(line_id: int, posted_at: str, line: dict) -> dict:
    """Build a feed record by adding ``line_id`` and ``posted_at`` to an invoice line."""
    return {
        "line_id": line_id,
        "posted_at": datetime.datetime.fromisoformat(posted_at),
        **line,
    }


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return table(spark, lines, to_ddl(LINE_TYPES))


def make_feed_df(spark: SparkSession, lines) -> DataFrame:
    return table(spark, lines, to_ddl(FEED_TYPES))


def make_edge_case_lines(
    count: int, first_day: str, days: int, seed: int
) -> list[dict]:
    """Generate random lines skewed to one customer, with many nulls, near matches, duplicates and net-zero days."""
    choice = random.Random(seed).choice
    lines = []
    while len(lines) < count:
        invoice_date = choice(
            [None]
            + [
                f"{day(first_day) + datetime.timedelta(d)} 23:30:00"
                for d in range(0, days, 9)
            ]
        )
        line = make_line(
            choice(
                [7] * 20 + [None, NAN, 2.0**63, -0.5, 7.75, 2.0**62, *range(10, 45)]
            ),
            invoice_date,
            choice([None, -2, -1, 0, 1, 1, 2, 2, 3, 500]),
            choice([None, "-0.3", "0", "0.1", "0.2", "5", "25", "1234.5678"]),
            invoice_no=choice([None, "", "1", "2", "3", "C1", "C2", "c1"]),
            stock_code=choice([None, "", "A", "a", "B", "007"]),
            description=choice(
                [
                    None,
                    "",
                    "MUG",
                    "MUG",
                    "MUG",
                    "Manual",
                    "manual",
                    "Discount ",
                    "two\nlines",
                ]
            ),
            country=choice(
                [None, "", "UK", "UK", "UK", "UK", "uk", "\u00c5", "A\u030a"]
            ),
            is_cancelled=choice([None, True, False]),
        )
        lines += [line] * choice([1, 1, 1, 2])
    return lines


def planted_features(
    spark: SparkSession, rows_per_window: int = 250, window_count: int = 5
) -> DataFrame:
    """Generate clipped features where high recency and few invoices drive churn and the other features are noise.

    One feature is constant, one is often null, and the last window has a month value unseen in earlier windows.
    """
    rng = np.random.default_rng(5)
    rows = []
    for window_id in range(1, window_count + 1):
        for customer_id in range(rows_per_window):
            row = dict(zip(FEATURES, rng.normal(size=len(FEATURES)).tolist()))
            row["invoices_return"] = 0.1
            row["return_value_rate"] = (
                row["return_value_rate"] if customer_id % 3 else None
            )
            row["month_frecuency"] = float(
                rng.choice([1, 3.5, 12] + [7] * (window_id == window_count))
            )
            log_odds = 2.5 * row["recency_days"] - 1.5 * row["invoices_buy"]
            churn = int(rng.random() < 1 / (1 + np.exp(-log_odds)))
            rows.append(
                {
                    "customer_id": str(customer_id),
                    "window_id": window_id,
                    **row,
                    "churn": churn,
                }
            )
    types = {
        "customer_id": "string",
        "window_id": "int",
        **dict.fromkeys(FEATURES, "double"),
        "churn": "int",
    }
    return table(spark, rows, to_ddl(types))
