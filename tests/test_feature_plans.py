"""Query plan tests for per-row optimizations in daily aggregation and winsorization. The rows are synthetic."""

import datetime
import re
from decimal import Decimal

from ebbline.operators.outliers import winsorize
from ebbline.operators.rollup import aggregate_daily

LINE_SCHEMA = (
    "customer_id string, invoice_date date, country string, invoice_no string, stock_code string, "
    "quantity bigint, total_price decimal(18,4)"
)
MAX_JIT_METHOD_BYTES = 8_000


def test_daily_amounts_are_exact_without_decimal_sums(spark, capsys):
    max_amount = Decimal("99999999999999.9999")
    amounts_by_customer = {
        "huge": [max_amount] * 40 + [-max_amount] * 25,
        "carry": [
            Decimal("107374.1823"),
            Decimal("0.0001"),
            Decimal("-107374.1825"),
            Decimal("-0.0001"),
        ],
        "missing": [None],
    }
    rows = [
        (
            customer,
            datetime.date(2011, 1, 1),
            "Norvale",
            str(n % 2),
            str(n % 3),
            1,
            amount,
        )
        for customer, amounts in amounts_by_customer.items()
        for n, amount in enumerate(amounts)
    ]
    daily_df = aggregate_daily(spark.createDataFrame(rows, LINE_SCHEMA))

    daily_df.explain("formatted")

    # Only decimal sums have an isEmpty flag in their aggregation buffer.
    assert "isEmpty" not in capsys.readouterr().out
    assert {
        row.customer_id: (row.value_buy, row.value_return, row.total_value)
        for row in daily_df.collect()
    } == {
        "huge": (40 * max_amount, -25 * max_amount, 15 * max_amount),
        "carry": (Decimal("107374.1824"), Decimal("-107374.1826"), Decimal("-0.0002")),
        "missing": (0, 0, 0),
    }


def test_winsorizing_many_columns_stays_under_jit_method_size_limit(spark, capsys):
    columns = [f"x{n}" for n in range(30)]
    exprs = [f"if(id = 4, 100, id) + {n} AS {name}" for n, name in enumerate(columns)]
    clipped_df = winsorize(
        spark.range(6).selectExpr("if(id < 5, id DIV 9, NULL) AS window_id", *exprs),
        columns,
    )

    actual = sorted(row[1:] for row in clipped_df.collect())
    clipped_df.explain("codegen")

    assert actual == [tuple(base + n for n in range(30)) for base in (0, 1, 2, 3, 5, 6)]
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
