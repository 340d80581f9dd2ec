"""Schema definitions and validation for each pipeline stage."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ebbline.errors import SchemaError

LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "double",
    "country": "string",
    "is_cancelled": "boolean",
    "total_price": "decimal(18,4)",
}
LINE_COLUMNS = tuple(LINE_TYPES)

# Maps each invoice line column to its header name in CSV exports.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "is_cancelled": "IsCancelled",
    "total_price": "TotalPrice",
}

# Target types of the two columns that are cast during cleaning.
CLEAN_TYPES = {"invoice_date": "date", "customer_id": "string"}

# Accepted input types for the invoice line columns used in computations.
_ACCEPTED_LINE_TYPES = {
    "invoice_no": (StringType, IntegralType),
    "description": (StringType,),
    "quantity": (IntegralType,),
    "invoice_date": (TimestampNTZType, TimestampType, DateType, StringType),
    "customer_id": (NumericType, StringType),
    "total_price": (NumericType,),
}

FEED_TYPES = {"line_id": "bigint", "posted_at": "timestamp_ntz", **LINE_TYPES}

SCORE_LOG_TYPES = {
    "account_id": "bigint",
    "window_id": "int",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "score": "double",
    "outcome": "int",
}

MONEY_SUM_TYPE = "decimal(28,4)"

DAILY_KEYS = ("customer_id", "invoice_date", "country")
DAILY_TYPES = {
    "customer_id": "string",
    "invoice_date": "date",
    "country": "string",
    "invoices": "bigint",
    "invoices_canceled": "bigint",
    "unique_products_buy": "bigint",
    "unique_products_return": "bigint",
    "items_buy": "bigint",
    "items_return": "bigint",
    "items_net": "bigint",
    "value_buy": MONEY_SUM_TYPE,
    "value_return": MONEY_SUM_TYPE,
    "total_value": MONEY_SUM_TYPE,
}
DAILY_COLUMNS = tuple(DAILY_TYPES)

FEATURE_KEYS = ("customer_id", "window_id")
LABEL = "churn"
MONTH_FEATURE = "month_frecuency"

# The feature names, in the column order of the stored feature table.
FEATURES = (
    "total_products",
    "total_products_buys",
    "value_buys",
    "products_unique_buys",
    "avg_invoice_buy",
    "invoices_buy",
    "total_products_return",
    "value_return",
    "products_unique_return",
    "avg_invoice_return",
    "invoices_return",
    "total_value_obs",
    "total_value_std",
    "return_rate",
    "return_value_rate",
    "recency_days",
    "customer_longevity",
    "avg_days_between_purchases",
    MONTH_FEATURE,
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != MONTH_FEATURE)
FEATURE_COLUMNS = (*FEATURE_KEYS, *FEATURES, LABEL)

LABEL_TYPES = {
    "customer_id": "string",
    "window_id": "int",
    "total_value_obs": "decimal(38,4)",
    "value_churn": "decimal(38,4)",
    "came_back": "boolean",
    LABEL: "int",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise ``SchemaError`` listing any required columns missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(
            f"Missing required column(s) in {context}: {', '.join(missing)}"
        )


def require_types(df: DataFrame, expected: Mapping[str, str], context: str) -> None:
    """Raise ``SchemaError`` unless every expected column is present with exactly the given type."""
    require_columns(df, expected, context)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}, not {expected[name]}"
        for name in expected
        if actual[name] != expected[name]
    ]
    if mismatches:
        raise SchemaError(f"Wrong column type(s) in {context}: {'; '.join(mismatches)}")


def require_lines(df: DataFrame, context: str) -> None:
    """Raise ``SchemaError`` unless all ten invoice line columns are present with compatible types."""
    require_columns(df, LINE_COLUMNS, context)
    schema = df.schema
    incompatible = [
        name
        for name, types in _ACCEPTED_LINE_TYPES.items()
        if not isinstance(schema[name].dataType, types)
    ]
    require_types(df, {name: LINE_TYPES[name] for name in incompatible}, context)
