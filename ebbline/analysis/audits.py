"""Input data audits: ingestion counts, rows dropped by cleaning rules, and conflicting return signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.lines import IS_CANCELLATION, is_product, month_label
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.operators.cleaning import canonical_customer_id, normalize_date
from ebbline.operators.rollup import HAS_DAILY_KEY, HAS_NET_ACTIVITY
from ebbline.plans.sizing import estimate_aggregation_tasks
from ebbline.schemas import DAILY_KEYS, LINE_COLUMNS, MONEY_SUM_TYPE, require_lines
from ebbline.sources.csv_lines import REJECTION_REASONS


def audit_csv_files(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Report each file's accepted line count, rejected line counts by reason, and date range.

    ``files`` lists files to include even if they have no data lines.
    """
    agg_exprs = {
        "data_lines": "count(line_no)",
        "accepted": "count(line_no) FILTER (WHERE reason IS NULL)",
        **{reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS},
        "first_date": "date(min(invoice_date) FILTER (WHERE reason IS NULL))",
        "last_date": "date(max(invoice_date) FILTER (WHERE reason IS NULL))",
    }
    with_all_files = parsed.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    return with_all_files.groupBy("file_name").agg(*aliased_columns(agg_exprs))


def audit_cleaning_rules(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report, per month, the raw lines, units and value that each cleaning rule excludes from the daily table.

    Lines are aggregated to the daily grain, where the last rule applies, to avoid a join back to the raw lines.
    Duplicates are counted separately, and only nonzero duplicate counts feed the daily aggregation.
    """
    require_lines(lines, "the invoice lines")
    lines = lines.select(*LINE_COLUMNS)
    # Nearly every line can be unique, so partial aggregation before the shuffle would only sort and spill.
    # Repartition by row hash, because Spark would shuffle again to group by a floating-point key.
    hashed = lines.withColumn("line_hash", F.hash(*LINE_COLUMNS))
    partitioned = hashed.repartition(
        estimate_aggregation_tasks(lines.sparkSession, lines.count()), "line_hash"
    )
    duplicates = (
        partitioned.groupBy("line_hash", *LINE_COLUMNS)
        .agg(F.expr("count(*) - 1 AS repeats"))
        .filter("repeats > 0")
    )
    combined = lines.withColumn("is_line", F.lit(True)).unionByName(
        duplicates.select(*DAILY_KEYS, "description", "repeats"),
        allowMissingColumns=True,
    )
    daily_aggs = {
        "line_count": "count(is_line)",
        "repeated_lines": "coalesce(sum(repeats), 0)",
        "items_net": "coalesce(sum(quantity), 0)",
        "total_value": "coalesce(sum(total_price), 0)",
    }
    daily = (
        normalize_date(canonical_customer_id(combined))
        .groupBy(
            *DAILY_KEYS,
            is_product(F.col("description"), config.excluded_descriptions).alias(
                "is_product"
            ),
        )
        .agg(*aliased_columns(daily_aggs))
    )
    outcome_expr = f"""CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN NOT is_product THEN 'excluded_description'
        WHEN NOT ({HAS_DAILY_KEY}) THEN 'missing_key'
        WHEN NOT ({HAS_NET_ACTIVITY}) THEN 'zero_net_day'
        ELSE 'kept'
    END"""
    monthly_aggs = {
        "line_count": "sum(line_count)",
        "repeated_lines": "sum(repeated_lines)",
        "units": "sum(items_net)",
        "amount": f"CAST(sum(total_value) AS {MONEY_SUM_TYPE})",
    }
    return daily.groupBy(
        *aliased_columns(
            {"invoice_month": month_label("invoice_date"), "fate": outcome_expr}
        )
    ).agg(*aliased_columns(monthly_aggs))


def audit_return_signals(lines: DataFrame) -> DataFrame:
    """Summarize clean lines by return signal: invoice prefix, quantity sign, value sign and cancellation flag."""
    signals = {
        "prefix_signal": _flag_signal(IS_CANCELLATION),
        "quantity_signal": _sign_signal("quantity"),
        "value_signal": _sign_signal("total_price"),
        "flag_signal": _flag_signal("is_cancelled"),
    }
    invoices = lines.groupBy(
        *aliased_columns(signals), "invoice_no", "customer_id"
    ).agg(*aliased_columns({"line_count": "count(*)", "amount": "sum(total_price)"}))
    agg_exprs = {
        "line_count": "sum(line_count)",
        "invoices": "count(DISTINCT invoice_no)",
        "customers": "count(DISTINCT customer_id)",
        "amount": f"CAST(coalesce(sum(amount), 0) AS {MONEY_SUM_TYPE})",
    }
    signal_columns = ", ".join(signals)
    combinations = invoices.groupBy(*signals).agg(*aliased_columns(agg_exprs))
    return with_sql_columns(
        combinations,
        {
            "disagrees": f"'return' IN ({signal_columns}) AND 'sale' IN ({signal_columns})"
        },
    )


def _flag_signal(is_return: str) -> str:
    return f"CASE WHEN {is_return} THEN 'return' WHEN NOT {is_return} THEN 'sale' ELSE 'missing' END"


def _sign_signal(amount: str) -> str:
    return f"CASE int(sign({amount})) WHEN -1 THEN 'return' WHEN 0 THEN 'zero' WHEN 1 THEN 'sale' ELSE 'missing' END"
