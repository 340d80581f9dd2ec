"""Customer activity reports: time to repurchase and active customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.operators.windows import IS_PURCHASE, join_observation_periods
from ebbline.plans.materialize import materialize

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def repurchase_gap_curve(daily: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers who have not repurchased, by days elapsed.

    Each purchase date starts an interval. Intervals with no next purchase are right-censored at the latest date
    in ``daily``.
    """
    purchases = (
        daily.filter(IS_PURCHASE)
        .select("customer_id", "invoice_date")
        .repartition("customer_id")
        .distinct()
    )
    next_purchase = F.lead("invoice_date").over(
        Window.partitionBy("customer_id").orderBy("invoice_date")
    )
    interval_end = F.coalesce(
        "next_purchase", daily.agg(F.max("invoice_date")).scalar()
    )
    gap_counts = (
        purchases.withColumn("next_purchase", next_purchase)
        .withColumn("gap_days", F.datediff(interval_end, "invoice_date"))
        .groupBy("gap_days")
        .agg(
            *aliased_columns(
                {
                    "repurchases": "count(next_purchase)",
                    "still_open": "count_if(next_purchase IS NULL)",
                }
            )
        )
    )
    # These two unpartitioned windows only process one row per distinct gap_days value.
    at_risk = F.sum(F.col("repurchases") + F.col("still_open")).over(
        Window.orderBy(F.desc("gap_days"))
    )
    survival = F.product(1 - F.col("repurchases") / F.col("at_risk")).over(
        Window.orderBy("gap_days")
    )
    return gap_counts.withColumn("at_risk", at_risk).withColumn(
        "not_back_share", survival
    )


def approx_active_customers(daily: DataFrame, days: int = 90) -> DataFrame:
    """Estimate the distinct buyers in a rolling window of ``days`` days ending on each calendar date.

    One HyperLogLog sketch is built per date, and only the sketches are merged over the rolling window.
    """
    daily_aggs = {
        "purchase_rows": f"count_if({IS_PURCHASE})",
        "buyers": _hll_sketch_sql(f"if({IS_PURCHASE}, customer_id, NULL)"),
    }
    daily_sketches = materialize(
        daily.groupBy("invoice_date").agg(*aliased_columns(daily_aggs))
    )
    date_spine = daily_sketches.selectExpr(
        "explode(sequence(min(invoice_date), max(invoice_date))) AS as_of"
    )
    # Partition by month to colocate adjacent dates, so most sketches are merged before the shuffle.
    exploded = daily_sketches.repartition(F.trunc("invoice_date", "month")).selectExpr(
        "*", f"explode(sequence(invoice_date, invoice_date + {days - 1})) AS as_of"
    )
    rolling_aggs = {
        "purchase_rows": "sum(purchase_rows)",
        "active_customers": "hll_sketch_estimate(hll_union_agg(buyers))",
    }
    return date_spine.join(
        exploded.groupBy("as_of").agg(*aliased_columns(rolling_aggs)), "as_of", "left"
    ).fillna(0)


def approx_window_reach(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct customer, product and invoice counts per observation period and country.

    ``window_customers`` merges the per-country sketches, so a customer active in several countries is counted once.
    """
    agg_exprs = {
        "line_count": "count(*)",
        "customers": _hll_sketch_sql("customer_id"),
        "products": f"hll_sketch_estimate({_hll_sketch_sql('stock_code')})",
        "invoices": f"hll_sketch_estimate({_hll_sketch_sql('invoice_no')})",
    }
    observed = join_observation_periods(lines.filter("country IS NOT NULL"), calendar)
    estimates = {
        "customers": "hll_sketch_estimate(customers)",
        "window_customers": "hll_sketch_estimate(hll_union_agg(customers) OVER (PARTITION BY window_id))",
    }
    return with_sql_columns(
        observed.groupBy("window_id", "country").agg(*aliased_columns(agg_exprs)),
        estimates,
    )


def _hll_sketch_sql(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {_HLL_LG_CONFIG_K})"
