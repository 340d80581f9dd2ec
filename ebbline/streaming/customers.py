"""Streaming jobs that maintain customer activity profiles and inactivity alerts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.lines import IS_CANCELLATION, month_number
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.schemas import FEED_TYPES, LINE_TYPES, MONEY_SUM_TYPE
from ebbline.sources.keyed_table import KeyedTable, Partitioning
from ebbline.sources.storage import read_checkpoint, write_checkpoint
from ebbline.streaming.job import MergeJob

_CUSTOMER_KEY = ["customer_id"]

_PROFILE_TYPES = {
    "customer_id": "string",
    "first_date": "date",
    "last_date": "date",
    "active_days": "bigint",
    "line_count": "bigint",
    "invoices": "bigint",
    "invoices_canceled": "bigint",
    "value_buy": MONEY_SUM_TYPE,
    "value_return": MONEY_SUM_TYPE,
}
_FACTS_STACK_EXPR = """stack(3,
    line_id, total_price, NULL, NULL,
    NULL, NULL, invoice_date, NULL,
    NULL, NULL, NULL, invoice_no
) AS (line_id, total_price, invoice_date, invoice_no)"""
_PROFILE_AGGREGATIONS = {
    "first_date": "min(invoice_date)",
    "last_date": "max(invoice_date)",
    "active_days": "count(invoice_date)",
    "line_count": "count(line_id)",
    "invoices": f"count_if(NOT {IS_CANCELLATION})",
    "invoices_canceled": f"count_if({IS_CANCELLATION})",
    "value_buy": "sum(greatest(total_price, 0))",
    "value_return": "sum(least(total_price, 0))",
}

_LAST_PURCHASE_TYPES = {
    "customer_id": "string",
    "last_purchase": "date",
    "due_date": "date",
}
_PENDING_TYPES = {**_LAST_PURCHASE_TYPES, "due_month": "int"}
_ALERT_TYPES = {**_LAST_PURCHASE_TYPES, "came_back_on": "date", "is_open": "boolean"}


class CustomerActivity(MergeJob):
    """Maintains each customer's purchases, returns and latest activity in ``<folder>/profiles``.

    Each invoice line is unpivoted into three facts: its line ID, date and invoice number. Facts are deduplicated
    per customer, so plain counts give distinct counts. Each fact has its own small state row, which avoids
    skew by spreading a high-volume customer across all partitions.
    """

    input_types = FEED_TYPES

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder, config)
        self.profiles = KeyedTable(
            spark, self._path("profiles"), _PROFILE_TYPES, _CUSTOMER_KEY
        )

    def result(self) -> DataFrame:
        return self.profiles.read()

    def compact(self) -> list[str]:
        return self.profiles.compact()

    def apply(self, updates: DataFrame) -> None:
        self.profiles.upsert(updates)

    def _updates(self, stream: DataFrame) -> DataFrame:
        facts = (
            self._clean(stream)
            .filter("invoice_date IS NOT NULL")
            .selectExpr("customer_id", _FACTS_STACK_EXPR)
        )
        deduplicated_facts = facts.dropDuplicates(
            ["customer_id", "line_id", "invoice_date", "invoice_no"]
        )
        return deduplicated_facts.groupBy("customer_id").agg(
            *aliased_columns(_PROFILE_AGGREGATIONS)
        )


class InactivityAlerts(MergeJob):
    """Maintains one row in ``<folder>/alerts`` for each time a customer went ``label_months`` without a purchase.

    Event time is the latest purchase date across all customers. Each customer's state holds their distinct purchase
    dates, so late data can retract or update any earlier alert. Latest purchases are stored in
    ``<folder>/pending``, partitioned by due month, so a batch scans only the months that event time advances through.
    """

    input_types = LINE_TYPES

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder, config)
        self.alerts = KeyedTable(
            spark, self._path("alerts"), _ALERT_TYPES, [*_CUSTOMER_KEY, "is_open"]
        )
        partitioning = Partitioning("due_month", "due_month")
        self._pending = KeyedTable(
            spark,
            self._path("pending"),
            _PENDING_TYPES,
            [*_CUSTOMER_KEY, "due_month"],
            partitioning,
        )
        self._clock = self._path("alerted_until.json")

    def result(self) -> DataFrame:
        return self.alerts.read().drop("is_open")

    def compact(self) -> list[str]:
        return self.alerts.compact() + self._pending.compact()

    def apply(self, updates: DataFrame) -> None:
        batch_max_date = updates.agg(F.max(F.array_max("dates"))).first()[0]
        if batch_max_date is None:
            return
        checkpoint_date = datetime.date.fromisoformat(
            read_checkpoint(self.spark, self._clock) or batch_max_date.isoformat()
        )
        as_of_date = max(checkpoint_date, batch_max_date)
        purchases = self._purchases(updates)

        # Recompute all alerts for customers in this batch. Others keep their alerts and gain one if newly overdue.
        lapses = purchases.filter(
            F.col("due_date") < F.coalesce("came_back_on", F.lit(as_of_date))
        )
        newly_inactive = self._due_between(checkpoint_date, as_of_date).join(
            updates, _CUSTOMER_KEY, "left_anti"
        )
        alerts = with_sql_columns(
            lapses.unionByName(newly_inactive, allowMissingColumns=True),
            {"is_open": "came_back_on IS NULL"},
        )
        self.alerts.upsert(
            alerts,
            cleared=updates.selectExpr(
                *_CUSTOMER_KEY, "explode(array(true, false)) AS is_open"
            ),
        )

        pending_purchases = purchases.filter(F.col("due_date") >= as_of_date)
        keys_to_clear = pending_purchases.select(*self._pending.keys).distinct()
        self._pending.upsert(
            pending_purchases.filter("came_back_on IS NULL"), cleared=keys_to_clear
        )
        write_checkpoint(self.spark, self._clock, as_of_date.isoformat())

    def _purchases(self, customers: DataFrame) -> DataFrame:
        """Return one row per customer and purchase date, with the due and actual dates of the next purchase."""
        due_date = f"add_months(last_purchase, {self.config.label_months})"
        return customers.selectExpr(
            "*", "posexplode(dates) AS (place, last_purchase)"
        ).selectExpr(
            "customer_id",
            "last_purchase",
            f"{due_date} AS due_date",
            f"{month_number(due_date)} AS due_month",
            "get(dates, place + 1) AS came_back_on",
        )

    def _due_between(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Return the pending rows with a due date in ``[start_date, end_date)``."""
        days = (
            start_date + datetime.timedelta(offset)
            for offset in range((end_date - start_date).days)
        )
        candidates = self._pending.read({day.year * 100 + day.month for day in days})
        return candidates.filter(
            (F.col("due_date") >= start_date) & (F.col("due_date") < end_date)
        )

    def _updates(self, stream: DataFrame) -> DataFrame:
        purchases = self._clean(stream).filter(
            "quantity > 0 AND invoice_date IS NOT NULL"
        )
        return purchases.groupBy("customer_id").agg(
            F.sort_array(F.collect_set("invoice_date")).alias("dates")
        )
