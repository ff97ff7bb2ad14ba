"""Data quality checks for delivered transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from tillhouse.functions.dates import utc_date, utc_month
from tillhouse.functions.logic import any_null
from tillhouse.functions.money import from_cents, percent
from tillhouse.functions.orders import order_count, order_month, revenue_cents
from tillhouse.schemas import BIGINT, STRING, TIMESTAMP, TRANSACTION, columns
from tillhouse.sources.datasets import create_local_df

# Values expected from the source system.
QUANTITY_RANGE = (1, 10)
AMOUNT_RANGE = (20, 520)
MARITAL_STATUSES = ("Single", "Married", "Divorced")
GENDERS = ("Male", "Female", "Other")
PRODUCT_CODE_PATTERN = r"\A[A-Za-z]{3}-[0-9]{5}\z"


def get_validation_rules() -> dict[str, Column]:
    """Return the conditions that a valid transaction must satisfy, keyed by rule name."""
    return {
        "missing_value": ~any_null(TRANSACTION.fieldNames()),
        "quantity_range": F.col("total_quantity").between(*QUANTITY_RANGE),
        "amount_range": F.col("total_amount").between(*AMOUNT_RANGE),
        "marital_status": F.col("marital_status").isin(*MARITAL_STATUSES),
        "gender": F.col("gender").isin(*GENDERS),
        "product_code": F.col("product_code").rlike(PRODUCT_CODE_PATTERN),
    }


def count_rule_violations(
    transactions: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count failing rows per delivery and rule in one pass. A rule that evaluates to null is not a violation."""
    rules = get_validation_rules() if rules is None else rules
    failure_counts = [
        F.count_if(~condition).alias(name) for name, condition in rules.items()
    ]
    return (
        transactions.groupBy("landed_at")
        .agg(F.count("*").alias("row_count"), *failure_counts)
        .unpivot(["landed_at", "row_count"], list(rules), "rule_name", "failed_rows")
        .select("landed_at", "rule_name", "row_count", "failed_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and maximum string length.

    Values of all columns are counted in a single scan, with partial aggregation before the shuffle.
    """
    values = df.select(*map(_to_canonical_string, df.schema)).unpivot(
        [], df.columns, "column_name", "value"
    )
    # Add a zero-count row per column so that every column appears in the profile of an empty table.
    placeholders = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        columns(column_name=STRING, value=STRING, count=BIGINT),
    )
    is_string = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == STRING]
    )
    is_null = F.col("value").isNull()
    count = F.col("count")
    return (
        values.groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that are equal exactly when the values are, in any time zone and including -0.0."""
    value = F.col(field.name)
    if field.dataType == TIMESTAMP:
        value = F.unix_micros(value)
    elif isinstance(field.dataType, FractionalType):
        value = value + 0
    return value.cast("string").alias(field.name)


def audit_deliveries(transactions: DataFrame) -> DataFrame:
    """Count duplicate, resent, late-arriving and future-dated rows and distinct order dates per file and delivery.

    A row is resent if its order id appeared in an earlier delivery of the same file, and late if it was
    ordered before the calendar month that precedes its delivery.
    """
    delivery_keys = ["source_file", "landed_at"]
    order_date = utc_date("order_datetime")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    delivery_stats = (
        transactions.groupBy(*transactions.columns)
        .count()
        .groupBy(*delivery_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            count_rows_where(
                order_date < F.add_months(utc_month("landed_at"), -1)
            ).alias("late_rows"),
            count_rows_where(F.col("order_datetime") > F.col("landed_at")).alias(
                "future_rows"
            ),
            F.count_distinct(order_date).alias("order_dates"),
        )
    )
    resent_counts = (
        transactions.groupBy(*delivery_keys, "order_id")
        .count()
        .withColumn(
            "first_landed_at",
            F.min("landed_at").over(Window.partitionBy("source_file", "order_id")),
        )
        .withColumn(
            "is_resent",
            F.col("order_id").isNotNull()
            & (F.col("landed_at") > F.col("first_landed_at")),
        )
        .groupBy(*delivery_keys)
        .agg(count_rows_where(F.col("is_resent")).alias("resent_rows"))
    )
    return delivery_stats.join(resent_counts, delivery_keys).select(
        *delivery_keys,
        "row_count",
        "repeated_rows",
        "resent_rows",
        "late_rows",
        "future_rows",
        "order_dates",
    )


def compute_restatements(transactions: DataFrame) -> DataFrame:
    """Compute the orders and revenue that each delivery adds to months already reported from earlier deliveries."""
    prior_window = (
        Window.partitionBy("month")
        .orderBy("landed_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_totals = (
        transactions.filter(F.col("order_datetime").isNotNull())
        .groupBy(order_month(), "landed_at")
        .agg(order_count(), revenue_cents())
        .withColumn("reported_cents", F.sum("cents").over(prior_window))
    )
    return monthly_totals.filter(F.col("reported_cents").isNotNull()).select(
        "month",
        "landed_at",
        F.col("order_count").alias("orders_added"),
        from_cents("reported_cents").alias("revenue_before"),
        from_cents("cents").alias("revenue_added"),
        percent("cents", "reported_cents").alias("change_pct"),
    )
