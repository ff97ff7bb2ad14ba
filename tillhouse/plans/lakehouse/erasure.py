"""Erase the personal data of inactive customers from every layer while preserving order totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.logic import all_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import get_max_key
from tillhouse.plans.lakehouse import fact
from tillhouse.plans.lakehouse.barred import (
    activity_time,
    customer_digest,
    read_erased_customers,
    mark_erased,
)
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.plans.lakehouse.run import between_loads
from tillhouse.schemas import BIGINT, CUSTOMER, LANDED_TRANSACTION, columns
from tillhouse.sources.parquet import read_tree
from tillhouse.sources.scratch import materialize, release_materialized
from tillhouse.streaming.ingest import with_landing_time
from tillhouse.tables.rewrites import MARKED, PreCommitHook, RewriteTransaction


def erase_inactive_customers(lake: Lakehouse, cutoff: datetime) -> int:
    """Atomically erase the customers from ``find_expired_customers`` across all layers and return their count.

    They are deleted from every version of the three customer tables and from the change feed. Customer columns are
    set to null in their landing and bronze transactions, as is the customer key in their facts. Erased keys are
    never reused. Only files that reference these customers are rewritten, so the operation is idempotent.

    Raw CSV files and quarantined lines are not scanned. In a persistent lakehouse the data also remains in
    ``lake.rewrites.kept_folders()`` until the owner deletes those folders.
    """
    with between_loads(lake) as rewrite:
        expired = materialize(find_expired_customers(lake, cutoff))
        newly_erased = expired.select(
            "customer_digest", F.lit(cutoff).alias("erased_before")
        )
        tasks = [
            partial(
                _anonymize_transactions,
                rewrite,
                lake,
                read_erased_customers(lake).union(newly_erased),
            )
        ]
        if expired_count := expired.count():
            lake.silver_customers.reserve_keys(get_max_key(expired, CUSTOMER.key))
            tasks.append(partial(rewrite.add_rows, newly_erased, lake.erased_folder))
            tasks.append(
                partial(_remove_keys, rewrite, lake, expired.select(CUSTOMER.key))
            )
        run_concurrently(lake.spark, tasks)
    release_materialized(expired)
    return expired_count


def find_expired_customers(lake: Lakehouse, cutoff: datetime) -> DataFrame:
    """Return the key and digest of customers with no bronze or landing transaction at or after ``cutoff``.

    The member with all-null attributes represents an unknown customer and never expires.
    """
    landed = with_landing_time(
        read_tree(lake.spark, lake.landing_folder, LANDED_TRANSACTION)
    )
    transactions = lake.transactions.read().select(landed.columns).union(landed)
    active = (
        transactions.filter(activity_time() >= F.lit(cutoff))
        .select(CUSTOMER.attributes)
        .distinct()
    )
    known = (
        lake.silver_customers.read()
        .filter(~all_null(CUSTOMER.attributes))
        .select(CUSTOMER.key, customer_digest())
    )
    return known.join(active.select(customer_digest()), "customer_digest", "left_anti")


def _anonymize_transactions(
    rewrite: RewriteTransaction, lake: Lakehouse, erased: DataFrame
) -> None:
    """Nullify erased customers' attributes. Rows at or after the latest cutoff are exempt, so they skip the lookup."""

    def mark_rows(df: DataFrame) -> DataFrame:
        return mark_erased(
            df.filter(activity_time() < erased.agg(F.max("erased_before")).scalar()),
            erased,
        )

    def anonymize(folder: str, pre_commit: PreCommitHook | None = None) -> None:
        rewrite.blank_columns(
            folder,
            LANDED_TRANSACTION,
            mark_rows,
            CUSTOMER.attributes,
            with_landing_time,
            pre_commit,
        )

    anonymize_landing = partial(
        anonymize, lake.landing_folder, lake.transactions.label_taken
    )
    run_concurrently(
        lake.spark, [anonymize_landing, partial(anonymize, lake.transactions.folder)]
    )


def _remove_keys(rewrite: RewriteTransaction, lake: Lakehouse, keys: DataFrame) -> None:
    def mark_rows(key: str, salt_col: str, df: DataFrame) -> DataFrame:
        return skew_join(
            df,
            keys.toDF(key).withColumn(MARKED, F.lit(True)),
            [key],
            "left",
            salt_on=[salt_col],
        )

    def seal_fact_loads(_: Sequence[str]) -> dict[str, str]:
        """Seal loads first: their manifests would omit the rewritten files and so lose the maximum order id."""
        fact.seal_loads(lake.fact_order)
        return {}

    fact_schema = columns(order_id=BIGINT, customer_key=BIGINT)
    mark_facts = partial(mark_rows, CUSTOMER.key, "order_id")
    tasks = [
        partial(
            rewrite.blank_columns,
            lake.fact_order.folder,
            fact_schema,
            mark_facts,
            [CUSTOMER.key],
            None,
            seal_fact_loads,
        )
    ]
    for table in (
        lake.extracts[CUSTOMER.name],
        lake.silver_customers,
        lake.dim_customers,
    ):
        (key,) = table.key
        tasks.append(
            partial(
                rewrite.delete_rows,
                table.folder,
                table.schema,
                partial(mark_rows, key, key),
            )
        )
    run_concurrently(lake.spark, tasks)
