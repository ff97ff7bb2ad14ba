"""Standalone incremental refresh jobs for the gold dimensions. Each resumes from stored state and logs its run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import get_latest_upserts, get_upserts_since
from tillhouse.plans.lakehouse import dimensions
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    INT,
    PRODUCT,
    STRING,
    TIMESTAMP,
    Entity,
    columns,
)
from tillhouse.sources.datasets import create_local_df
from tillhouse.tables import AppendedTable, KeyedTable

REFRESH_LOG_ENTRY = columns(
    dimension=STRING,
    run_no=INT,
    read_from=TIMESTAMP,
    commits_read=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    total_rows=BIGINT,
    derived_rows=BIGINT,
)


def catch_up_customers(lake: Lakehouse, year: int) -> None:
    """Upsert customers from silver commits not yet applied to gold, with ages as of ``year``."""
    _catch_up_dimension(
        lake,
        CUSTOMER,
        lake.dim_customers,
        partial(dimensions.customer_rows, year=year),
        "age",
    )


def catch_up_products(lake: Lakehouse, sales: DataFrame) -> None:
    """Upsert products from silver commits not yet applied to gold, priced from ``dimensions.product_sales``."""
    _catch_up_dimension(
        lake,
        PRODUCT,
        lake.dim_products,
        partial(dimensions.product_rows, sales=sales),
        "product_cost",
    )


def read_refresh_log(lake: Lakehouse) -> DataFrame:
    """Return each completed run's starting watermark, upsert counts and resulting rows with an age or price."""
    return (
        _get_refresh_log_table(lake, CUSTOMER)
        .read()
        .union(_get_refresh_log_table(lake, PRODUCT).read())
        .select(REFRESH_LOG_ENTRY.fieldNames())
    )


def _catch_up_dimension(
    lake: Lakehouse,
    entity: Entity,
    dimension: KeyedTable,
    to_gold: Callable[[DataFrame], DataFrame],
    derived_col: str,
) -> None:
    watermark = dimensions.get_refresh_watermark(dimension.create())
    rows_before = dimension.read().count()
    changes = get_upserts_since(
        lake.key_maps[entity.name].feed(since=watermark), watermark
    )
    dimension.upsert(to_gold(get_latest_upserts(changes, entity.key)))

    num_commits, num_keys = changes.agg(
        F.size(F.collect_set("commit_version")), F.count_distinct(entity.key)
    ).first()
    total_rows, derived_rows = (
        dimension.read().agg(F.count("*"), F.count(derived_col)).first()
    )
    log_table = _get_refresh_log_table(lake, entity)
    inserted = total_rows - rows_before
    run_no = log_table.next_load_id()
    entry = (
        entity.name,
        run_no,
        watermark,
        num_commits,
        inserted,
        num_keys - inserted,
        total_rows,
        derived_rows,
    )
    log_table.append(create_local_df(lake.spark, [entry], REFRESH_LOG_ENTRY), run_no)


def _get_refresh_log_table(lake: Lakehouse, entity: Entity) -> AppendedTable:
    return AppendedTable(
        lake.spark, f"{lake.root}/gold/refresh_log/{entity.name}", REFRESH_LOG_ENTRY
    )
