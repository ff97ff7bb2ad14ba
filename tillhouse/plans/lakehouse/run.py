"""Run new data through all lakehouse layers, for initial loads, incremental loads and restarts.

Each ingest run gets a load ID, and every table records the last load applied to it as its version.
A step is skipped if its table already has the load, so an interrupted run can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.changes import get_latest_upserts
from tillhouse.operators.keys import MENTIONS
from tillhouse.plans.lakehouse import barred, bronze, dimensions, fact, silver, views
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.schemas import CUSTOMER, ENTITIES, GEO, PRODUCT, Entity
from tillhouse.sources import files
from tillhouse.tables.rewrites import RewriteTransaction

log = logging.getLogger(__name__)

# Load stages in dependency order. Stages in the same group are independent and run concurrently.
LOAD_STAGES = (("extracts",), ("silver", "fact"), ("dimensions",))
STAGES = tuple(stage for stage_group in LOAD_STAGES for stage in stage_group)


def set_up(lake: Lakehouse) -> None:
    """Create any missing schemas, tables and views, and sync the catalog with storage."""
    lake.create_schemas()
    run_concurrently(lake.spark, [table.create for table in lake.tables])
    views.create_views(lake)


def get_pending_loads(lake: Lakehouse) -> list[int]:
    """Return the IDs of ingested loads not yet applied to all three gold dimensions."""
    last_finished_id = _last_finished_load(lake)
    return [
        load_id
        for load_id in lake.transactions.load_ids()
        if load_id > last_finished_id
    ]


def run_lakehouse(
    lake: Lakehouse, run_time: datetime | None = None, stop_after: str | None = None
) -> list[int]:
    """Land new CSV files, ingest new Parquet files, and process all pending loads, oldest first.

    ``run_time`` sets the audit timestamps and the reference year for ages, and defaults to now. ``stop_after``
    names the last of ``STAGES`` to run. Returns the IDs of the loads completed by this run.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after is one of {STAGES}, not {stop_after!r}")
    stages = STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
    run_time = (run_time or datetime.now(UTC)).astimezone(UTC)

    _recover(lake)
    if files.exists(lake.spark, lake.raw_folder):
        lake.csv_landing.run(lake.raw_folder)
    lake.transactions.run(
        lake.landing_folder, next_load_number(lake), partial(barred.screen, lake)
    )

    pending_loads = get_pending_loads(lake)
    for previous_id, load_id in pairwise([_last_finished_load(lake), *pending_loads]):
        _LoadSteps(
            lake, load_id, previous_id, lake.transactions.read_load(load_id), run_time
        ).run(stages)
        if stages != STAGES:
            return []
    return pending_loads


def refresh_ages(lake: Lakehouse, year: int) -> None:
    """Recompute all customer ages as of ``year``. Run yearly, since a load only updates customers who ordered."""
    with between_loads(lake):
        dimensions.refresh_ages(lake.dim_customers, year)


@contextmanager
def between_loads(lake: Lakehouse) -> Iterator[RewriteTransaction]:
    """Yield a rewrite transaction that commits at the end of the block. Raises if any loads are pending."""
    _recover(lake)
    if pending_loads := get_pending_loads(lake):
        raise RuntimeError(
            f"loads {pending_loads} of {lake.name} must be finished first"
        )
    with lake.rewrites.begin() as rewrite:
        yield rewrite
    _refresh_tables(lake)


def next_load_number(lake: Lakehouse) -> int:
    """Return an ID above all load IDs and table versions, so a correction is never mistaken for a load."""
    versions = [table.version for table in (*lake.keyed_tables, lake.product_sales)]
    return max(versions + lake.transactions.load_ids()) + 1


def _recover(lake: Lakehouse) -> None:
    """Prepare for writing: run ``set_up`` and move files committed by an interrupted writer into place."""
    set_up(lake)
    if lake.rewrites.unfinished():
        lake.rewrites.finish()
        _refresh_tables(lake)
    lake.transactions.finish_batches()
    lake.fact_order.finish_loads()


def _refresh_tables(lake: Lakehouse) -> None:
    for table in lake.tables:
        lake.spark.catalog.refreshTable(table.name)


def _last_finished_load(lake: Lakehouse) -> int:
    min_version = min(
        table.version for table in (lake.dim_geo, lake.dim_customers, lake.dim_products)
    )
    return max(
        (load_id for load_id in lake.transactions.load_ids() if load_id <= min_version),
        default=0,
    )


@dataclass(frozen=True)
class _LoadSteps:
    """The steps of one load, which read only its transactions and the change feeds since the ``previous`` load."""

    lake: Lakehouse
    number: int
    previous: int
    transactions: DataFrame
    clock: datetime

    def run(self, stages: Sequence[str]) -> None:
        """Run the given stages in dependency order, with independent stages running concurrently."""
        steps_by_stage: dict[str, list[Callable[[], None]]] = {
            "extracts": [partial(self._extract, entity) for entity in ENTITIES],
            "silver": [partial(self._merge, CUSTOMER), partial(self._merge, PRODUCT)],
            "fact": [self._fact],
            "dimensions": [
                partial(self._merge, GEO, record_feed=False),
                self._customers,
                self._products,
            ],
        }
        for stage_group in LOAD_STAGES:
            if stages_to_run := [stage for stage in stage_group if stage in stages]:
                log.info(
                    "%s: load %d, %s",
                    self.lake.name,
                    self.number,
                    " and ".join(stages_to_run),
                )
                run_concurrently(
                    self.lake.spark,
                    [step for stage in stages_to_run for step in steps_by_stage[stage]],
                )

    def _extract(self, entity: Entity) -> None:
        table = self.lake.extracts[entity.name]
        key_map = self.lake.key_maps[entity.name]
        if table.version < self.number:
            referenced_rows = bronze.extract_entity(
                self.transactions, entity, key_map
            ).filter(f"{MENTIONS} > 0")
            bronze.write_extract(table, referenced_rows, self.number)

    def _fact(self) -> None:
        if not self.lake.fact_order.has_load(self.number):
            key_maps = {
                name: bronze.read_extract(table)
                for name, table in self.lake.extracts.items()
            }
            fact.append_orders(
                self.lake.fact_order,
                fact.resolve_keys(self.transactions, key_maps),
                self.number,
            )

    def _merge(self, entity: Entity, record_feed: bool = True) -> None:
        table = self.lake.key_maps[entity.name]
        extract = self.lake.extracts[entity.name].read()
        silver.upsert_extract(
            table, extract, self.clock, version=self.number, record_feed=record_feed
        )

    def _customers(self) -> None:
        upserts = get_latest_upserts(
            self.lake.silver_customers.feed(after_version=self.previous), CUSTOMER.key
        )
        self.lake.dim_customers.upsert(
            dimensions.customer_rows(upserts, self.clock.year), self.number
        )

    def _products(self) -> None:
        """Update product sales and prices. The feed has every product sold in this load, so no price goes stale."""
        sales = self.lake.product_sales
        dimensions.add_product_sales(
            sales, self.lake.fact_order.read_load(self.number), self.number
        )
        upserts = get_latest_upserts(
            self.lake.silver_products.feed(after_version=self.previous), PRODUCT.key
        )
        self.lake.dim_products.upsert(
            dimensions.product_rows(upserts, sales.read()), self.number
        )
