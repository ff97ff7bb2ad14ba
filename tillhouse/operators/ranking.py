"""Distributed running sums, medians and top-k that avoid moving a large group or table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.sources.scratch import materialize

# Number of buckets per group in the partial top-k pass.
TOP_K_FAN_IN = 256


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total``.

    ``order_by`` must be unique within a group, and measures must not be null. Rows are range-partitioned into
    roughly equal sizes, so a large group spans several partitions. Sums are computed per partition, then
    combined with the group's subtotals from other partitions. The partitioned data is materialized first because
    range boundaries are sampled and would differ between evaluations.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": group_key, "_range": F.spark_partition_id()}
        )
    )

    def build_window_sums(
        name: str, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(running_window) - F.col(name), F.sum(name).over(
            full_window
        )

    cross_range_cols, result_cols = {}, {}
    for name in measures:
        range_offset, group_total = build_window_sums(name, ["_group"], ["_range"])
        cross_range_cols[f"_{name}_earlier"] = range_offset
        cross_range_cols[f"_{name}_all"] = group_total
        local_prefix_sum, local_total = build_window_sums(
            name, ["_group", "_range"], order_by
        )
        result_cols[f"{name}_before"] = local_prefix_sum + F.coalesce(
            f"_{name}_earlier", F.lit(0)
        )
        result_cols[f"{name}_total"] = F.coalesce(f"_{name}_all", local_total)

    # At most one group crosses each boundary, so this has fewer rows than twice the number of partitions.
    split_groups = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns(
            cross_range_cols
            | {"_ranges": F.count("*").over(Window.partitionBy("_group"))}
        )
        .filter(F.col("_ranges") > 1)
        .select("_group", "_range", *cross_range_cols)
    )
    joined = join_on(
        partitioned, F.broadcast(split_groups), ["_group", "_range"], "left"
    )
    return joined.withColumns(result_cols).select(*df.columns, *result_cols)


def lower_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, ignoring nulls and taking the lower of two middle values."""
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative = add_running_sums(histogram, [value_col], ["count"], group_by)
    count_before = F.col("count_before")
    total = F.col("count_total")
    is_median = (2 * count_before < total) & (
        2 * (count_before + F.col("count")) >= total
    )
    return cumulative.filter(is_median).select(
        *group_by, F.col(value_col).alias(output_col)
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    ``order_by`` must have no ties. Each input task keeps its local top ``k``, up to ``TOP_K_FAN_IN`` tasks per
    group merge those, and only their partial results are shuffled to a single task for the final ranking.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    bucketed = df.withColumn("_heat", F.spark_partition_id() % TOP_K_FAN_IN)
    return select_top_k(
        select_top_k(bucketed, *group_by, "_heat").drop("_heat", rank_col), *group_by
    )
