"""Gap filling for daily and monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DISTANCE_AND_STEP = {
    "day": (F.date_diff, F.date_add),
    "month": (F.months_between, F.add_months),
}


def fill_gaps(
    totals: DataFrame,
    group_by: Sequence[str],
    period_col: str,
    unit: Literal["day", "month"],
) -> DataFrame:
    """Add a zero-filled row for each missing period between a group's first and last periods.

    ``totals`` must have one row per group and ``period_col`` date, and all other columns must be numeric. Each row
    is exploded to cover the missing periods that follow it, which avoids a join to a calendar table.
    """
    diff_periods, add_periods = _DISTANCE_AND_STEP[unit]
    measures = [
        name for name in totals.columns if name != period_col and name not in group_by
    ]
    next_period = F.lead(period_col).over(
        Window.partitionBy(*group_by).orderBy(period_col)
    )
    exploded = totals.withColumn(
        "_periods",
        F.coalesce(diff_periods(next_period, period_col).cast("int"), F.lit(1)),
    ).withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_periods") - 1)))
    return exploded.select(
        *group_by,
        add_periods(period_col, "_offset").alias(period_col),
        *[
            F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
