"""Skew-aware joins from a large DataFrame to a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import (
    fits_broadcast,
    is_exploded,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the join result.
PROBE_FRACTION = 0.02
# Minimum number of occurrences in the sample for a key to count as evidence of skew.
MIN_PROBE_HITS = 10
# Salt buckets per average task's worth of rows. Small buckets limit skew when several hash to the same partition.
SALT_BUCKETS_PER_TASK = 8
# Join types that support salting: they never emit unmatched lookup rows, so replicating those rows is safe.
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join on columns with the same name, keeping one copy of each join key.

    ``null_safe`` enables null-safe equality. ``strategy`` is the name of a Spark join hint.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    equality_op = "<=>" if null_safe else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in key_aliases.items()
        )
    )
    right_df = table.withColumnsRenamed(key_aliases)
    if strategy:
        right_df = right_df.hint(strategy)
    joined = rows.join(
        right_df, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop(*key_aliases.values())


class KeySkewProfile:
    """The hot keys of a DataFrame and their salt bucket counts, computed lazily and cached.

    If ``count_col`` is given, ``rows`` is a pre-aggregated summary in which that column holds the row count
    per key. This avoids scanning the original DataFrame for its keys.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], count_col: str | None = None
    ) -> None:
        self._rows = rows
        self._on = list(on)
        self._counted_in = count_col

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The ``_key_hash`` and ``_salts`` of keys that would fill more than half an average shuffle partition.

        Key frequencies sum to 1, so there are fewer hot keys than twice the number of shuffle partitions.
        """
        spark = self._rows.sparkSession
        key_hash = F.xxhash64(*self._on).alias("_key_hash")
        if self._counted_in:
            counts = (
                self._rows.groupBy(key_hash)
                .agg(F.sum(self._counted_in).alias("count"))
                .filter(F.col("count") > 0)
            )
        else:
            counts = (
                self._rows.select(key_hash)
                .sample(PROBE_FRACTION, seed=0)
                .groupBy("_key_hash")
                .count()
            )
        tasks_needed = (
            F.col("count")
            / counts.agg(F.sum("count")).scalar()
            * get_shuffle_partitions(spark)
        )
        hot_keys = counts.filter(
            (F.col("count") >= MIN_PROBE_HITS) & (tasks_needed > 0.5)
        ).select(
            "_key_hash", F.ceil(tasks_needed * SALT_BUCKETS_PER_TASK).alias("_salts")
        )
        values_sql = ", ".join(
            f"({hash_value}L, {num_salts}L)"
            for hash_value, num_salts in hot_keys.collect()
        )
        return (
            spark.sql(f"VALUES {values_sql}").toDF(*hot_keys.columns)
            if values_sql
            else None
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough that no key can overload a task."""
        return not self._counted_in and fits_broadcast(self._rows)

    @property
    def is_even(self) -> bool:
        """Whether the DataFrame can be joined without salting."""
        return self.is_small or self._hot_keys is None

    def scatter(self, rows: DataFrame, salt_on: Sequence[str] = ()) -> DataFrame:
        """Assign each row a ``_salt`` for its key. The salt is independent of row order, so retries reproduce it.

        The salt is a hash of the ``salt_on`` columns, which preserves column pruning and predicate pushdown.
        Without them, the whole row and its input partition ID are hashed. That can separate even exact
        duplicates, but ``rows`` must already be projected and filtered.
        """
        salt_cols = salt_on or ("*", F.spark_partition_id())
        return self._with_salt(rows, F.pmod(F.xxhash64(*salt_cols), "_salts"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        return self._with_salt(
            table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if df.select(self._on).dtypes != self._rows.select(self._on).dtypes:
            raise TypeError(
                f"{self._on} must have the same types on both sides of a salted join"
            )
        return (
            df.join(
                F.broadcast(self._hot_keys),
                F.xxhash64(*self._on) == F.col("_key_hash"),
                "left",
            )
            .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    spread: KeySkewProfile | None = None,
    salt_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``table``, salting the hot keys of ``rows`` to avoid skewed tasks.

    If either side fits the session's broadcast threshold, this is a plain join. Otherwise both are shuffled:
    each hot key is salted in proportion to its frequency, and only the lookup rows for those keys are
    replicated. Pass ``spread`` to profile the keys on a DataFrame that is cheaper to scan than ``rows``, or to
    reuse a profile across joins. When scanning a wide table, set ``salt_on`` to columns that are read anyway
    and that vary within a key.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"a lookup is one of {JOIN_TYPES}, not {how!r}")
    spread = spread or KeySkewProfile(rows, on)
    strategy = _choose_join_hint(rows, table, spread)
    if strategy != "broadcast" and not spread.is_even:
        rows = spread.scatter(rows, salt_on)
        table = spread.replicate(table)
        on = [*on, "_salt"]
    return join_on(
        rows,
        table,
        on,
        how,
        null_safe=null_safe,
        condition=condition,
        strategy=strategy,
    ).drop("_salt")


def skew_join_all(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    *,
    null_safe: bool = False,
    salt_on: Sequence[str] = (),
) -> DataFrame:
    """Join each ``(table, join keys)`` lookup in order, detecting hot keys on the original ``rows``."""
    joined = rows
    for table, on in lookups:
        joined = skew_join(
            joined,
            table,
            on,
            how,
            null_safe=null_safe,
            spread=KeySkewProfile(rows, on),
            salt_on=salt_on,
        )
    return joined


def _choose_join_hint(
    rows: DataFrame, table: DataFrame, spread: KeySkewProfile
) -> str | None:
    """Return the join hint for a lookup, or None if Spark's default strategy is safe."""
    if not spread.is_small and fits_broadcast(table):
        return "broadcast"
    # Spark estimates an exploded DataFrame at the size of its input and might wrongly broadcast it.
    return "merge" if is_exploded(rows) or is_exploded(table) else None
