"""Document keys and shared helpers for deduplicating and filtering a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import KeySkewProfile, skew_join
from tillhouse.sources.scratch import materialize

KEY_BYTES = 16
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def sha256_prefix(value: Column, size: int = KEY_BYTES) -> Column:
    """Return the first ``size`` bytes of a string's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * size))


def doc_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key. Unlike the id, it is never null and only duplicate rows share it."""
    id_string = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return sha256_prefix(F.concat(id_string, F.lit(":"), sanitized_text()))


def texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc_key, text)`` for every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        doc_key().alias("doc_key"),
        sanitized_text().alias("text"),
    )


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and let Spark delete the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def fetch_texts(
    docs: DataFrame, requested_df: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Join ``text`` from ``docs`` onto ``requested_df``, which must be unique by ``doc_key``.

    ``all_keys`` is a materialized DataFrame with the ``doc_key`` of every row in ``docs``, used to detect hot keys
    that need salting. Spark would not split this skewed join itself, as the deduplication reuses its partitioning.
    """
    texts_df = texts(docs).drop("doc_id")
    join_keys = ["doc_key"]
    skew = KeySkewProfile(all_keys, ["doc_key"])
    if not skew.is_even:
        texts_df = skew.scatter(texts_df)
        requested_df = skew.replicate(requested_df).hint("merge")
        join_keys = [*join_keys, "_salt"]
    return (
        texts_df.join(requested_df, join_keys).drop("_salt").dropDuplicates(["doc_key"])
    )


def select_survivors(members: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking one row with the smallest ``doc_id`` in each group.

    ``members`` should be cheap to rescan and must have ``doc_id``, ``doc_key`` and a unique numeric ``row`` id.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", "row"
    )
    groups = members.groupBy(group_col).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    survivors = groups.select(
        group_col,
        "group_size",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("keeper.row").alias("keep_row"),
    )
    return (
        skew_join(members, survivors, [group_col])
        .withColumn("kept", F.col("row") == F.col("keep_row"))
        .drop("keep_row")
    )


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_key`` in ``keys``.

    Rows with the same id and text are pre-aggregated before the shuffle, using the other columns as a tiebreaker.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = (
        _wrap_with_doc_key(docs)
        .groupBy("doc_key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(keys.select("doc_key"), "doc_key", "left_semi").select(
        "row.*"
    )


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``keys``, preserving all columns."""
    return (
        _wrap_with_doc_key(docs)
        .join(keys.select("doc_key"), "doc_key", "left_anti")
        .select("row.*")
    )


def _wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key().alias("doc_key"), F.struct("*").alias("row"))
