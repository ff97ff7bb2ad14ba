"""Identity resolution: link customer records that belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    revenue_cents,
    sum_columns,
)
from tillhouse.functions.people import clean_name, get_name_part
from tillhouse.operators.graph import label_components, build_membership_edges
from tillhouse.operators.joins import join_on, skew_join
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.schemas import CUSTOMER
from tillhouse.sources.scratch import materialize


def _select_identifiable_records(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``columns`` from rows with a birthdate and a name, and add ``clean_name``."""
    identifiable = transactions.filter(
        F.col("birthdate").isNotNull() & (F.trim("full_name") != "")
    )
    return (
        identifiable.select(*columns)
        .distinct()
        .withColumn("clean_name", clean_name("full_name"))
    )


def _with_group_size(df: DataFrame, group_col: str) -> DataFrame:
    df = materialize(df)
    return skew_join(
        df, df.groupBy(group_col).agg(F.count("*").alias("group_size")), [group_col]
    )


def find_similar_names(transactions: DataFrame) -> DataFrame:
    """Find likely typos: all pairs of names with the same birthdate and an edit distance of one or two."""
    pairs = find_similar_pairs(
        _select_identifiable_records(transactions, "birthdate", "full_name"),
        "clean_name",
        ["birthdate"],
    )
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})


def resolve_identities(transactions: DataFrame) -> DataFrame:
    """Group each person's customer records across changes of surname, marital status and spelling.

    Records with the same birthdate match if they share a normalized name, or both a first name and an
    address. Matches are transitive. Each group is named after its lexicographically smallest ``clean_name``.
    """
    clustered = _with_group_size(_cluster_customer_records(transactions), "group")
    return clustered.select(
        *CUSTOMER.attributes,
        F.col("group.clean_name").alias("group_name"),
        "group_size",
    )


def build_master_records(transactions: DataFrame) -> DataFrame:
    """Build one master record per ``resolve_identities`` group, with its total orders and revenue.

    Entry errors are rare, so name and gender come from the record with the most orders. Marital status can change,
    so it comes from the record with the latest order. Nulls are ignored; the lexicographically greater value wins ties.
    """

    def max_by_non_null(order_col: str, value_col: str) -> Column:
        return F.max(
            F.when(F.col(value_col).isNotNull(), F.struct(order_col, value_col))
        )[value_col].alias(value_col)

    order_stats = transactions.groupBy(*CUSTOMER.attributes).agg(
        order_count(), revenue_cents(), F.max("order_datetime").alias("last_order_at")
    )
    master_records = (
        join_on(
            _cluster_customer_records(transactions),
            order_stats,
            CUSTOMER.attributes,
            null_safe=True,
        )
        .groupBy("birthdate", F.col("group.clean_name").alias("group_name"))
        .agg(
            max_by_non_null("order_count", "full_name"),
            max_by_non_null("last_order_at", "marital_status"),
            max_by_non_null("order_count", "gender"),
            F.count("*").alias("record_count"),
            *sum_columns("order_count", "cents"),
        )
    )
    return master_records.select("*", cents_as_revenue()).drop("cents")


def _cluster_customer_records(transactions: DataFrame) -> DataFrame:
    """Label each distinct customer record with a ``group``: its birthdate and the smallest linked ``clean_name``."""
    person_key = F.struct("birthdate", "clean_name").alias("person")
    records = materialize(
        _select_identifiable_records(
            transactions, *CUSTOMER.attributes, "address"
        ).select("*", person_key)
    )
    person_addresses = records.filter(F.col("address") != "").select(
        "person",
        "birthdate",
        get_name_part("clean_name", 0).alias("first_name"),
        "address",
    )
    edges = build_membership_edges(
        person_addresses, "person", ["birthdate", "first_name", "address"]
    )
    return label_components(
        records.select(*CUSTOMER.attributes, "person").distinct(),
        "person",
        edges,
        "group",
    )


def group_by_shared_address(orders: DataFrame) -> DataFrame:
    """Group customers connected through locations that each of them used on two or more dates."""
    customer_locations = materialize(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "location_id")
        .agg(
            (
                utc_date(F.min("order_datetime")) < utc_date(F.max("order_datetime"))
            ).alias("is_regular")
        )
    )
    regular_locations = customer_locations.filter(
        F.col("is_regular") & F.col("location_id").isNotNull()
    )
    edges = build_membership_edges(regular_locations, "customer_id", ["location_id"])
    customers = customer_locations.select("customer_id").distinct()
    return _with_group_size(
        label_components(customers, "customer_id", edges, "group_id"), "group_id"
    )
