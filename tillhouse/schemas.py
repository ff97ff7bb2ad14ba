"""Column groups and explicit schemas. The library never infers input schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
FLOAT = FloatType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema.fields])


MEASURES = columns(total_quantity=INT, total_amount=FLOAT)
AUDIT_COLUMNS = columns(created_at=TIMESTAMP, updated_at=TIMESTAMP)
CHANGE_COLUMNS = columns(
    change_type=STRING, commit_version=BIGINT, commit_timestamp=TIMESTAMP
)


@dataclass(frozen=True)
class Entity:
    """A dimension entity, identified by natural key in transactions and by surrogate key in the star schema."""

    name: str
    attribute_schema: StructType

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def attributes(self) -> list[str]:
        """The natural key columns, which together identify a dimension member."""
        return self.attribute_schema.fieldNames()

    @property
    def label(self) -> str:
        """The column holding a member's human-readable label: its code, name or address."""
        return self.attributes[0]

    @property
    def keyed_schema(self) -> StructType:
        """The schema of the surrogate key and attributes."""
        return concat_schemas(columns(**{self.key: BIGINT}), self.attribute_schema)

    @property
    def audited_schema(self) -> StructType:
        """The schema of an upserted table, including audit columns."""
        return concat_schemas(self.keyed_schema, AUDIT_COLUMNS)

    @property
    def extract_schema(self) -> StructType:
        """The schema of an archive of keyed extracts."""
        return concat_schemas(self.keyed_schema, columns(extracted_at=TIMESTAMP))

    @property
    def feed_schema(self) -> StructType:
        """The schema of an upserted table's change feed."""
        return concat_schemas(self.audited_schema, CHANGE_COLUMNS)


CUSTOMER = Entity(
    "customer",
    columns(full_name=STRING, marital_status=STRING, gender=STRING, birthdate=DATE),
)
PRODUCT = Entity(
    "product", columns(product_code=STRING, name=STRING, brand=STRING, category=STRING)
)
GEO = Entity("geo", columns(address=STRING, city=STRING, state=STRING, country=STRING))
ENTITIES = (PRODUCT, CUSTOMER, GEO)

TRANSACTION = concat_schemas(
    columns(order_id=BIGINT, order_datetime=TIMESTAMP),
    PRODUCT.attribute_schema,
    MEASURES,
    GEO.attribute_schema,
    CUSTOMER.attribute_schema,
)
LANDING_TIME = columns(landed_at=TIMESTAMP)
LANDED_TRANSACTION = concat_schemas(TRANSACTION, LANDING_TIME)
DELIVERED_TRANSACTION = concat_schemas(
    TRANSACTION, columns(source_file=STRING), LANDING_TIME
)

FACT_ORDER = concat_schemas(
    columns(order_id=BIGINT, order_datetime=TIMESTAMP, order_date=DATE),
    columns(product_key=BIGINT, customer_key=BIGINT, geo_key=BIGINT),
    MEASURES,
)
DIM_CUSTOMERS = columns(
    customer_id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    marital_status=STRING,
    gender=STRING,
    birthdate=DATE,
    age=INT,
    age_group=STRING,
    updated_at=TIMESTAMP,
)
DIM_PRODUCTS = concat_schemas(
    columns(product_id=BIGINT),
    PRODUCT.attribute_schema,
    columns(product_cost=FLOAT, updated_at=TIMESTAMP),
)
PRODUCT_SALES = columns(product_id=BIGINT, cents=BIGINT, units=BIGINT)
