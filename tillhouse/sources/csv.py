"""CSV reading, writing and line-level validation for transactions.

A record has the 16 transaction columns. A field either contains no commas or double quotes, or is
double-quoted with inner quotes and backslashes escaped by a backslash. An empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.dates import format_unpadded, parse_date, parse_timestamp
from tillhouse.schemas import BIGINT, DATE, FLOAT, INT, STRING, TIMESTAMP, TRANSACTION

HEADER = ",".join(TRANSACTION.fieldNames())

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\["\\])*+"|[^,"]*+)'
_NEXT_FIELD_PATTERN = rf"\G({FIELD_PATTERN}),"
# Reader options for ``write_csv`` output, whose quoted fields may contain line breaks.
EXPORT_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "mode": "FAILFAST",
}
TEXT_COLUMNS = ", ".join(f"{name} STRING" for name in TRANSACTION.fieldNames())
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def format_csv_columns(transactions: DataFrame) -> DataFrame:
    """Select the transaction columns in file order, formatting the timestamp and birthdate as in delivered files."""
    return transactions.select(TRANSACTION.fieldNames()).withColumns(
        {
            "order_datetime": format_unpadded("order_datetime"),
            "birthdate": F.col("birthdate").cast("string"),
        }
    )


def write_csv(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite ``folder`` with CSV files that have a header row, preserving leading and trailing whitespace.

    Use ``single_file`` for consumers that accept only one file: the rows are still computed in parallel, but
    a single task writes them all.
    """
    rows = rows.withColumns(
        {
            field.name: _format_plain_decimal(field.name)
            for field in rows.schema
            if field.dataType == FLOAT
        }
    )
    (rows.repartition(1) if single_file else rows).write.csv(
        folder,
        mode="overwrite",
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. Use ``parse_lines`` for files that may be malformed."""
    return spark.read.csv(folder, schema, **EXPORT_OPTIONS)


def to_csv_record() -> Column:
    """Serialize a row's ``TEXT_COLUMNS`` as one record for ``parse_lines``, quoting every field."""
    escaped = [
        F.regexp_replace(F.coalesce(name, F.lit("")), r'["\\]', r"\\$0")
        for name in TRANSACTION.fieldNames()
    ]
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"'))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate every ``line_text`` and add the typed transaction columns and a rejection ``reason``.

    Empty lines and header lines are dropped wherever they occur. ``reason`` is null for a valid line,
    ``shape`` for one that is not exactly 16 correctly quoted fields, and otherwise the name of the first field
    that fails type validation. Spark's CSV parser cannot do this: it accepts stray quotes, padded numbers and
    scientific notation, ends a record at U+FFFF, and does not report which field failed.
    """
    # The optimizer cannot inline a generator into downstream filters, so each line is split only once.
    line = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    split_df = lines.filter(~line.isin("", HEADER)).select(
        "*", F.explode(F.array(fields)).alias("_fields")
    )
    is_well_formed = (F.size("_fields") == len(TRANSACTION)) & (
        F.concat_ws(",", "_fields") == line
    )
    unquoted = [
        F.expr(f"{_unquote_sql(f'_fields[{i}]')} AS {name}")
        for i, name in enumerate(TRANSACTION.fieldNames())
    ]
    text_df = split_df.select(
        *lines.columns,
        F.explode(F.array(F.when(is_well_formed, F.struct(*unquoted)))).alias("_text"),
    )

    typed_columns = [
        _parse_or_null(F.col("_text")[field.name], field.dataType).alias(field.name)
        for field in TRANSACTION
    ]
    typed_df = text_df.select("*", *typed_columns)

    type_errors = [
        F.when(
            F.col("_text")[field.name].isNotNull() & F.col(field.name).isNull(),
            field.name,
        )
        for field in TRANSACTION
        if field.dataType != STRING
    ]
    reason = F.coalesce(F.when(F.col("_text").isNull(), "shape"), *type_errors)
    return typed_df.withColumn("reason", reason).drop("_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``parse_lines``, with their rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*TRANSACTION.fieldNames())


def _unquote_sql(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes a well-formed ``field``, or yields null if it is empty."""
    unescaped = (
        rf"regexp_replace(substr({field}, 2, length({field}) - 2), r'\\(.)', '$1')"
    )
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unescaped} ELSE {field} END"""


def _format_plain_decimal(name: str) -> Column:
    """Format a float column in its shortest form, without the scientific notation Spark uses from ten million up."""
    text = F.col(name).cast("string")
    plain_decimal = F.call_function(
        "format_number", text.cast("double"), F.lit("0." + "#" * 50)
    )
    return F.when(text.contains("E"), plain_decimal).otherwise(text)


def _parse_or_null(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if data_type in (INT, BIGINT):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == FLOAT:
        amount = text.try_cast(FLOAT)
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(amount) < float("inf")), amount
        )
    if data_type == TIMESTAMP:
        return parse_timestamp(text)
    if data_type == DATE:
        return parse_date(text)
    return text
