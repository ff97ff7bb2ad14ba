"""Conversion of raw CSV files to typed Parquet files in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import STRING, TRANSACTION, columns
from tillhouse.sources import csv, files
from tillhouse.streaming.runner import run_micro_batches, create_file_stream_reader
from tillhouse.tables import AppendedTable

REJECTED_LINE = columns(source_file=STRING, reason=STRING, line_text=STRING)


class CsvIngestor:
    """Ingests each CSV file exactly once. Malformed lines are quarantined instead of failing the job."""

    def __init__(
        self, spark: SparkSession, landing: str, quarantine: str, checkpoint: str
    ) -> None:
        self.spark = spark
        self.landed = AppendedTable(spark, landing, TRANSACTION)
        self.quarantined = AppendedTable(spark, quarantine, REJECTED_LINE)
        self.checkpoint = checkpoint

    def run(self, raw_folder: str, *, exported: bool = False) -> None:
        """Convert the files under ``raw_folder`` that have not been processed yet.

        Each line, ending in LF or CRLF, is one record, so a malformed record cannot corrupt adjacent ones. Set
        ``exported`` for files from ``csv.write_csv``, whose fields are correctly quoted and may contain line breaks.
        """
        reader = create_file_stream_reader(self.spark, raw_folder)
        if exported:
            raw_df = (
                reader.format("csv")
                .schema(csv.TEXT_COLUMNS)
                .options(**csv.EXPORT_OPTIONS)
                .load()
            )
            record = csv.to_csv_record()
        else:
            raw_df = reader.format("text").option("lineSep", "\n").load()
            line = F.col("value")
            record = F.when(
                line.endswith("\r"), F.left(line, F.length(line) - 1)
            ).otherwise(line)
        lines = raw_df.select(
            F.col("_metadata.file_path").alias("source_file"), record.alias("line_text")
        )
        run_micro_batches(lines, self.checkpoint, self._land)

    def _land(self, lines: DataFrame, load_id: int) -> None:
        """Quarantine invalid lines and publish valid ones. A single write partitioned by validity parses each line once."""
        if self.landed.has_load(load_id):
            return
        is_valid = F.col("reason").isNull()
        rejection = F.when(~is_valid, F.struct(REJECTED_LINE.fieldNames()))
        validated_df = csv.parse_lines(lines).select(
            *TRANSACTION.fieldNames(),
            rejection.alias("rejection"),
            is_valid.alias("is_good"),
        )
        with files.drafting(self.spark, self.landed.folder) as staging_path:
            validated_df.write.parquet(staging_path, partitionBy="is_good")
            rejected_lines = (
                self.spark.read.schema(validated_df.schema)
                .parquet(staging_path)
                .filter(~F.col("is_good"))
            )
            self.quarantined.append(rejected_lines.select("rejection.*"), load_id)
            valid_partition_path = f"{staging_path}/is_good=true"
            files.make_folder(self.spark, valid_partition_path)
            files.publish_folder(
                self.spark, valid_partition_path, self.landed.load_folder(load_id)
            )
