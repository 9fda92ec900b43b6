"""Ingest raw lines from delivered files, rejecting invalid files and quarantining bad records."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.jobs.running import export_all, resolve_output_folder
from tillbook.sources.deliveries import Delivery, read_csv_files, read_workbooks
from tillbook.sources.exchange import export_csv
from tillbook.sources.warehouse import open_warehouse


def store_workbooks(delivery: Delivery, output: str) -> DataFrame:
    """Parse workbooks once, export the rejection list, and return the stored lines and errors."""
    warehouse = open_warehouse(delivery.decoded.sparkSession, output)
    ingested = warehouse.publish("decoded_workbooks", delivery.decoded)
    rejected = ingested.filter("reason IS NOT NULL").select("file_name", "reason")
    export_csv(rejected, output, "rejected_workbooks")
    return ingested


def store_csv_files(delivery: Delivery, output: str) -> DataFrame:
    """Parse CSV files once, export the error reports, and return the stored lines and errors."""
    warehouse = open_warehouse(delivery.decoded.sparkSession, output)
    ingested = warehouse.publish("decoded_csv_files", delivery.decoded)
    errors = ingested.filter("reason IS NOT NULL").select(
        "file_name", "reason", "record"
    )
    error_reports = {
        "rejected_csv_files": errors.filter("record IS NULL").drop("record"),
        "quarantined_records": errors.filter("record IS NOT NULL"),
    }
    export_all(error_reports, output)
    return ingested


def workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw lines from workbooks with their source file and row; report rejected workbooks."""
    ingested = store_workbooks(
        read_workbooks(spark, data_dir), resolve_output_folder(spark, output)
    )
    return ingested.filter("reason IS NULL").drop("reason")


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw lines from CSV files; report rejected files and quarantine malformed records."""
    ingested = store_csv_files(
        read_csv_files(spark, data_dir), resolve_output_folder(spark, output)
    )
    return ingested.filter("reason IS NULL").select("file_name", *schemas.RAW_COLUMNS)
