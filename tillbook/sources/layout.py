"""Storage layout for transactions, which uses data skipping instead of indexes for lookups."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.operators.portions import Transform
from tillbook.sources.warehouse import Warehouse

_MONTH_COLUMN = "invoice_year_month"
_SORT_ORDER = (_MONTH_COLUMN, "transaction_status", "country", "stock_code")
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.enabled#stock_code": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
}


def into_date_ranges(transactions: DataFrame) -> DataFrame:
    """Range-partition transactions by date, using the row id to split skewed timestamps."""
    return transactions.repartitionByRange("invoice_date", "raw_row_id")


def keep_date_ranges(transactions: DataFrame) -> DataFrame:
    """Preserve the existing range partitioning of transactions that were built ``by_date``."""
    return transactions


def publish_transactions(
    transactions: DataFrame,
    warehouse: Warehouse,
    partitioner: Transform = into_date_ranges,
) -> DataFrame:
    """Replace the ``transactions`` table and return the published table.

    The table is partitioned by month, and each file covers a short date range. Within a file, the
    sort order lets Parquet statistics skip data by status, country and product, while
    dictionaries or Bloom filters skip data by invoice and customer.
    """
    sorted_df = partitioner(transactions).sortWithinPartitions(*_SORT_ORDER)
    return warehouse.publish(
        "transactions", sorted_df, [_MONTH_COLUMN], **_BLOOM_FILTER_OPTIONS
    )


def filter_by_date_range(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter stored transactions to an inclusive date range, pruning partitions by month."""
    month_range = f"'{start_date.isoformat()[:7]}' AND '{end_date.isoformat()[:7]}'"
    time_range = f"TIMESTAMP_NTZ '{start_date} 00:00:00' AND TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"
    return transactions.filter(
        f"{_MONTH_COLUMN} BETWEEN {month_range} AND invoice_date BETWEEN {time_range}"
    )
