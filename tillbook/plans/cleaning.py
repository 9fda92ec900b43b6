"""Clean raw invoice lines into typed, flagged and classified transactions.

Invalid lines are flagged and never dropped, so every report can account for what it excludes. Each
step passes through any extra columns, such as ``source_file``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import IS_CANCELLED, IS_COMPLETED, LACKS_CUSTOMER
from tillbook.functions.parsing import parse_decimal, parse_flag, parse_timestamp
from tillbook.functions.periods import month_label
from tillbook.functions.text import (
    description_or_unknown,
    normalize_customer_id,
    trim_whitespace,
)
from tillbook.operators.lanes import count_duplicates, add_row_numbers
from tillbook.operators.portions import (
    PartitionPlan,
    Transform,
    aggregate_partitioned,
    plan_partitions,
    build_partitioned_report,
)
from tillbook.sources.tables import find_warehouse, read_table, spread

# Quality flags that can be computed from a single row.
LINE_FLAGS = {
    "is_cancelled_invoice": f"startswith(invoice_no, {to_sql_literals(labels.CANCELLATION_PREFIX)})",
    "is_negative_quantity": "quantity < 0",
    "is_zero_quantity": "quantity = 0",
    "is_missing_description": f"description = {to_sql_literals(labels.UNKNOWN_DESCRIPTION)}",
    "is_missing_customer_id": LACKS_CUSTOMER,
    "is_invalid_invoice_date": "invoice_date IS NULL",
    "is_zero_or_negative_unit_price": "unit_price IS NULL OR unit_price <= 0",
}

CALENDAR_COLUMNS = {
    "invoice_year": "year(invoice_date)",
    "invoice_month": "month(invoice_date)",
    "invoice_day": "day(invoice_date)",
    "invoice_hour": "hour(invoice_date)",
    "invoice_year_month": month_label("invoice_date"),
}

# Cancellations take precedence over data issues. Duplicates and lines with a missing customer or
# description still count as sales.
STATUS_EXPR = f"""CASE
    WHEN is_cancelled_invoice OR is_negative_quantity THEN {to_sql_literals(labels.CANCELLED)}
    WHEN is_zero_quantity OR is_zero_or_negative_unit_price OR is_invalid_invoice_date
    THEN {to_sql_literals(labels.DATA_ISSUE)}
    ELSE {to_sql_literals(labels.COMPLETED)}
END"""

# 16-byte hash of a line's eight cleaned fields, used where the fields would take too much space.
LINE_DIGEST = (
    f"unhex(left(sha2(to_json(struct({', '.join(schemas.LINE_COLUMNS)})), 256), 32))"
)


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename the eight source columns to their standard names, matching case-insensitively."""
    column_mapping = dict(zip(schemas.RAW_COLUMNS, schemas.LINE_COLUMNS))
    return raw.toDF(*(column_mapping.get(name.lower(), name) for name in raw.columns))


def standardize(raw: DataFrame) -> DataFrame:
    """Rename, trim and cast the eight source columns, and add ``has_customer_id``.

    The three parsed values come from a one-row generator, which blocks predicate pushdown.
    A filter on status therefore reuses them instead of parsing again at every reference.
    """
    trimmed = derive(
        rename_columns(raw),
        has_customer_id="customer_id IS NOT NULL",
        **{
            name: trim_whitespace(f"CAST({name} AS string)")
            for name in schemas.LINE_COLUMNS
        },
    )
    return trimmed.selectExpr(
        "* EXCEPT (description, customer_id, quantity, unit_price, invoice_date)",
        f"{description_or_unknown('description')} AS description",
        f"{normalize_customer_id('customer_id')} AS customer_id",
        f"""stack(1,
            {parse_decimal("quantity", schemas.QUANTITY_TYPE)},
            {parse_decimal("unit_price", schemas.PRICE_TYPE)},
            {parse_timestamp("invoice_date")}
        ) AS (quantity, unit_price, invoice_date)""",
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add line flags, calendar fields, status and amounts to standardized lines.

    A row with a ``line_count`` represents that many identical lines and gets their total amounts.
    """
    is_aggregated = "line_count" in lines.columns
    quantity_expr = (
        "CAST(quantity * line_count AS decimal(23,3))" if is_aggregated else "quantity"
    )
    flagged = derive(
        lines,
        line_revenue=f"{quantity_expr} * unit_price",
        **CALENDAR_COLUMNS,
        **{flag: f"coalesce({rule}, false)" for flag, rule in LINE_FLAGS.items()},
    )
    return derive(
        derive(flagged, transaction_status=STATUS_EXPR),
        completed_sales_amount=f"if({IS_COMPLETED}, line_revenue, 0)",
        cancelled_amount=f"if({IS_CANCELLED}, abs(line_revenue), 0)",
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps. Requires no shuffle, so it is suitable for streaming."""
    return classify(standardize(raw))


def add_raw_row_id(
    lines: DataFrame,
    partition_plan: PartitionPlan = PartitionPlan(),
    placed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``raw_row_id``, numbered from 1 to N in ``src_pos`` order."""
    return add_row_numbers(lines, "src_pos", "raw_row_id", partition_plan, placed_like)


def flag_duplicates(
    lines: DataFrame,
    partition_plan: PartitionPlan | None = None,
    range_column: str | None = None,
) -> DataFrame:
    """Add ``copies`` and ``is_duplicate_row`` to standardized lines, flagging every occurrence."""
    with_counts = count_duplicates(
        lines, schemas.LINE_COLUMNS, "src_pos", partition_plan, range_column
    )
    return with_counts.withColumnRenamed("has_copy", "is_duplicate_row")


def build_transactions(raw: DataFrame, *kept: str, by_date: bool = False) -> DataFrame:
    """Build the transactions table: one 27-column row per raw line, plus any ``kept`` raw columns.

    Duplicates share a date, so ``by_date`` detects them within invoice date ranges. This colocates
    each invoice's lines, so they compress well and can be written without another shuffle.
    """
    partition_plan = plan_partitions(raw, schemas.LINE_COLUMNS, standardize)
    numbered = add_raw_row_id(standardize(spread(raw)), partition_plan, placed_like=raw)
    flagged = flag_duplicates(
        numbered, partition_plan, "invoice_date" if by_date else None
    )
    return classify(flagged).select(*schemas.TRANSACTIONS, *kept)


def _count_lines(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(*schemas.LINE_COLUMNS).agg(
        *to_aliased_columns(line_count="count(*)")
    )
    return derive(line_counts, is_duplicate_row="line_count > 1")


def collapse_duplicates(lines: DataFrame) -> DataFrame:
    """Collapse each group of identical cleaned lines into one row with a ``line_count``.

    Intended for reports that need the duplicate flag but not individual lines. It takes one
    shuffle, and skewed groups are reduced by map-side aggregation first.
    """
    return classify(aggregate_partitioned(lines, schemas.LINE_COLUMNS, _count_lines))


def tally_lines(raw: DataFrame) -> DataFrame:
    """Standardize raw lines and aggregate them as in ``collapse_duplicates``."""
    return classify(
        aggregate_partitioned(raw, schemas.LINE_COLUMNS, _count_lines, standardize)
    )


def with_boolean_flags(stored: DataFrame) -> DataFrame:
    """Parse the flag columns of stored transactions as booleans, whatever their representation."""
    flags = [field for field in stored.schema if field.name in schemas.FLAG_COLUMNS]
    return derive(
        stored, **{flag.name: parse_flag(flag.name, flag.dataType) for flag in flags}
    )


def as_reported(stored: DataFrame) -> DataFrame:
    """Parse stored flags for reporting and recompute the missing-customer flag from the id."""
    return derive(
        with_boolean_flags(stored),
        is_missing_customer_id=f"coalesce({LACKS_CUSTOMER}, false)",
    )


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw invoice lines, partitioned so that parsing can use all cores."""
    return spread(read_table(spark, data_dir, "invoice_lines"))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw invoice lines and apply ``clean_lines``."""
    return clean_lines(read_raw_lines(spark, data_dir))


def read_report_lines(
    spark: SparkSession, data_dir: str, flagged: bool = False
) -> DataFrame:
    """Read report input: published transactions if available, otherwise cleaned raw lines.

    Raw lines get a duplicate flag only if ``flagged``, and are then aggregated by ``tally_lines``.
    """
    if warehouse := find_warehouse(spark, data_dir):
        return as_reported(warehouse.table("transactions"))
    return (tally_lines if flagged else clean_lines)(read_raw_lines(spark, data_dir))


def read_flagged_report(
    spark: SparkSession, data_dir: str, report: Transform
) -> DataFrame:
    """Run ``report`` on ``read_report_lines`` with duplicate flags. Row order is not guaranteed."""
    if warehouse := find_warehouse(spark, data_dir):
        return report(as_reported(warehouse.table("transactions")))
    return build_partitioned_report(
        read_raw_lines(spark, data_dir), report, tally_lines
    )


def read_by_invoice(
    spark: SparkSession, data_dir: str, aggregate: Transform
) -> DataFrame:
    """Run a per-invoice aggregation on ``read_report_lines``, colocating each invoice's lines."""
    if warehouse := find_warehouse(spark, data_dir):
        stored = warehouse.table("transactions")
        prepare = as_reported
    else:
        stored = read_raw_lines(spark, data_dir)
        prepare = clean_lines
    return aggregate_partitioned(stored, ["invoice_no"], aggregate, prepare)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw invoice line as a typed, flagged and classified transaction."""
    return build_transactions(read_table(spark, data_dir, "invoice_lines"))


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row id to its source position and file for lineage tracking."""
    numbered = add_raw_row_id(read_table(spark, data_dir, "invoice_lines"))
    return numbered.select("src_pos", "raw_row_id", "source_file")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's trimmed identifiers and text, with placeholders for missing values."""
    text_columns = (
        "invoice_no",
        "stock_code",
        "description",
        "customer_id",
        "has_customer_id",
        "country",
    )
    return standardize(read_raw_lines(spark, data_dir)).select("src_pos", *text_columns)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quantity, price, date and calendar fields, or null where parsing fails."""
    return read_clean_lines(spark, data_dir).select(
        "src_pos", "quantity", "unit_price", "invoice_date", *CALENDAR_COLUMNS
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven row-level quality flags for each line."""
    return read_clean_lines(spark, data_dir).select("src_pos", *LINE_FLAGS)


def duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's occurrence count and duplicate flag, based on its eight cleaned fields."""
    flagged = flag_duplicates(standardize(read_raw_lines(spark, data_dir)))
    return flagged.select("src_pos", "copies", "is_duplicate_row")


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's status and revenue, split into completed sales and cancelled amount."""
    amount_columns = ("line_revenue", "completed_sales_amount", "cancelled_amount")
    return read_clean_lines(spark, data_dir).select(
        "src_pos", "transaction_status", *amount_columns
    )
