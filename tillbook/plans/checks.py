"""Data quality rules for cleaned tables, and queries that list their violations.

Stored values are checked as is: no trimming, case normalization or deduplication is applied.
The validation suite counts violations of these same rules.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import IS_CANCELLED, IS_COMPLETED
from tillbook.functions.money import TOLERANCE
from tillbook.functions.parsing import parse_flag
from tillbook.operators.joins import lookup, union_all
from tillbook.plans.cleaning import (
    CALENDAR_COLUMNS,
    LINE_FLAGS,
    classify,
    with_boolean_flags,
)
from tillbook.sources.tables import read_table, read_tables


class RowCheck(NamedTuple):
    """A row-level check on one column, with SQL for its expected value and failure condition."""

    rule: str
    column: str
    expected: str
    fails: str


def _tolerance_check(rule: str, column: str, expected: str) -> RowCheck:
    return RowCheck(rule, column, expected, f"abs({column} - {expected}) > {TOLERANCE}")


def _non_negative_check(column: str) -> RowCheck:
    return RowCheck("non_negative", column, "0", f"{column} < 0")


def _missing_flag_check(
    rule: str, flag: str, column: str, placeholder: str
) -> RowCheck:
    expected = f"({column} <=> {to_sql_literals(placeholder)})"
    return RowCheck(rule, flag, expected, f"{flag} != {expected}")


# A check does not fail if either operand is null.
AMOUNT_CHECKS = (
    _tolerance_check("line_revenue", "line_revenue", "quantity * unit_price"),
    _tolerance_check(
        "completed_amount",
        "completed_sales_amount",
        f"if({IS_COMPLETED}, line_revenue, 0)",
    ),
    _tolerance_check(
        "cancelled_amount",
        "cancelled_amount",
        f"if({IS_CANCELLED}, abs(line_revenue), 0)",
    ),
    _non_negative_check("completed_sales_amount"),
    _non_negative_check("cancelled_amount"),
)

FLAG_CHECKS = (
    _missing_flag_check(
        "customer_flag",
        "is_missing_customer_id",
        "customer_id",
        labels.UNKNOWN_CUSTOMER,
    ),
    _missing_flag_check(
        "description_flag",
        "is_missing_description",
        "description",
        labels.UNKNOWN_DESCRIPTION,
    ),
)

HAS_UNKNOWN_STATUS = f"transaction_status NOT IN ({to_sql_literals(*labels.STATUSES)})"


def _find_failures(
    df: DataFrame, detail_exprs: dict[RowCheck, str], *columns: str
) -> DataFrame:
    """Return one row per failed check, with the row id, rule name and detail columns."""
    stack_args = ", ".join(
        f"{check.fails}, {to_sql_literals(check.rule)}, {sql}"
        for check, sql in detail_exprs.items()
    )
    stack_expr = f"stack({len(detail_exprs)}, {stack_args}) AS (_failed, rule, {', '.join(columns)})"
    invalid_rows = df.filter(" OR ".join(check.fails for check in detail_exprs))
    return (
        invalid_rows.selectExpr("raw_row_id", stack_expr)
        .filter("_failed")
        .drop("_failed")
    )


def find_amount_failures(transactions: DataFrame) -> DataFrame:
    """Return one row per failed amount check, with the expected and actual values."""
    detail_exprs = {
        check: f"{to_sql_literals(check.column)}, CAST({check.expected} AS {schemas.AMOUNT_TYPE}), "
        f"CAST({check.column} AS {schemas.AMOUNT_TYPE})"
        for check in AMOUNT_CHECKS
    }
    return _find_failures(
        transactions, detail_exprs, "column_name", "expected", "actual"
    )


def find_flag_failures(transactions: DataFrame) -> DataFrame:
    """Return one row per missing-value flag that contradicts its column, with the stored text."""
    raw_flag_exprs = {
        f"_{check.column}": f"CAST({check.column} AS string)" for check in FLAG_CHECKS
    }
    detail_exprs = {
        check: f"_{check.column}, {check.expected}, {check.column}"
        for check in FLAG_CHECKS
    }
    parsed = with_boolean_flags(derive(transactions, **raw_flag_exprs))
    return _find_failures(parsed, detail_exprs, "stored_flag", "expected", "actual")


def find_derived_column_failures(transactions: DataFrame) -> DataFrame:
    """Recompute status, calendar fields and flags from the eight fields and list each mismatch."""
    derived_columns = (
        "transaction_status",
        *CALENDAR_COLUMNS,
        *LINE_FLAGS,
        "is_duplicate_row",
    )
    line_columns = schemas.LINE_COLUMNS
    schema = transactions.schema
    duplicate_counts = (
        transactions.groupBy(*line_columns)
        .agg(*to_aliased_columns(_copies="count(*)"))
        .filter("_copies > 1")
    )
    stored = transactions.selectExpr(
        "raw_row_id", *line_columns, *(f"{c} AS _{c}" for c in derived_columns)
    )
    with_counts = lookup(stored, duplicate_counts, line_columns)
    recomputed = classify(derive(with_counts, is_duplicate_row="_copies IS NOT NULL"))

    def build_stack_args(name: str) -> str:
        stored_expr = (
            parse_flag(f"_{name}", schema[name].dataType)
            if name in schemas.FLAG_COLUMNS
            else f"_{name}"
        )
        return f"{stored_expr} <=> {name}, {to_sql_literals(name)}, string(_{name}), string({name})"

    columns = "_agrees, column_name, stored_value, expected_value"
    stack_expr = f"stack({len(derived_columns)}, {', '.join(map(build_stack_args, derived_columns))}) AS ({columns})"
    return (
        recomputed.selectExpr("raw_row_id", stack_expr)
        .filter("NOT _agrees")
        .drop("_agrees")
    )


def count_unknown_statuses(transactions: DataFrame) -> DataFrame:
    """Count rows per non-null status outside the three allowed values."""
    invalid_rows = transactions.filter(HAS_UNKNOWN_STATUS)
    return invalid_rows.groupBy("transaction_status").agg(
        *to_aliased_columns(row_count="count(*)")
    )


def _count_rows_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *to_aliased_columns(row_count="count(*)", surplus_rows="count(*) - 1")
    )


def find_invalid_row_ids(transactions: DataFrame) -> DataFrame:
    """Return row counts for duplicate and null row ids."""
    return _count_rows_by_key(transactions, "raw_row_id").filter(
        "row_count > 1 OR raw_row_id IS NULL"
    )


def find_duplicate_master_keys(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Return row counts for duplicate keys in each table. Nulls are treated as a single key."""
    keys = union_all(
        products.selectExpr("'products' AS table_name", "stock_code AS key_value"),
        customers.selectExpr("'customers' AS table_name", "customer_id AS key_value"),
    )
    return _count_rows_by_key(keys, "table_name", "key_value").filter("row_count > 1")


def count_flag_spellings(transactions: DataFrame) -> DataFrame:
    """Count rows per flag and raw value, with the boolean each value parses to."""
    flags = [
        field for field in transactions.schema if field.name in schemas.FLAG_COLUMNS
    ]
    stack_args = ", ".join(
        f"{to_sql_literals(flag.name)}, CAST({flag.name} AS string), {parse_flag(flag.name, flag.dataType)}"
        for flag in flags
    )
    unpivoted = transactions.selectExpr(
        f"stack({len(flags)}, {stack_args}) AS (flag, spelling, reads_as)"
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(
        *to_aliased_columns(row_count="count(*)")
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's raw flag values, exposing those like ``yes`` that parse as false."""
    return count_flag_spellings(read_table(spark, data_dir, "archive_transactions"))


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived transaction statuses outside the allowed set. Passes if empty."""
    return count_unknown_statuses(read_table(spark, data_dir, "archive_transactions"))


def check_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate row ids in the archived transactions. Passes if empty."""
    return find_invalid_row_ids(read_table(spark, data_dir, "archive_transactions"))


def check_amount_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived rows whose amounts violate the revenue, status or sign rules."""
    return find_amount_failures(read_table(spark, data_dir, "archive_transactions"))


def check_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived rows with an inconsistent missing-customer or missing-description flag."""
    return find_flag_failures(read_table(spark, data_dir, "archive_transactions"))


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived statuses, calendar fields and flags that differ from recomputed values."""
    return find_derived_column_failures(
        read_table(spark, data_dir, "archive_transactions")
    )


def check_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the archived product and customer tables. Passes if empty."""
    tables = read_tables(spark, data_dir, "archive_products", "archive_customers")
    return find_duplicate_master_keys(*tables)
