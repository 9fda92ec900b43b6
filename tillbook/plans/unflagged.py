"""Data quality issues in the raw lines that the eight quality flags miss or do not explain."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null
from tillbook.functions.text import trim_whitespace
from tillbook.plans.cleaning import (
    read_raw_lines,
    read_report_lines,
    rename_columns,
    standardize,
)

_PARSED_FIELDS = ("quantity", "unit_price", "invoice_date")
_CELL_PATTERN = "regexp_replace(regexp_replace(cell, '[A-Za-z]+', 'a'), '[0-9]', '9')"

# Fields that should be consistent across all lines of an invoice. Missing values are ignored.
_HEADER_FIELDS = {
    "customer_id": f"nullif({m.KNOWN_CUSTOMER}, '')",
    "country": "nullif(country, '')",
    "invoice_day": "CAST(invoice_date AS date)",
}


def profile_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Count values that fail to parse, by column and pattern, with the first example of each.

    In the ``shape`` pattern, ``9`` is a digit and ``a`` is a sequence of ASCII letters, so ``2,55``
    and ``3,10`` are grouped together. Null and blank values are treated as missing and excluded.
    """
    text_exprs = {
        f"{name}_text": trim_whitespace(f"CAST({name} AS string)")
        for name in _PARSED_FIELDS
    }
    lines_df = standardize(derive(rename_columns(raw_df), **text_exprs))
    stack_args = [
        f"{to_sql_literals(name)}, if({name} IS NULL, {name}_text, NULL)"
        for name in _PARSED_FIELDS
    ]
    cells_df = lines_df.selectExpr(
        "src_pos",
        "source_file",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, cell)",
    )
    return summarize(
        derive(cells_df.filter("cell != ''"), shape=_CELL_PATTERN),
        "column_name",
        "shape",
        cell_count=m.LINE_COUNT,
        first_src_pos="min(src_pos)",
        first_source_file="min_by(source_file, src_pos)",
        example="min_by(cell, src_pos)",
    )


def find_header_conflicts(transactions_df: DataFrame) -> DataFrame:
    """Return one row per invoice and conflicting header field, with its min and max values.

    Only two values per field are retained, regardless of how many lines an invoice has. Lines
    without an invoice number are excluded.
    """
    invoices_df = summarize(
        transactions_df.filter("invoice_no != ''"),
        "invoice_no",
        transaction_lines=m.LINE_COUNT,
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
        **{f"min_{name}": f"min({expr})" for name, expr in _HEADER_FIELDS.items()},
        **{f"max_{name}": f"max({expr})" for name, expr in _HEADER_FIELDS.items()},
    )
    stack_args = [
        f"{to_sql_literals(name)}, string(min_{name}), string(max_{name})"
        for name in _HEADER_FIELDS
    ]
    return invoices_df.selectExpr(
        "invoice_no",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, lowest, highest)",
        "transaction_lines",
        "completed_sales_amount",
    ).filter("lowest != highest")


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable quantity, price and date formats, with the first occurrence of each."""
    return profile_unparseable_values(read_raw_lines(spark, data_dir))


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices that span multiple customers, countries or days and are counted under each."""
    return cast_decimals_to_double(
        find_header_conflicts(read_report_lines(spark, data_dir))
    )
