"""Build the product and customer master tables and merge them with those of an earlier year."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import count_lines_where, most_frequent, summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null, ratio
from tillbook.operators.joins import lookup
from tillbook.plans.cleaning import read_report_lines


def build_products(transactions: DataFrame) -> DataFrame:
    """Aggregate lines of all statuses to one row per stock code. The price range includes invalid prices."""
    description_totals = summarize(
        transactions.filter("stock_code IS NOT NULL"),
        "stock_code",
        "description",
        line_count=m.LINE_COUNT,
        completed_lines=count_lines_where(m.IS_COMPLETED),
        priced_lines=count_lines_where("unit_price IS NOT NULL"),
        price_sum="sum(unit_price * line_count)",
        lowest_price="min(unit_price)",
        highest_price="max(unit_price)",
    )
    return summarize(
        description_totals,
        "stock_code",
        product_description=most_frequent("description"),
        product_category=to_sql_literals(labels.PRODUCT_CATEGORY),
        avg_unit_price=ratio("sum(price_sum)", "sum(priced_lines)"),
        min_unit_price=cents("min(lowest_price)"),
        max_unit_price=cents("max(highest_price)"),
        transaction_line_count=m.LINE_COUNT,
        completed_line_count="sum(completed_lines)",
    )


def customer_country_totals(transactions: DataFrame) -> DataFrame:
    """Compute totals per known customer and country, unrounded so a stream can update them incrementally."""
    return summarize(
        transactions.filter(m.HAS_CUSTOMER),
        "customer_id",
        "country",
        first_invoice_date="min(invoice_date)",
        last_invoice_date="max(invoice_date)",
        line_count=m.LINE_COUNT,
        completed_sales_amount=m.COMPLETED_SALES,
        cancelled_amount=m.CANCELLED_AMOUNT,
    )


def customers_from_totals(totals: DataFrame) -> DataFrame:
    """Build the customer table from the output of ``customer_country_totals``."""
    return summarize(
        totals,
        "customer_id",
        country=f"coalesce({most_frequent('country')}, {to_sql_literals(labels.UNKNOWN_DESCRIPTION)})",
        first_invoice_date="min(first_invoice_date)",
        last_invoice_date="max(last_invoice_date)",
        transaction_line_count=m.LINE_COUNT,
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
        cancelled_amount=cents(zero_if_null(m.CANCELLED_AMOUNT)),
    )


def build_customers(transactions: DataFrame) -> DataFrame:
    """Aggregate lines of all statuses to one row per known customer."""
    return customers_from_totals(customer_country_totals(transactions))


class KeyValidationResult(NamedTuple):
    """Rows of a manually edited master table, split by whether their key is non-null and unique."""

    usable: DataFrame
    quarantined: DataFrame


def validate_keys(master: DataFrame, key: str) -> KeyValidationResult:
    """Drop exact duplicates, then quarantine rows with a null or conflicting key."""
    deduplicated = master.distinct()
    conflicts = (
        deduplicated.groupBy(key)
        .agg(*to_aliased_columns(_versions="count(*)"))
        .filter("_versions > 1")
    )
    reason_expr = (
        f"if({key} IS NULL, 'null key', if(_versions > 1, 'conflicting key', NULL))"
    )
    flagged = derive(lookup(deduplicated, conflicts, [key]), reason=reason_expr).drop(
        "_versions"
    )
    return KeyValidationResult(
        usable=flagged.filter("reason IS NULL").drop("reason"),
        quarantined=flagged.filter("reason IS NOT NULL"),
    )


def _upsert(
    old: DataFrame,
    new: DataFrame,
    key: str,
    update_exprs: dict[str, str],
    **extra_columns: str,
) -> DataFrame:
    """Upsert ``new`` into ``old`` on a unique key. Matched rows use ``update_exprs``, defaulting to the new value."""
    only_in_old = f"new.{key} IS NULL"
    only_in_new = f"old.{key} IS NULL"
    merge_exprs = {
        name: f"CASE WHEN {only_in_old} THEN old.{name} WHEN {only_in_new} THEN new.{name} "
        f"ELSE {update_exprs.get(name, f'new.{name}')} END"
        for name in new.columns
    }
    change_type_expr = f"CASE WHEN {only_in_old} THEN 'kept' WHEN {only_in_new} THEN 'inserted' ELSE 'updated' END"
    joined = old.alias("old").join(new.alias("new"), key, "full")
    return joined.select(
        *to_aliased_columns(
            **merge_exprs, change_type=change_type_expr, **extra_columns
        )
    )


def merge_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert customers, extending date ranges, summing lifetime totals and taking the new country."""
    additive_columns = (
        "transaction_line_count",
        "completed_sales_amount",
        "cancelled_amount",
    )
    update_exprs = {
        "first_invoice_date": "least(old.first_invoice_date, new.first_invoice_date)",
        "last_invoice_date": "greatest(old.last_invoice_date, new.last_invoice_date)",
        **{
            name: f"{zero_if_null(f'old.{name}')} + {zero_if_null(f'new.{name}')}"
            for name in additive_columns
        },
    }
    return _upsert(old, new.select(*schemas.CUSTOMERS), "customer_id", update_exprs)


def merge_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert products, preserving the manually maintained category and recording description changes."""
    description_changed = "old.product_description != new.product_description"
    return _upsert(
        old,
        new.select(*schemas.PRODUCTS),
        "stock_code",
        {"product_category": "coalesce(old.product_category, new.product_category)"},
        previous_description=f"if({description_changed}, old.product_description, NULL)",
    )


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table: most frequent description, price range and line counts per stock code."""
    return cast_decimals_to_double(build_products(read_report_lines(spark, data_dir)))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table: most frequent country, invoice date range, line count and amounts."""
    return cast_decimals_to_double(build_customers(read_report_lines(spark, data_dir)))
