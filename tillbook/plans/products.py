"""Cross-row product data checks: unit price outliers and stock code aliases."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.functions.measures import IS_COMPLETED
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.quantiles import exact_quantiles
from tillbook.plans.cleaning import read_clean_lines, read_report_lines
from tillbook.sources.scratch import materialize

OUTLIER_FACTOR = 10

_IS_PRODUCT_SALE = f"{IS_COMPLETED} AND stock_code IS NOT NULL"


def find_price_outliers(lines: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return completed lines priced more than ``factor`` times above or below their product's median."""
    sales = materialize(
        lines.filter(_IS_PRODUCT_SALE).select(
            "src_pos", "invoice_no", "stock_code", "unit_price"
        )
    )
    medians = exact_quantiles(
        sales, ["stock_code"], "unit_price", {"median_unit_price": Fraction(1, 2)}
    )
    direction_expr = f"""CASE
        WHEN unit_price > {factor} * median_unit_price THEN 'high'
        WHEN {factor} * unit_price < median_unit_price THEN 'low'
    END"""
    flagged = derive(lookup(sales, medians, ["stock_code"]), direction=direction_expr)
    return flagged.filter("direction IS NOT NULL")


def group_aliases(transactions: DataFrame) -> DataFrame:
    """Group sold stock codes into connected components linked by shared descriptions.

    Returns each code with its component's minimum code and size. A code is linked only to the
    minimum code of each of its descriptions. This yields the same components as linking every
    pair, with just one edge per code and description.
    """
    code_descriptions = materialize(
        transactions.filter(_IS_PRODUCT_SALE)
        .select("stock_code", "description", "is_missing_description")
        .distinct()
    )
    valid_descriptions = code_descriptions.filter("NOT is_missing_description")
    min_codes = valid_descriptions.groupBy("description").agg(
        *to_aliased_columns(anchor="min(stock_code)")
    )
    edges = lookup(valid_descriptions, min_codes, ["description"]).select(
        "stock_code", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    group_sizes = components.groupBy(*to_aliased_columns(group_code="root")).agg(
        *to_aliased_columns(group_size="count(*) + 1")
    )
    codes_with_root = (
        code_descriptions.select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
    )
    code_groups = codes_with_root.selectExpr(
        "stock_code", "coalesce(root, stock_code) AS group_code"
    )
    return lookup(code_groups, group_sizes, ["group_code"]).fillna({"group_size": 1})


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed lines whose unit price is positive but far from the product's median."""
    return find_price_outliers(read_clean_lines(spark, data_dir))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of stock codes linked directly or transitively by shared descriptions."""
    return group_aliases(read_report_lines(spark, data_dir))
