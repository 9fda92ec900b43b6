"""Product demand reports: year-over-year sales comparison and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null
from tillbook.functions.periods import month_label
from tillbook.operators.joins import attach_scalar_columns, lookup, union_all
from tillbook.operators.portions import (
    aggregate_partitioned,
    override_shuffle_partitions,
    estimate_task_count,
)
from tillbook.operators.sieve import might_contain
from tillbook.plans.cleaning import read_clean_lines, read_report_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

MIN_INVOICES = 5

_SALE_COLUMNS = (
    "transaction_status",
    "stock_code",
    "invoice_date",
    "quantity",
    "completed_sales_amount",
)
_PRODUCT_MONTH_KEY = ("month", "stock_code")
# Baskets above this size are salted to spread pair generation across tasks.
_CODES_PER_SLICE = 256
_PAIRS_PER_TASK = 1_500_000


def _volume_effect() -> str:
    """Return SQL for prior sales times the relative change in units, computed exactly and rounded half-up."""
    units_delta = "CAST((units - prior_units) * 1000 AS decimal(18,0))"
    numerator = f"CAST(prior_sales * 1000 AS decimal(38,0)) * {units_delta}"
    denominator = "CAST(prior_units * 1000 AS decimal(18,0))"
    thousandths = f"({numerator} - {numerator} % {denominator}) / {denominator}"
    return cents(f"CAST({thousandths} AS decimal(32,0)) * 0.001")


def _monthly_totals(sold: DataFrame) -> DataFrame:
    return summarize(
        sold, *_PRODUCT_MONTH_KEY, units="sum(quantity)", sales=cents(m.COMPLETED_SALES)
    )


def compare_year_over_year(lines: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year monthly sales change into volume, price and range effects.

    For a product sold in both months, the volume effect is the change in units at the prior price
    and the price effect is the remainder. Otherwise, the whole change is the range effect.
    """
    sales = lines.filter(f"{m.IS_COMPLETED} AND quantity > 0").dropna(
        subset=_SALE_COLUMNS[2:]
    )
    month_expr = "make_date(year(invoice_date), month(invoice_date), 1)"
    sales_with_month = materialize(
        derive(sales, month=month_expr).select(*_PRODUCT_MONTH_KEY, *_SALE_COLUMNS[3:])
    )
    totals = materialize(
        aggregate_partitioned(sales_with_month, _PRODUCT_MONTH_KEY, _monthly_totals)
    )
    prior_totals = totals.selectExpr(
        "add_months(month, 12) AS month",
        "stock_code",
        "units prior_units",
        "sales prior_sales",
    )
    comparable_months = (
        totals.select("month")
        .distinct()
        .intersect(prior_totals.select("month").distinct())
    )
    metric_columns = ("prior_units", "units", "prior_sales", "sales")
    num_partitions = estimate_task_count(lines.sparkSession, 2 * totals.count())
    grouped = (
        union_all(totals, prior_totals)
        .repartition(num_partitions, *_PRODUCT_MONTH_KEY)
        .groupBy(*_PRODUCT_MONTH_KEY)
    )
    aligned_totals = grouped.agg(
        *to_aliased_columns(
            **{name: zero_if_null(f"max({name})") for name in metric_columns}
        )
    )
    comparison = attach_scalar_columns(
        aligned_totals, comparable_months.selectExpr("collect_set(month) AS months")
    )
    sold_in_both_years = "units > 0 AND prior_units > 0"
    with_volume_effect = derive(
        comparison.filter("array_contains(months, month)"),
        volume_effect=f"if({sold_in_both_years}, {_volume_effect()}, 0)",
    )
    return with_volume_effect.selectExpr(
        *(
            f"{month_label('month')} AS invoice_year_month",
            "stock_code",
            *metric_columns,
            "volume_effect",
        ),
        f"if({sold_in_both_years}, sales - prior_sales - volume_effect, 0) AS price_effect",
        f"if({sold_in_both_years}, 0, sales - prior_sales) AS range_effect",
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the invoices containing each product pair, given ``(invoice_no, stock_code)`` rows."""
    slice_counts = items.groupBy("invoice_no").agg(
        *to_aliased_columns(slices=f"ceil(count(*) / {_CODES_PER_SLICE})")
    )
    items_with_slices = lookup(
        items, slice_counts.filter("slices > 1"), ["invoice_no"]
    ).fillna({"slices": 1})
    salted_items = items_with_slices.selectExpr(
        "invoice_no",
        "pmod(xxhash64(stock_code), slices) AS slice",
        "stock_code AS stock_code_a",
    )
    replicated_items = items_with_slices.selectExpr(
        "invoice_no",
        "explode(sequence(0L, slices - 1)) AS slice",
        "stock_code AS stock_code_b",
    )
    # Force a sort-merge join: a broadcast join would generate all pairs in the few scan tasks.
    joined = salted_items.hint("merge").join(replicated_items, ["invoice_no", "slice"])
    pairs = joined.filter("stock_code_a < stock_code_b")
    return pairs.groupBy("stock_code_a", "stock_code_b").agg(
        *to_aliased_columns(pair_invoices="count(*)")
    )


def _count_candidate_pairs(
    items: DataFrame, large_basket_products: DataFrame, min_invoices: int
) -> DataFrame:
    """Materialize counts for pairs that reach ``min_invoices`` or may have both codes in ``large_basket_products``.

    Pairs far outnumber items, so the shuffle partition count is based on the estimated pair count.
    """
    spark = items.sparkSession
    basket_sizes = items.groupBy("invoice_no").count()
    [estimated_pairs] = basket_sizes.selectExpr(
        "coalesce(sum(double(count) * (count + 1) / 2), 0)"
    ).first()
    might_contain_a, might_contain_b = (
        might_contain(
            large_basket_products,
            "xxhash64(stock_code)",
            f"xxhash64(stock_code_{side})",
        )
        for side in "ab"
    )
    is_candidate = (
        col("pair_invoices") >= min_invoices
    ) | might_contain_a & might_contain_b
    pairs = _count_pairs(items).filter(is_candidate)
    with override_shuffle_partitions(
        spark, estimate_task_count(spark, int(estimated_pairs), _PAIRS_PER_TASK)
    ):
        return materialize(pairs)


def find_product_pairs(lines: DataFrame, min_invoices: int = MIN_INVOICES) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_invoices`` invoices, with confidence and lift.

    Products below this minimum support are pruned before pair generation. The largest
    ``min_invoices - 1`` baskets are also skipped, since any qualifying pair must occur in at least
    one other basket. Their co-occurrences are added back to the counts afterwards.
    """
    sales = materialize(
        lines.filter(m.IS_COMPLETED).select("invoice_no", "stock_code").dropna()
    )
    items = materialize(
        aggregate_partitioned(
            sales, ["invoice_no"], lambda partition: partition.distinct()
        )
    )
    basket_sizes = items.groupBy("invoice_no").count()
    largest_baskets = (
        basket_sizes.orderBy(desc("count")).limit(max(min_invoices - 1, 0)).collect()
    )
    is_large_basket = (
        f"invoice_no IN ({to_sql_literals(*(row[0] for row in largest_baskets))})"
        if largest_baskets
        else "false"
    )
    support_aggs = to_aliased_columns(
        invoices="count(*)",
        large=f"collect_set(if({is_large_basket}, invoice_no, NULL))",
    )
    products = items.groupBy("stock_code").agg(*support_aggs)
    frequent_products = materialize(products.filter(f"invoices >= {min_invoices}"))
    candidate_items = lookup(
        items.filter(f"NOT {is_large_basket}"),
        frequent_products,
        ["stock_code"],
        "semi",
    )
    pairs = _count_candidate_pairs(
        materialize(candidate_items),
        frequent_products.filter("size(large) > 0"),
        min_invoices,
    )
    for side in "ab":
        product_stats = frequent_products.toDF(
            *(f"{column}_{side}" for column in frequent_products.columns)
        )
        pairs = lookup(pairs, product_stats, [f"stock_code_{side}"], "inner")
        pairs = pairs.filter(f"pair_invoices + size(large_{side}) >= {min_invoices}")
    pair_counts = derive(
        pairs, pair_invoices="pair_invoices + size(array_intersect(large_a, large_b))"
    )
    frequent_pairs = pair_counts.filter(f"pair_invoices >= {min_invoices}")
    return attach_scalar_columns(
        frequent_pairs, basket_sizes.selectExpr("double(count(*)) AS baskets")
    ).selectExpr(
        *("stock_code_a", "stock_code_b", "pair_invoices", "invoices_a", "invoices_b"),
        "pair_invoices / invoices_a AS confidence_a_to_b",
        "pair_invoices / invoices_b AS confidence_b_to_a",
        "baskets * pair_invoices / (double(invoices_a) * invoices_b) AS lift",
    )


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year monthly sales per product, with volume, price and range effects."""
    yearly_tables = read_clean_lines(spark, data_dir), read_table(
        spark, data_dir, "archive_transactions"
    )
    return cast_decimals_to_double(
        compare_year_over_year(
            union_all(*(lines.select(*_SALE_COLUMNS) for lines in yearly_tables))
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_invoices: int = MIN_INVOICES
) -> DataFrame:
    """Report product pairs frequently bought on the same invoice, with confidence and lift."""
    return find_product_pairs(read_report_lines(spark, data_dir), min_invoices)
