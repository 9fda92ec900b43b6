"""Streaming jobs that maintain aggregate tables by month, hour and customer."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions import measures as m
from tillbook.functions.columns import derive
from tillbook.functions.measures import count_lines_where, summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null
from tillbook.operators.joins import union_all
from tillbook.operators.lanes import position_salt
from tillbook.plans.cleaning import clean_lines
from tillbook.plans.kpis import monthly_kpis
from tillbook.plans.masters import customer_country_totals, customers_from_totals
from tillbook.streaming.running import (
    MONTH_PARTITION_EXPR,
    Pace,
    StreamJob,
    build_update_writer,
)

_MONTH_COLUMN = "invoice_year_month"
_HOUR_TO_MONTH_PARTITION_EXPR = "100 * year(hour_start) + month(hour_start)"
_CUSTOMER_PARTITION_EXPR = "pmod(xxhash64(customer_id), 32)"


def compute_running_monthly_kpis(lines_df: DataFrame) -> DataFrame:
    """Compute the monthly KPIs without distinct counts, which streaming does not support.

    Each invoice instead adds one marker row per month, when it is first seen. Markers are first
    deduplicated on a key salted by source position, so a huge invoice does not skew one task.
    """
    invoice_keys = [_MONTH_COLUMN, "invoice_no"]
    invoice_markers_df = (
        lines_df.filter(f"{m.IS_COMPLETED} AND invoice_no IS NOT NULL")
        .selectExpr(*invoice_keys, f"{position_salt('src_pos')} AS lane")
        .dropDuplicates()
        .select(*invoice_keys)
        .dropDuplicates()
    )
    amounts_df = lines_df.selectExpr(
        *(
            _MONTH_COLUMN,
            "transaction_status",
            "completed_sales_amount",
            "cancelled_amount",
        ),
        "1L AS line_count",
    )
    return monthly_kpis(
        union_all(amounts_df, invoice_markers_df), invoices="count(invoice_no)"
    )


def hourly_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate line counts, quality issues and amounts by invoice hour, skipping undated lines."""
    hour_expr = "make_timestamp_ntz(invoice_year, invoice_month, invoice_day, invoice_hour, 0, 0)"
    return summarize(
        derive(lines_df.filter("invoice_date IS NOT NULL"), hour_start=hour_expr),
        "hour_start",
        transaction_lines=m.LINE_COUNT,
        data_issue_rows=count_lines_where(m.IS_DATA_ISSUE),
        missing_customer_id_rows=count_lines_where(m.LACKS_CUSTOMER),
        late_rows=count_lines_where(m.IS_LATE),
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
        cancelled_amount=cents(zero_if_null(m.CANCELLED_AMOUNT)),
    )


def undated_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw lines whose date cannot be parsed, with their original values."""
    with_original_df = derive(
        raw_df, delivered=f"struct({', '.join(schemas.INVOICE_LINES)})"
    )
    return (
        clean_lines(with_original_df)
        .filter("is_invalid_invoice_date")
        .select("delivered.*")
    )


def stream_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the monthly KPI table as lines arrive, including late data for past months."""
    job = StreamJob(spark, data_dir, output, pace, database)
    table_name = "live_monthly_kpis"
    monthly_df = cast_decimals_to_double(
        compute_running_monthly_kpis(clean_lines(job.raw))
    )
    job.run(
        {
            table_name: job.upserting(
                table_name, monthly_df, [_MONTH_COLUMN], MONTH_PARTITION_EXPR
            )
        }
    )
    return job.final_table(table_name, monthly_df).orderBy(_MONTH_COLUMN)


def stream_hourly_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain sales and data quality metrics per invoice hour, and quarantine undated lines."""
    job = StreamJob(spark, data_dir, output, pace, database)
    table_name = "live_hourly_totals"
    hourly_df = cast_decimals_to_double(hourly_totals(clean_lines(job.raw)))
    quarantine_writer = undated_lines(job.raw).writeStream.format("parquet")
    writers = {
        table_name: job.upserting(
            table_name, hourly_df, ["hour_start"], _HOUR_TO_MONTH_PARTITION_EXPR
        ),
        "undated_lines": quarantine_writer.option(
            "path", f"{job.output}/undated_lines"
        ),
    }
    job.run(writers)
    return job.final_table(table_name, hourly_df)


def stream_customer_master(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the customer table by upserting customers as their lines arrive.

    Any line can change a customer's primary country, so exact totals are kept per customer and
    country, and each micro-batch recomputes the affected customers from those totals.
    """
    job = StreamJob(spark, data_dir, output, pace, database)
    table_name = "live_customers"
    totals_df = customer_country_totals(clean_lines(job.raw))
    key = "customer_id"

    def upsert_customers(updates_df: DataFrame) -> None:
        upsert = job.warehouse.upsert
        merged_df = upsert(
            "live_customer_countries",
            updates_df,
            [key, "country"],
            _CUSTOMER_PARTITION_EXPR,
        )
        affected_df = merged_df.join(updates_df, key, "semi")
        upsert(
            table_name,
            cast_decimals_to_double(customers_from_totals(affected_df)),
            [key],
            _CUSTOMER_PARTITION_EXPR,
        )

    job.run({table_name: build_update_writer(totals_df, upsert_customers)})
    return job.final_table(
        table_name, cast_decimals_to_double(customers_from_totals(totals_df))
    )
