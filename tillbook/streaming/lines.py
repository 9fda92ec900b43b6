"""Line-level streaming jobs: cleaning and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.columns import to_aliased_columns
from tillbook.plans.cleaning import LINE_DIGEST, clean_lines
from tillbook.session import CONCURRENT_WRITER_CONF, where_unset
from tillbook.streaming.running import MONTH_PARTITION_EXPR, Pace, StreamJob

# The row id and duplicate flag depend on other lines, so they are unavailable in append mode.
_PASSTHROUGH_COLUMNS = [
    name
    for name in schemas.TRANSACTIONS
    if name not in ("raw_row_id", "is_duplicate_row")
]


def duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with its count and its position and arrival ranges.

    Any line may be duplicated later, so each stays in state, as a digest rather than a full row.
    """
    aggregations = to_aliased_columns(
        first_src_pos="min(src_pos)",
        last_src_pos="max(src_pos)",
        copies="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )
    group_keys = (
        *to_aliased_columns(line_digest=LINE_DIGEST),
        "invoice_year_month",
        "invoice_no",
        "stock_code",
    )
    return (
        clean_lines(raw_df).groupBy(*group_keys).agg(*aggregations).filter("copies > 1")
    )


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Clean lines as they arrive and append each exactly once to a table partitioned by month."""
    job = StreamJob(spark, data_dir, output, pace)
    cleaned_df = clean_lines(job.raw).select("src_pos", *_PASSTHROUGH_COLUMNS)
    path = f"{job.output}/streamed_lines"
    writer = cleaned_df.writeStream.format("parquet").partitionBy("invoice_year_month")
    with where_unset(spark, CONCURRENT_WRITER_CONF):
        job.run({"streamed_lines": writer.option("path", path)})
    return (
        spark.read.schema(cleaned_df.schema).parquet(path).select(*cleaned_df.columns)
    )


def stream_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Detect duplicates as they arrive, even weeks apart, and maintain a table of their groups."""
    job = StreamJob(spark, data_dir, output, pace, database)
    table_name = "live_duplicate_groups"
    groups_df = duplicate_groups(job.raw)
    job.run(
        {
            table_name: job.upserting(
                table_name, groups_df, ["line_digest"], MONTH_PARTITION_EXPR
            )
        }
    )
    return job.final_table(table_name, groups_df).select(
        *("first_src_pos", "last_src_pos", "invoice_no", "stock_code", "copies"),
        *("first_received_at", "last_received_at"),
    )
