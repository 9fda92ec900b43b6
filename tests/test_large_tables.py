"""Tests for shuffle size, memory use and result correctness on the large-table code paths."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    DEFAULT_LINE,
    TABLE_SCHEMAS,
    assert_same_rows,
    expected,
    lines,
    read_stored_rows,
    to_tuples,
    write_tables,
)
from tests.test_plans import get_physical_plan
from tillbook import schemas
from tillbook.commands import get_commands
from tillbook.models import attribution
from tillbook.operators import portions
from tillbook.operators.sieve import prefilter_by_keys
from tillbook.plans import demand, root_causes
from tillbook.sources import exchange, tables
from tillbook.sources.foreign_csv import UNREADABLE_CELLS_COLUMN, read_external_csv
from tillbook.sources.warehouse import Warehouse
from tillbook.statements import has_statement


@pytest.fixture(scope="module")
def hot_dir(odd_dir, tmp_path_factory) -> str:
    """Skewed edge-case tables: a third of the lines are one line duplicated over two quarters."""
    rows_by_table = {name: read_stored_rows(odd_dir, name) for name in TABLE_SCHEMAS}
    rows_by_table["invoice_lines"] += [
        DEFAULT_LINE
        | {"src_pos": 7 * 10**15 + 999 * n, "received_at": datetime(2024, 3 + n % 2, 9)}
        for n in range(len(rows_by_table["invoice_lines"]) // 2)
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), **rows_by_table)


@pytest.fixture(autouse=True)
def all_tables_count_as_large(monkeypatch):
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr(portions, "SMALL_BYTES", 0)
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 1000)


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def get_explicit_shuffle_sizes(plan: str, first_key: str) -> list[int]:
    """Return the explicitly set partition counts of shuffles whose leading key is `first_key`."""
    matches = re.findall(
        rf"partitioning\({first_key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return list(map(int, matches))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    filtered = prefilter_by_keys(df, keys_df, ["key"])
    assert keys_df.exceptAll(filtered).isEmpty() and filtered.count() < 1500
    assert prefilter_by_keys(df, keys_df.limit(0), ["key"]).isEmpty()


def test_partition_plan_scales_with_row_count_and_isolates_hot_keys(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    partition_plan = portions.plan_partitions(df, ["key"])
    assert (
        partition_plan.tasks == 30
        and df.filter(partition_plan.is_hot).count() == 10_000
    )
    counts = portions.aggregate_partitioned(
        df, ["key"], lambda part: part.groupBy("key").count()
    )
    assert_same_rows(counts, df.groupBy("key").count())


def test_incremental_load_detects_duplicates_by_shuffling_hashes(
    spark, hot_dir, writes
):
    loaded = get_commands()["incremental_load"](spark, hot_dir)
    assert_same_rows(loaded, expected(hot_dir, "loaded_lines"))
    assert get_explicit_shuffle_sizes("\n".join(writes), "line_hash")


def test_large_cleaned_exports_are_gzipped_and_round_trip(
    spark, hot_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(exchange, "_SPREADSHEET_ROWS", 100)
    summary = get_commands()["clean_data_job"](spark, hot_dir, tmp_path)
    assert_same_rows(summary, expected(hot_dir, "cleaning_summary"))
    gzipped = {path.parts[-3] for path in tmp_path.glob("*/*/part-*.csv.gz")}
    assert gzipped == {"transactions", "data_quality_issues"}
    loaded = read_external_csv(spark, tmp_path / "transactions", schemas.TRANSACTIONS)
    assert_same_rows(
        loaded.drop(UNREADABLE_CELLS_COLUMN), expected(hot_dir, "clean_transactions")
    )


def test_product_pair_shuffle_scales_with_pair_count(
    spark, hot_dir, writes, monkeypatch
):
    monkeypatch.setattr(demand, "_PAIRS_PER_TASK", 500)
    name = "products_bought_together"
    assert_same_rows(get_commands()[name](spark, hot_dir), expected(hot_dir, name))
    shuffle_pattern = r"partitioning\(stock_code_a#\d+, stock_code_b#\d+, (\d+)"
    [num_partitions] = re.findall(shuffle_pattern, "\n".join(writes))
    assert (
        int(num_partitions) > 8
        and spark.conf.get("spark.sql.shuffle.partitions") == "4"
    )


def test_attribution_prunes_counts_before_joining(spark, monkeypatch):
    known = spark.range(3000).selectExpr(
        "string(id) AS invoice_no",
        *(
            f"string(id % 300) AS {name}"
            for name in ("customer_id", "country", "stock_code")
        ),
        "1 AS quantity",
    )
    anonymous = known.filter("invoice_no = '7'").replace("7", "new", "invoice_no")
    joined_counts = []
    original_lookup = attribution.lookup

    def spy_lookup(df, lookup_df, *args, **kwargs):
        joined_counts.extend(
            side for side in (df, lookup_df) if "count" in side.columns
        )
        return original_lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(attribution, "lookup", spy_lookup)
    suggestions = attribution.suggest_customers(anonymous, known)
    assert to_tuples(suggestions.drop("basis")) == [("new", "7", 0.6667)]
    assert max(counts.count() for counts in joined_counts) < 500


PUBLISHING_JOBS = [
    "consolidate_deliveries_job",
    "validate_outputs_job",
    "full_refresh_job",
    "export_reports_job",
    "partitioned_layout",
]


@pytest.mark.parametrize("name", PUBLISHING_JOBS)
def test_duplicate_detection_reuses_range_partitioning_shuffle(
    spark, odd_dir, writes, monkeypatch, name
):
    original_register = Warehouse.register

    def register_then_interrupt(warehouse, table):
        original_register(warehouse, table)
        raise InterruptedError

    monkeypatch.setattr(Warehouse, "register", register_then_interrupt)
    with pytest.raises(InterruptedError):
        get_commands()[name](spark, odd_dir)
    assert min(get_explicit_shuffle_sizes(writes[-1], "invoice_date")) > 4
    assert writes[-1].count("rangepartitioning") == 1
    expected_table = expected(odd_dir, "clean_transactions").drop_columns("raw_row_id")
    assert_same_rows(
        spark.table("transactions").select(expected_table.column_names), expected_table
    )


def test_year_over_year_sales_repartitions_for_aggregation_and_comparison(
    spark, hot_dir, writes
):
    comparison = get_commands()["year_over_year_sales"](spark, hot_dir)
    assert get_explicit_shuffle_sizes(
        writes[-1], "month"
    ) and get_explicit_shuffle_sizes(get_physical_plan(comparison), "month")
    assert_same_rows(comparison, expected(hot_dir, "year_over_year_sales"))


@pytest.mark.parametrize("compression, suffix", [(None, ".gz"), ("none", ".csv")])
def test_large_csv_round_trip_uses_gzip_unless_disabled(
    spark, odd_dir, tmp_path, monkeypatch, compression, suffix
):
    monkeypatch.setattr(exchange, "_SPREADSHEET_ROWS", 100)
    reloaded = get_commands()["csv_round_trip"](spark, odd_dir, tmp_path, compression)
    assert {path.suffix for path in tmp_path.glob("transactions/*/part-*")} == {suffix}
    assert_same_rows(reloaded, expected(odd_dir, "clean_transactions"))


def test_distinct_counts_avoid_expand_operator(spark, hot_dir, writes):
    results = get_commands()["validate_outputs_job"](spark, hot_dir)
    assert to_tuples(results.select("status")) == [("PASS",)] * 50
    assert "Expand" not in "".join(writes)
    for name in ("cleaning_summary", "executive_kpi_summary"):
        assert_same_rows(spark.table(name), expected(hot_dir, name))


def test_threshold_pruning_does_not_change_root_causes(
    spark, hot_dir, writes, monkeypatch
):
    monkeypatch.setattr(root_causes, "_PACEMAKERS", 8)
    pruned_result = to_tuples(root_causes.ticket_root_cause_analysis(spark, hot_dir))
    assert " AS bar#" in "".join(writes)
    monkeypatch.setattr(root_causes, "_PACEMAKERS", 0)
    assert_same_rows(
        pruned_result, root_causes.ticket_root_cause_analysis(spark, hot_dir)
    )


def test_streaming_writes_month_partitions_without_sort_buffering(spark, tmp_path):
    def get_peak_memory_by_stage() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        defaults = (getattr(store, f"stageList$default${n}")() for n in range(2, 6))
        stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            store.stageList(None, *defaults).take(20)
        )
        return {stage.stageId(): stage.peakExecutionMemory() for stage in stages}

    date_overrides = ({"invoicedate": f"2024-{n % 12 + 1:02}-05"} for n in range(60))
    input_dir = write_tables(tmp_path, invoice_lines=lines(*date_overrides))
    prior_stages = get_peak_memory_by_stage()
    streamed = get_commands()["stream_clean_lines"](spark, input_dir)
    assert {
        peak
        for stage, peak in get_peak_memory_by_stage().items()
        if stage not in prior_stages
    } == {0}
    assert {
        count for _, count in to_tuples(streamed.groupBy("invoice_year_month").count())
    } == {5}


AGGREGATING_COMMANDS = [
    "daily_quality_monitor",
    "dashboard_series_job",
    "data_quality_kpi_summary",
    "kpi_review_job",
    "data_quality_issue_summary",
]


@pytest.mark.parametrize("name", AGGREGATING_COMMANDS)
def test_duplicate_aggregation_bounds_rows_per_task(spark, hot_dir, writes, name):
    result = get_commands()[name](spark, hot_dir)
    partition_counts = get_explicit_shuffle_sizes(
        "\n".join([*writes, get_physical_plan(result)]), "invoice_no"
    )
    assert min(partition_counts) * portions.ROWS_PER_TASK >= len(
        read_stored_rows(hot_dir, "invoice_lines")
    )
    assert_same_rows(result, expected(hot_dir, name))


@pytest.fixture(scope="module")
def divisible_dir(hot_dir, tmp_path_factory) -> str:
    """The skewed tables with 100 rows per row group, so that even small files are splittable."""
    tables_dir = shutil.copytree(
        hot_dir, tmp_path_factory.mktemp("divisible") / "tables"
    )
    for path in Path(tables_dir).iterdir():
        pyarrow.parquet.write_table(
            pyarrow.parquet.read_table(path), path, row_group_size=100
        )
    return str(tables_dir)


def max_scan_task_shuffle_rows(spark, job_group: str) -> int:
    """Return the maximum number of shuffle records written by any scan task in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    task_metrics = [
        task.taskMetrics().get()
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
        for task in to_java_list(context.statusStore().taskList(stage_id, 0, 1000))
    ]
    scan_metrics = (
        metrics for metrics in task_metrics if metrics.inputMetrics().recordsRead()
    )
    return max(
        metrics.shuffleWriteMetrics().recordsWritten() for metrics in scan_metrics
    )


SCANNING_COMMANDS = [
    "daily_quality_monitor",
    "ticket_metric_as_of",
    "data_quality_kpi_summary",
    "executive_kpi_summary",
    "cleaning_summary",
    "create_tickets_job",
    "support_summary_job",
    "kpi_review_job",
    "dashboard_series_job",
    "data_quality_issue_summary",
    "duplicate_sales_inflation",
    "ticket_duplicate_impact",
]


@pytest.mark.parametrize("name", SCANNING_COMMANDS)
def test_shuffle_records_per_scan_task_are_bounded(
    spark, divisible_dir, monkeypatch, name
):
    query = get_commands()[name]
    input_dir = divisible_dir
    expected_rows = to_tuples(
        expected(input_dir, name) if has_statement(name) else query(spark, input_dir)
    )
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 150)
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    try:
        assert_same_rows(query(session, input_dir), expected_rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_scan_task_shuffle_rows(spark, name) <= 4 * portions.ROWS_PER_TASK
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize(
    "name",
    ["data_quality_issue_summary", "top_issue_invoices", "duplicate_row_summary"],
)
def test_large_table_rankings_preserve_sort_order(unaided, hot_dir, name):
    expected_rows = sorted(
        to_tuples(expected(hot_dir, name)), key=lambda r: (-r[1], r[0] is None, r[0])
    )
    assert to_tuples(get_commands()[name](unaided, hot_dir)) == expected_rows
