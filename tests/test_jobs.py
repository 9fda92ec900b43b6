"""Tests for batch job outputs, missing-input handling and reruns."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet
import pytest

from tests.helpers import (
    DEFAULT_LINE,
    make_arrow_table,
    assert_same_rows,
    expected,
    read_csv_export,
    lines,
    read_stored_rows,
    to_tuples,
    write_tables,
)
from tillbook import cli, schemas
from tillbook.errors import InputError
from tillbook.jobs import incremental, merges, refresh
from tillbook.jobs.cleaning import clean_data_job, review_sample
from tillbook.jobs.incremental import (
    IncrementalLinesTable,
    incremental_load,
    load_new_lines,
)
from tillbook.jobs.loading import load_tables
from tillbook.jobs.merges import (
    customer_master_upsert,
    merge_line_corrections,
    restate_monthly_kpis,
)
from tillbook.jobs.reviews import inspect_raw_job, kpi_review_job
from tillbook.jobs.support import create_tickets_job
from tillbook.sources.tables import read_table


def test_cleaning_job_exports_five_loadable_tables(spark, odd_dir, tmp_path):
    clean_data_job(
        spark, write_tables(tmp_path / "earlier", invoice_lines=lines({})), tmp_path
    )
    clean_data_job(spark, odd_dir, tmp_path)
    issue_log = read_csv_export(tmp_path, "data_quality_issues")
    expected_issues = to_tuples(
        expected(odd_dir, "issue_log").select(["raw_row_id", "issue_type"])
    )
    assert [(int(row["raw_row_id"]), row["issue_type"]) for row in issue_log] == sorted(
        expected_issues
    )
    with pytest.raises(InputError, match="Missing input: support_tickets"):
        load_tables(spark, tmp_path)

    create_tickets_job(spark, odd_dir, tmp_path)
    statements = {
        "transactions": "clean_transactions",
        "products": "product_master",
        "customers": "customer_master",
        "data_quality_issues": "issue_log",
        "cleaning_summary": "cleaning_summary",
        "support_tickets": "filled_tickets",
    }
    shapes = [
        (name, *expected(odd_dir, statement).shape)
        for name, statement in statements.items()
    ]
    for _ in range(2):
        assert_same_rows(
            load_tables(spark, tmp_path, tmp_path / "loaded", "loaded"), shapes
        )
    tickets = spark.sql("SELECT * FROM loaded.support_tickets")
    assert_same_rows(tickets, expected(odd_dir, "filled_tickets"))


@pytest.mark.parametrize(
    "command", ["inspect_raw_job", "clean_data_job", "full_refresh_job"]
)
def test_missing_input_fails_before_writing_output(spark, tmp_path, capsys, command):
    assert (
        cli.main([command, str(tmp_path), f"--output={tmp_path}/out"])
        == cli.EXIT_BAD_INPUT
    )
    assert "invoice_lines" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_exports_query_result(spark, odd_dir, tmp_path):
    assert cli.main(["top_countries_by_sales", odd_dir, f"--output={tmp_path}"]) == 0
    assert len(read_csv_export(tmp_path, "top_countries_by_sales")) == 10


def test_review_jobs_export_previews_and_metrics(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", invoice_lines=lines(*[{}] * 7)[::-1])
    inspect_raw_job(spark, input_dir, tmp_path)
    kpi_review_job(spark, input_dir, tmp_path)
    assert [row["src_pos"] for row in read_csv_export(tmp_path, "raw_preview")] == list(
        "01234"
    )
    row_counts = {
        "executive_kpi_figures": 18,
        "data_quality_kpi_figures": 9,
        "top_month_figures": 8,
    }
    assert {
        name: len(read_csv_export(tmp_path, name)) for name in row_counts
    } == row_counts


def test_review_sample_is_stratified_with_intact_rows_and_matching_issues(
    spark, odd_dir, tmp_path
):
    population = expected(odd_dir, "clean_transactions")
    sample = review_sample(spark, odd_dir, tmp_path).toArrow()
    assert (
        len(set(to_tuples(sample)) & set(to_tuples(population)))
        == sample.num_rows
        == 1000
    )
    sample_counts = Counter(sample["transaction_status"].to_pylist())
    for status, count in Counter(population["transaction_status"].to_pylist()).items():
        assert abs(sample_counts[status] - 1000 * count / population.num_rows) < 1
    sampled_ids = set(sample["raw_row_id"].to_pylist())
    issue_row_ids = expected(odd_dir, "issue_log")["raw_row_id"].to_pylist()
    exported_ids = [
        int(row["raw_row_id"])
        for row in read_csv_export(tmp_path, "data_quality_issues_sample")
    ]
    assert exported_ids == sorted(
        row_id for row_id in issue_row_ids if row_id in sampled_ids
    )
    assert len(read_csv_export(tmp_path, "transactions_sample")) == 1000


@pytest.mark.parametrize(
    "stage, lacking",
    [
        ("report", "transactions"),
        ("investigate", "executive_kpi_summary.*duplicate_row_summary"),
    ],
)
def test_refresh_stage_reports_unpublished_dependencies(
    spark, odd_dir, tmp_path, stage, lacking
):
    with pytest.raises(InputError, match=f"Not published.*{lacking}"):
        refresh.refresh_stage(spark, odd_dir, tmp_path, stage)


def stop(*_):
    raise KeyboardInterrupt


def test_interrupted_refresh_restarts_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "publish_derived_tables", stop)
    for row_count in (1, 2):
        input_dir = write_tables(
            tmp_path / "in", invoice_lines=lines(*[{}] * row_count)
        )
        with pytest.raises(KeyboardInterrupt):
            refresh.full_refresh_job(spark, input_dir, tmp_path)
        assert spark.table("transactions").count() == row_count


def test_incremental_load_resumes_and_loads_only_batches_with_new_rows(
    spark, tmp_path, monkeypatch
):
    q1_ts, q2_ts, q3_ts = (datetime(2024, month, 20) for month in (3, 6, 9))
    arrivals = [("a", q1_ts), ("b", q1_ts), ("a", q2_ts), ("a", q3_ts), ("b", q3_ts)]
    rows = lines(
        *({"invoiceno": invoice_no, "received_at": ts} for invoice_no, ts in arrivals)
    )
    table = IncrementalLinesTable(spark, tmp_path)
    original_load = IncrementalLinesTable.load

    def load_first_rows(row_count: int) -> list[str]:
        input_dir = write_tables(
            tmp_path / str(row_count), invoice_lines=rows[:row_count]
        )
        return load_new_lines(read_table(spark, input_dir, "invoice_lines"), table)

    def interrupt_on_q2(self, raw, batch, months):
        (stop if batch == "2024-Q2" else original_load)(self, raw, batch, months)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(IncrementalLinesTable, "load", interrupt_on_q2)
        load_first_rows(4)
    assert to_tuples(table.read().select("is_duplicate_row")) == [(False,), (False,)]
    assert load_first_rows(4) == ["2024-Q2", "2024-Q3"]
    assert load_first_rows(4) == []
    assert load_first_rows(5) == ["2024-Q3"]
    result = incremental_load(spark, tmp_path / "5", tmp_path)
    assert_same_rows(result, expected(tmp_path / "5", "loaded_lines"))


def test_incremental_load_cleans_only_new_files(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "invoice_lines.parquet"
    files_read = []
    landing_dir.mkdir()

    def spy_load_new_lines(raw_df, table):
        files_read.append([path.rpartition("/")[2] for path in raw_df.inputFiles()])
        return load_new_lines(raw_df, table)

    monkeypatch.setattr(incremental, "load_new_lines", spy_load_new_lines)
    for name, line in zip("ab", lines({}, {})):
        table = make_arrow_table([line], schemas.INVOICE_LINES)
        pyarrow.parquet.write_table(table, landing_dir / f"{name}.parquet")
        for _ in range(2):
            loaded = incremental_load(spark, tmp_path, tmp_path / "out")
    assert files_read == [["a.parquet"], ["b.parquet"]]
    assert to_tuples(loaded.select("is_duplicate_row")) == [(True,), (True,)]


def make_correction(correction_id: int, position: int, **overrides) -> dict:
    metadata = {
        "correction_id": correction_id,
        "src_pos": position,
        "corrected_at": datetime(2025, 1, 1),
    }
    return DEFAULT_LINE | metadata | {"is_void": False} | overrides


def test_corrections_are_counted_and_affected_months_restated(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        invoice_lines=lines(
            {"invoicedate": "2024-01-05"}, {"invoicedate": "2024-02-05"}, {}
        ),
        line_corrections=[
            make_correction(1, 0, invoicedate="2024-05-05"),
            make_correction(2, 1, is_void=True),
            make_correction(3, 8, invoicedate=None),
            make_correction(4, 9, is_void=True),
        ],
    )
    assert merge_line_corrections(spark, input_dir, tmp_path).count() == 3
    assert list(read_csv_export(tmp_path, "correction_summary")[0].values()) == [
        "1",
        "1",
        "1",
        "1",
    ]
    for _ in range(2):
        comparison = restate_monthly_kpis(spark, input_dir, tmp_path)
        months = spark.table("monthly_kpis_restated").select("invoice_year_month")
        assert_same_rows(months, [(None,), ("2024-03",), ("2024-05",)])
    assert comparison.count() == 5 * 8
    passed = comparison.filter("status = 'PASS'").select("invoice_year_month")
    assert Counter(to_tuples(passed)) == {("2024-03",): 8, (None,): 1}


def test_new_corrections_skip_raw_scan_and_preserve_unaffected_months(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "in", invoice_lines=lines({"invoicedate": "2024-01-05"}, {})
    )
    restate_monthly_kpis(spark, input_dir, tmp_path)
    corrections = make_arrow_table(
        [make_correction(1, 1, quantity="5")], schemas.LINE_CORRECTIONS
    )
    pyarrow.parquet.write_table(corrections, f"{input_dir}/line_corrections.parquet")
    monkeypatch.setattr(merges, "spread", stop)
    for _ in range(2):
        restated = restate_monthly_kpis(spark, input_dir, tmp_path)
    sales = restated.filter("metric = 'completed_sales_amount'").select(
        "expected", "actual"
    )
    assert_same_rows(sales, [(6, 6), (6, 15)])
    versions = Counter(
        path.parent.name for path in tmp_path.glob("tables/monthly_kpis*/v*")
    )
    assert versions == {"monthly_kpis_as_published": 1, "monthly_kpis_restated": 2}


def test_restated_kpis_match_full_recompute_on_corrected_lines(
    spark, odd_dir, tmp_path
):
    def get_monthly_metrics(input_dir) -> dict:
        report = expected(input_dir, "monthly_kpi_summary")
        return {
            (month, metric): value
            for month, *values in to_tuples(report)
            for metric, value in zip(report.column_names[1:], values)
        }

    corrected_rows = expected(odd_dir, "corrected_lines").to_pylist()
    corrected_dir = write_tables(tmp_path, invoice_lines=corrected_rows)
    before = get_monthly_metrics(odd_dir)
    after = get_monthly_metrics(corrected_dir)
    expected_rows = [(*key, before.get(key), after.get(key)) for key in before | after]
    assert_same_rows(
        restate_monthly_kpis(spark, odd_dir).drop("difference", "status"), expected_rows
    )


def test_upsert_quarantines_invalid_keys_and_is_idempotent(spark, tmp_path):
    archive_rows = [("42", 5), ("42", 5), ("7", 1), ("7", 2), (None, 1)]
    input_dir = write_tables(
        tmp_path / "in",
        invoice_lines=lines({}),
        archive_customers=[
            {"customer_id": key, "transaction_line_count": n} for key, n in archive_rows
        ],
    )
    for _ in range(2):
        merged = customer_master_upsert(spark, input_dir, tmp_path)
        assert to_tuples(merged.select("customer_id", "transaction_line_count")) == [
            ("42", 6)
        ]
    reasons = Counter(
        row["reason"] for row in read_csv_export(tmp_path, "quarantined_customers")
    )
    assert reasons == {"conflicting key": 2, "null key": 1}
    assert len(read_stored_rows(input_dir, "archive_customers")) == len(archive_rows)
