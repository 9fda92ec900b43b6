"""Tests that validation passes on valid tables and that each check detects the error it targets."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    to_dicts,
    expected,
    read_csv_export,
    make_df,
    lines,
    make_raw_df,
    read_stored_rows,
    to_tuples,
    write_tables,
)
from tillbook import cli, schemas
from tillbook.functions.money import cast_decimals_to_double
from tillbook.jobs.cleaning import export_cleaned_tables
from tillbook.jobs.validation import (
    validate,
    validate_archive_job,
    validate_outputs_job,
    validate_sample_job,
    validation_failure_details,
)
from tillbook.plans.checks import find_derived_column_failures
from tillbook.plans.kpis import executive_kpis
from tillbook.plans.validation import DATA_SETS, run_checks
from tillbook.sources.exchange import export_csv


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cleaned")


@pytest.fixture(scope="module")
def sound(spark, folder):
    """Export six consistent data sets as CSV and return them by name."""
    raw_df = make_raw_df(
        spark, *({"invoiceno": str(n)} for n in range(10)), {"invoiceno": "C1"}
    )
    tables = export_cleaned_tables(raw_df, folder)
    kpis_df = export_csv(
        executive_kpis(tables["transactions"]), folder, "executive_kpi_summary"
    )
    return tables | {"executive_kpi_summary": kpis_df}


def get_failed_or_skipped_checks(results_df) -> dict:
    rows = to_tuples(results_df.select("validation_name", "status", "actual"))
    failed = {name: actual for name, status, actual in rows if status == "FAIL"}
    return failed | {name: status for name, status, _ in rows if status == "SKIP"}


def test_each_rule_detects_its_violation(spark, sound):
    # Inject one synthetic error per row; the second is within tolerance.
    errors = [
        {"unit_price": Decimal("3.01")},
        {"unit_price": Decimal("3.005")},
        {"transaction_status": "Pending", "completed_sales_amount": Decimal(0)},
        {"raw_row_id": None},
        {"raw_row_id": 1},
        {"completed_sales_amount": Decimal(1)},
        {"cancelled_amount": Decimal(1)},
        {"cancelled_amount": Decimal("-0.001")},
        {"is_missing_customer_id": True},
        {"description": "UNKNOWN_DESCRIPTION"},
    ]
    rows = to_dicts(sound["transactions"].orderBy("raw_row_id"))
    tables = sound | {
        "transactions": make_df(
            spark, [r | e for r, e in zip(rows, errors)], schemas.TRANSACTIONS
        ),
        "products": sound["products"].union(sound["products"]),
        "customers": sound["customers"].union(sound["customers"]),
    }
    rules = (
        "line_revenue",
        "status_domain",
        "completed_amount",
        "cancelled_amount",
        "non_negative",
    )
    rules += ("customer_flag", "description_flag", "product_keys", "customer_keys")
    expected_checks = dict.fromkeys(rules, 1) | {
        "row_id": 2,
        "summary": "SKIP",
        "kpi": "SKIP",
    }
    assert (
        get_failed_or_skipped_checks(
            run_checks(spark, tables, sampled=["transactions"])
        )
        == expected_checks
    )


def test_derived_column_check_reports_exactly_the_injected_errors(spark, sound):
    # Inject synthetic errors. The last row is stored twice, making it an unflagged duplicate.
    errors = [
        {"transaction_status": None},
        {"invoice_hour": 3},
        {"is_zero_quantity": True},
        {},
    ]
    rows = [
        r | e
        for r, e in zip(to_dicts(sound["transactions"].orderBy("raw_row_id")), errors)
    ]
    result_df = find_derived_column_failures(
        make_df(spark, rows + rows[-1:], schemas.TRANSACTIONS)
    )
    expected_rows = [
        (1, "transaction_status", None, "Completed"),
        (2, "invoice_hour", "3", "9"),
        (3, "is_zero_quantity", "true", "false"),
        *[(4, "is_duplicate_row", "false", "true")] * 2,
    ]
    assert_same_rows(result_df, expected_rows)


def test_modified_and_missing_metrics_fail_validation(spark, sound):
    kpis_df = sound["executive_kpi_summary"]
    tables = sound | {
        "cleaning_summary": sound["cleaning_summary"].filter("metric != 'raw_rows'"),
        "executive_kpi_summary": kpis_df.withColumn(
            "country_count", kpis_df.country_count + 1
        ),
    }
    assert get_failed_or_skipped_checks(
        run_checks(spark, tables, sampled=["data_quality_issues"])
    ) == {
        "summary:raw_rows": 11,
        "kpi:country_count": 1,
        "summary:data_quality_issue_records": "SKIP",
    }


def test_tolerance_stays_one_cent_for_very_large_amounts(spark, tmp_path):
    raw_df = make_raw_df(spark, {"quantity": "300000", "unitprice": "1000000000"})
    tables = export_cleaned_tables(raw_df, tmp_path)
    kpis_df = cast_decimals_to_double(executive_kpis(tables["transactions"]))
    modified_df = kpis_df.withColumn(
        "average_order_value", kpis_df.average_order_value + 0.06
    )
    results_df = run_checks(spark, tables | {"executive_kpi_summary": modified_df})
    [failure] = to_dicts(results_df.filter("status != 'PASS'"))
    assert failure["validation_name"] == "kpi:average_order_value"
    assert "differ by 0.06" in failure["notes"]


def test_failure_details_are_returned_and_saved_in_notes(spark, odd_dir, tmp_path):
    expected_rows = to_tuples(expected(odd_dir, "archive_failure_details"))
    assert_same_rows(
        validation_failure_details(spark, odd_dir, tmp_path).drop("notes"),
        expected_rows,
    )
    saved_rows = read_csv_export(tmp_path, "validation_results")
    notes = {row["validation_name"]: row["notes"] for row in saved_rows}
    rule_rows = [row for row in expected_rows if ":" not in row[0]]
    assert all(
        f"{detail}: {count:.0f}" in notes[name] for name, _, detail, count in rule_rows
    )


def test_checks_are_skipped_when_required_column_is_missing(spark, sound):
    tables = sound | {
        "transactions": sound["transactions"].drop(
            "invoice_hour", "quantity", "country"
        ),
        "products": sound["products"].drop("stock_code"),
    }
    skipped = (
        "line_revenue",
        "summary:country_count",
        "kpi:country_count",
        "product_keys",
    )
    assert get_failed_or_skipped_checks(run_checks(spark, tables)) == {
        "schema": 3
    } | dict.fromkeys(skipped, "SKIP")


def test_missing_input_stops_validation_after_presence_checks(
    spark, sound, folder, tmp_path
):
    paths = {name: folder / name for name in DATA_SETS} | {
        "products": tmp_path / "absent"
    }
    assert get_failed_or_skipped_checks(validate(spark, paths, tmp_path)) == {
        "present:products": 1
    }
    assert len(read_csv_export(tmp_path, "validation_results")) == 6


def test_exported_tables_pass_and_take_precedence_over_sample(
    spark, sound, folder, tmp_path
):
    sound["customers"].write.parquet(str(tmp_path / "as_parquet"))
    paths = {name: folder / name for name in DATA_SETS} | {
        "customers": tmp_path / "as_parquet"
    }
    path_args = [f"--{name.replace('_', '-')}={path}" for name, path in paths.items()]
    sample_arg = f"--transactions-sample={folder / 'products'}"
    assert cli.main(["validate", f"--output={tmp_path}", *path_args, sample_arg]) == 0
    assert [
        tuple(row.values()) for row in read_csv_export(tmp_path, "validation_summary")
    ] == [
        ("PASS", "critical", "14"),
        ("PASS", "major", "36"),
    ]


def test_failed_check_exits_nonzero_after_saving_results(spark, odd_dir, tmp_path):
    exit_code = cli.main(["validate_archive_job", odd_dir, f"--output={tmp_path}"])
    assert exit_code == cli.EXIT_FAILED_CHECKS
    assert len(read_csv_export(tmp_path, "validation_results")) == 50


def test_validates_full_and_sampled_archive(spark, odd_dir):
    expected_rows = to_tuples(expected(odd_dir, "archive_validation"))
    assert_same_rows(validate_archive_job(spark, odd_dir).drop("notes"), expected_rows)
    rule_rows = [
        row for row in expected_rows if not row[0].startswith(("summary:", "kpi:"))
    ]
    skipped_rows = [(name, "SKIP", "major", None, None) for name in ("summary", "kpi")]
    sample_results_df = validate_sample_job(spark, odd_dir).drop("notes")
    assert_same_rows(
        sample_results_df, [(*row, "sample") for row in rule_rows + skipped_rows]
    )


def test_newly_published_outputs_pass_all_checks(spark, odd_dir, tmp_path):
    max_rows = lines(
        {"src_pos": 3, "quantity": "99999999999.999", "unitprice": "9999999999.9999"}
    )
    data_dir = write_tables(
        tmp_path, invoice_lines=read_stored_rows(odd_dir, "invoice_lines") + max_rows
    )
    outcomes = to_tuples(
        validate_outputs_job(spark, data_dir).select("status", "severity")
    )
    assert Counter(outcomes) == {("PASS", "critical"): 14, ("PASS", "major"): 36}
