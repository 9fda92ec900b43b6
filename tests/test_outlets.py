"""Tests for consolidating file deliveries from all outlets. All test files are synthetic."""

from collections import Counter, defaultdict
from contextlib import suppress
from zipfile import BadZipFile

from tests.helpers import (
    DEFAULT_LINE,
    assert_same_rows,
    expected,
    read_csv_export,
    generated,
    lines,
    read_stored_rows,
    write_tables,
)
from tests.test_ingest import HEADER_LINE, parse_with_python, text_cell, workbook
from tillbook import cli
from tillbook.jobs import consolidation
from tillbook.plans.resends import resent_files
from tillbook.schemas import HEADERS, RAW_COLUMNS
from tillbook.sources.xlsx import read_first_sheet


def make_raw_cells(invoice_no: str) -> list[str]:
    return [invoice_no, *(DEFAULT_LINE[column] for column in RAW_COLUMNS[1:])]


def as_csv(invoices: str) -> bytes:
    return "\n".join(
        [HEADER_LINE, *(", ".join(make_raw_cells(invoice)) for invoice in invoices)]
    ).encode()


def as_workbook(invoices: str) -> bytes:
    return workbook(
        "".join(
            f"<row>{''.join(map(text_cell, make_raw_cells(i)))}</row>" for i in invoices
        )
    )


def test_resent_files_are_matched_to_originals(spark, tmp_path):
    files = {
        "1.csv": "aab",
        "2.xlsx": "baa",
        "3.csv": "abb",
        "4.xlsx": "acd",
        "5.csv": "bcde",
    }
    for name, invoices in (files | {"6.csv": "ca", "7.csv": "", "8.csv": "z"}).items():
        (tmp_path / name).write_bytes(
            (as_csv if name.endswith("csv") else as_workbook)(invoices)
        )
    expected_rows = [
        ("workbook", "2.xlsx", "identical", 3, 3, "csv", "1.csv"),
        ("csv", "3.csv", "covered", 3, 3, "csv", "1.csv"),
        ("workbook", "4.xlsx", "partial", 3, 1, "csv", "1.csv"),
        ("csv", "5.csv", "partial", 4, 3, "workbook", "4.xlsx"),
        ("csv", "6.csv", "covered", 2, 2, "csv", "1.csv"),
    ]
    assert_same_rows(resent_files(spark, tmp_path), expected_rows)


def test_delivery_ledger_accounts_for_every_file_and_line(spark, tmp_path):
    raw_lines = lines({"invoiceno": "a"}, {"invoiceno": "C"})
    input_dir = write_tables(tmp_path / "in", invoice_lines=raw_lines)
    files = {
        "w.xlsx": as_workbook("ab"),
        "cut.xlsx": b"PK",
        "bare.xlsx": as_workbook(""),
    }
    files |= {"c.csv": as_csv("bd") + b"\n1,2", "bare.csv": as_csv(""), "zero.csv": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    output_dir = tmp_path / "out"
    ledger = consolidation.consolidate_deliveries_job(
        spark, input_dir, output_dir, None, tmp_path, tmp_path
    )
    expected_rows = [
        ("table", "night_1", "loaded", 2, 0, 2, 1, 2, 6, 6),
        ("workbook", "w.xlsx", "loaded", 2, 0, 2, 2, 2, 12, 0),
        ("workbook", "cut.xlsx", "rejected", *[0] * 7),
        ("workbook", "bare.xlsx", "loaded", *[0] * 7),
        ("csv", "c.csv", "loaded", 3, 1, 2, 1, 1, 12, 0),
        ("csv", "bare.csv", "loaded", *[0] * 7),
        ("csv", "zero.csv", "rejected", *[0] * 7),
    ]
    assert_same_rows(ledger, expected_rows)
    assert len(read_csv_export(output_dir, "delivery_ledger")) == len(expected_rows)
    source_files = spark.sql(
        "SELECT file_name FROM transactions WHERE invoice_no = 'b'"
    )
    assert_same_rows(source_files, [("w.xlsx",), ("c.csv",)])


def test_resent_files_match_python_reference_on_generated_data(spark, tmp_path):
    input_dir = generated("sf0.01")
    rows = [
        (name, "csv", cells)
        for name, *cells in parse_with_python(read_stored_rows(input_dir, "csv_files"))
    ]
    for file in read_stored_rows(input_dir, "workbooks"):
        with suppress(BadZipFile, LookupError):
            sheet = read_first_sheet(file["file_bytes"], HEADERS, "InvoiceDate")
            rows += [(file["file_name"], "workbook", cells) for cells in sheet.values()]
    raw_lines = lines(*(dict(zip(RAW_COLUMNS, cells)) for *_, cells in rows))
    cleaned = expected(write_tables(tmp_path, invoice_lines=raw_lines), "cleaned_lines")
    counts_by_file = defaultdict(Counter)
    for line in cleaned.to_pylist():
        counts_by_file[rows[line["src_pos"]][:2]][line["first_src_pos"]] += 1

    expected_rows, origin_by_line = [], {}
    for file, line_counts in sorted(counts_by_file.items()):
        origin_counts = Counter(
            origin_by_line[line]
            for line in line_counts.elements()
            if line in origin_by_line
        )
        origin_by_line = dict.fromkeys(line_counts, file) | origin_by_line
        if origin_counts:
            first_identical = min(
                other
                for other in counts_by_file
                if counts_by_file[other] == line_counts
            )
            overlap_type = (
                "covered" if origin_counts.total() == line_counts.total() else "partial"
            )
            top_origin = max(sorted(origin_counts), key=origin_counts.get)
            match_type, original = (
                (overlap_type, top_origin)
                if first_identical == file
                else ("identical", first_identical)
            )
            expected_rows.append(
                (
                    *file[::-1],
                    match_type,
                    line_counts.total(),
                    origin_counts.total(),
                    *original[::-1],
                )
            )
    assert expected_rows
    assert_same_rows(resent_files(spark, input_dir), expected_rows)


def test_row_count_mismatch_appears_in_summary_and_fails_job(
    spark, tmp_path, monkeypatch
):
    original_build = consolidation.build_transactions
    monkeypatch.setattr(
        consolidation,
        "build_transactions",
        lambda *args: original_build(*args).limit(2),
    )
    input_dir = write_tables(tmp_path / "in", invoice_lines=lines({}, {}, {}))
    exit_code = cli.main(
        ["consolidate_deliveries_job", input_dir, f"--output={tmp_path}"]
    )
    assert (
        exit_code == cli.EXIT_FAILED_CHECKS
        and len(read_csv_export(tmp_path, "delivery_ledger")) == 1
    )
    summary = dict(spark.table("cleaning_summary").collect())
    assert (summary["raw_rows"], summary["cleaned_transaction_rows"]) == (3, 2)
