"""Tests for reading external CSV files. All files are synthetic and intentionally malformed."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pandas
import pytest

from tests.helpers import (
    assert_same_rows,
    to_dicts,
    expected,
    read_csv_export,
    generated,
    to_tuples,
)
from tillbook import cli, schemas
from tillbook.errors import InputError
from tillbook.jobs.loading import import_csv
from tillbook.jobs.validation import ARCHIVE_TABLES, validate
from tillbook.sources.csv_records import read_records
from tillbook.sources.foreign_csv import read_external_csv, unreadable_cells

CUSTOMER_HEADER = ",".join(schemas.CUSTOMERS)


def test_multiline_csv_is_split_across_partitions(finely_cut, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "large file.csv"
    fragments = ["a", " ", ",", '"', "\\", "\n", "\r\n", "\r", "é", "\n\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 9)))) for n in range(2500)
    ]
    rows.insert(700, (-1, "longer than several ranges\n" * 500))
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "text"), *rows])
    partitions_df = (
        read_records(finely_cut, path)
        .rows.selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() > 5
    parsed_df = read_external_csv(finely_cut, path, {"id": "int", "text": "string"})
    assert_same_rows(parsed_df.select("id", "text"), rows)


def test_resolves_columns_by_name_casts_values_and_reports_parse_errors(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f",{CUSTOMER_HEADER}\n"
        '0,NA,"",2024-03-10 02:30:00.25,2024-03-11,7.0,1.5E+2,0E-7\n'
        "1,x,y,soon,,7.5, 3 ,\n"
        "2,too,few\n"
    )
    reversed_header = ",".join(reversed(schemas.CUSTOMERS))
    (tmp_path / "in/b.csv").write_text(f"﻿{reversed_header}\r\n,,1e3,,,, z")
    timestamps = datetime(2024, 3, 10, 2, 30, 0, 250_000), datetime(2024, 3, 11)
    expected_rows = [
        ("NA", None, *timestamps, 7, Decimal(150), Decimal(0), ""),
        (
            "x",
            "y",
            None,
            None,
            None,
            Decimal(3),
            None,
            "first_invoice_date,transaction_line_count",
        ),
        (*[None] * 7, "(record)"),
        (" z", None, None, None, 1000, None, None, ""),
    ]
    assert_same_rows(
        import_csv(spark, tmp_path / "in", tmp_path, data_set="customers"),
        expected_rows,
    )
    cells = read_csv_export(tmp_path / "customers_import", "unreadable_cells")
    assert {(cell["file_name"], cell["text"]) for cell in cells} == {
        ("a.csv", text) for text in ("soon", "7.5", "2,too,few")
    }


def test_reports_invalid_booleans_and_missing_columns(spark, tmp_path):
    (tmp_path / "flags.csv").write_text("is_duplicate_row\nTrue\n0\nyes\n")
    parsed_df = read_external_csv(spark, tmp_path / "flags.csv", schemas.TRANSACTIONS)
    assert to_tuples(parsed_df.select("is_duplicate_row")) == [
        (True,),
        (False,),
        (False,),
    ]
    assert [cell["text"] for cell in to_dicts(unreadable_cells(parsed_df))] == ["yes"]
    with pytest.raises(InputError, match="lacks columns: raw_row_id, .*unit_price$"):
        import_csv(spark, tmp_path / "flags.csv")


def test_pandas_csv_archive_validates_like_parquet_and_fails_on_invalid_values(
    spark, tmp_path
):
    data_dir, paths = generated("sf0.001"), {}
    for name, table in ARCHIVE_TABLES.items():
        pdf = pandas.read_parquet(f"{data_dir}/{table}.parquet")
        if table == "archive_metrics":
            pdf = pdf[pdf.report_name == name].rename(columns={"metric_value": "value"})
        paths[name] = tmp_path / f"{name}.csv"
        pdf.to_csv(paths[name])
    assert ",2022.0," in paths["transactions"].read_text()
    results = validate(spark, paths, tmp_path / "out").drop("notes", "scope")
    assert_same_rows(results, expected(data_dir, "archive_validation"))

    paths["customers"].write_text(f"{CUSTOMER_HEADER}\n1,x,,,many,,\n")
    path_args = [f"--{name.replace('_', '-')}={path}" for name, path in paths.items()]
    assert (
        cli.main(["validate", f"--output={tmp_path}/out", *path_args])
        == cli.EXIT_FAILED_CHECKS
    )
    results = read_csv_export(tmp_path / "out", "validation_results")
    results_by_name = {row["validation_name"]: row for row in results}
    assert results_by_name["readable:customers"]["status"] == "FAIL"
    assert [
        cell["text"] for cell in read_csv_export(tmp_path / "out", "unreadable_cells")
    ] == ["many"]
