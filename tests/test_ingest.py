"""Tests for workbook and CSV ingestion. All files are synthetic and intentionally malformed."""

import csv
import io
import random
import zipfile

import pytest

from tests.helpers import (
    assert_same_rows,
    expected,
    read_csv_export,
    make_df,
    generated,
    lines,
    read_stored_rows,
    to_tuples,
    write_tables,
)
from tillbook.errors import InputError
from tillbook.jobs.cleaning import clean_workbooks_job
from tillbook.jobs.ingest import csv_ingest, workbook_ingest
from tillbook.schemas import HEADERS, RAW_COLUMNS
from tillbook.sources.deliveries import decode_csv_files, read_csv_files
from tillbook.sources.xlsx import read_first_sheet

HEADER_LINE = ",".join(HEADERS)


def text_cell(text: str, address: str = "") -> str:
    ref_attribute = f'r="{address}"' if address else ""
    return f'<c {ref_attribute} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook(
    rows_xml: str, headers=HEADERS, strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook whose first tab points to the second worksheet file."""
    namespaces = 'xmlns="urn:sheet" xmlns:r="urn:links"'
    format_relationship = (
        '<Relationship Id="{}" Type="urn:links/{}" Target="{}"/>'.format
    )
    format_sheet = (
        f"<worksheet {namespaces}><sheetData>{{}}</sheetData></worksheet>".format
    )
    header_row = f'<row r="1">{"".join(map(text_cell, headers))}</row>'
    parts = {
        "_rels/.rels": "<Relationships>"
        + format_relationship("a", "officeDocument", "xl/book.xml")
        + "</Relationships>",
        "xl/_rels/book.xml.rels": "<Relationships>"
        + format_relationship("one", "worksheet", "sheets/1.xml")
        + format_relationship("two", "worksheet", "/xl/sheets/2.xml")
        + format_relationship("s", "sharedStrings", "strings.xml")
        + "</Relationships>",
        "xl/book.xml": f"<workbook {namespaces}><workbookPr {properties}/>"
        '<sheets><sheet r:id="two"/><sheet r:id="one"/></sheets></workbook>',
        "xl/strings.xml": f"<sst {namespaces}>{strings}</sst>",
        "xl/sheets/1.xml": format_sheet(""),
        "xl/sheets/2.xml": format_sheet(header_row + rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def test_reads_all_cell_types():
    strings = "<si><r><t>TEA </t></r><r><t>TRAY</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        f'<row r="2">{text_cell(" C1 ", "A2")}<c r="B2" t="s"><v>1</v></c><c t="s"><v>0</v></c>'
        '<c r="D2"><f>1+1</f><v>2.50</v></c><c r="E2"><v>45358.378472222219</v></c>'
        '<c r="F2" t="e"><v>#N/A</v></c><c r="H2" t="str"><v>Ilvane</v></c></row>'
        f'<row r="7"><c r="A7"/>{text_cell("ignored", "AB7")}</row>'
        f'<row>{text_cell("45358", "E8")}</row><row><c r="E9"><v>1e99</v></c></row>'
    )
    assert read_first_sheet(
        workbook(rows_xml, strings=strings), HEADERS, "InvoiceDate"
    ) == {
        2: [
            " C1 ",
            None,
            "TEA TRAY",
            "2.50",
            "2024-03-07 09:05:00",
            None,
            None,
            "Ilvane",
        ],
        8: [None, None, None, None, "45358", None, None, None],
        9: [None, None, None, None, "1e99", None, None, None],
    }


def test_uses_first_duplicate_header_and_respects_1904_date_system():
    row_xml = "<row><c><v>1.5</v></c><c><v>7</v></c><c><v>8</v></c></row>"
    xlsx_bytes = workbook(
        row_xml, headers=("Day", "Code", "Code"), properties='date1904="1"'
    )
    assert read_first_sheet(xlsx_bytes, ("Code", "Day"), "Day") == {
        2: ["7", "1904-01-02 12:00:00"]
    }


def test_ingests_workbook_directory_and_reports_rejected_files(spark, tmp_path):
    valid_xlsx = workbook(f"<row>{text_cell('1001')}</row>")
    files = {
        "a b.xlsx": valid_xlsx,
        "again.Xlsx": valid_xlsx,
        "_hidden.xlsx": valid_xlsx,
        "zero.xlsx": b"",
        "cut_off.xlsx": valid_xlsx[:-40],
        "broken_xml.xlsx": workbook(f"<row>{text_cell('1002')}</row><row>"),
        "no_country.xlsx": workbook(
            f"<row>{text_cell('1003')}</row>", headers=HEADERS[:-1]
        ),
        "no_lines.xlsx": workbook(""),
        "readme.txt": b"not a delivery",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    df = workbook_ingest(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        df, [(name, 2, "1001", *[None] * 7) for name in ("a b.xlsx", "again.Xlsx")]
    )
    rejected = read_csv_export(tmp_path / "out", "rejected_workbooks")
    reasons = {row["file_name"]: row["reason"] for row in rejected}
    accepted = {"a b.xlsx", "again.Xlsx", "no_lines.xlsx"}
    assert reasons.keys() == files.keys() - accepted - {"readme.txt"}
    assert "Country" in reasons["no_country.xlsx"]


@pytest.mark.parametrize("job", [workbook_ingest, csv_ingest, clean_workbooks_job])
def test_missing_input_files_fail_the_job(spark, tmp_path, job):
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(InputError, match="Missing input"):
            job(spark, input_dir)


def test_workbook_lines_are_cleaned_in_file_and_row_order(spark, tmp_path):
    rows = []
    for file in sorted(
        read_stored_rows(generated("sf0.01"), "workbooks"), key=lambda f: f["file_name"]
    ):
        try:
            sheet = read_first_sheet(file["file_bytes"], HEADERS, "InvoiceDate")
        except (zipfile.BadZipFile, LookupError):
            continue
        rows += [
            dict(zip(RAW_COLUMNS, sheet[row_number])) for row_number in sorted(sheet)
        ]
    reference_dir = write_tables(tmp_path / "lines", invoice_lines=lines(*rows))
    cleaned_df = clean_workbooks_job(spark, generated("sf0.01"), tmp_path)
    assert len(rows) > 1000
    assert_same_rows(cleaned_df, expected(reference_dir, "clean_transactions"))
    assert (
        len(read_csv_export(tmp_path, "products"))
        == expected(reference_dir, "product_master").num_rows
    )


def parse_with_python(files: list[dict]) -> list[tuple]:
    rows = []
    for file in files:
        records = [
            r for r in csv.reader(io.StringIO(file["file_text"], newline="")) if r
        ]
        if records[:1] == [list(HEADERS)]:
            valid = [record for record in records[1:] if len(record) == len(HEADERS)]
            rows += [
                (file["file_name"], *(cell or None for cell in record))
                for record in valid
            ]
    return rows


def random_csv(rng: random.Random, num_records: int) -> str:
    def generate_field() -> str:
        fragments = ["a", " ", ",", '"', "\\", "\n", "\r\n", "é"]
        text = "".join(rng.choices(fragments, k=rng.randint(0, 3)))
        must_quote = rng.random() < 0.2 or any(char in text for char in ',"\n')
        return '"' + text.replace('"', '""') + '"' if must_quote else text

    field_counts = rng.choices([0, 7, 8, 8, 8, 9], k=num_records)
    body = [
        ",".join(generate_field() for _ in range(field_count))
        for field_count in field_counts
    ]
    return rng.choice(["\n", "\r\n"]).join(["", HEADER_LINE, *body, HEADER_LINE])


def test_csv_decoding_matches_stdlib_parser_for_table_and_directory_inputs(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [random_csv(rng, num_records) for num_records in (0, 5, 50, 50, 25_000)]
    texts += ["", HEADER_LINE, HEADER_LINE + "s\n,,,,,,,"]
    texts += [f'{HEADER_LINE}\n"{"a" * 99_000}",,,,,,,']
    files = [
        {"file_name": f"{n} %.csv", "file_text": text} for n, text in enumerate(texts)
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["file_text"].encode())
    files_df = make_df(spark, files, {"file_name": "string", "file_text": "string"})
    for decoded_df in (
        decode_csv_files(files_df),
        read_csv_files(spark, tmp_path).decoded,
    ):
        valid_df = decoded_df.filter("reason IS NULL").select("file_name", *RAW_COLUMNS)
        assert_same_rows(valid_df, parse_with_python(files))


def test_ingests_csv_files_table(spark):
    data_dir = generated("sf0.01")
    assert_same_rows(
        csv_ingest(spark, data_dir),
        parse_with_python(read_stored_rows(data_dir, "csv_files")),
    )


def test_csv_ingest_rejects_invalid_files_and_quarantines_malformed_records(
    spark, tmp_path
):
    (tmp_path / "good.Csv").write_bytes(
        f"\ufeff{HEADER_LINE}\r\n1,,NaN,,,,, x\r\n1,2\r\n".encode()
    )
    (tmp_path / "header.csv").write_text("Order,Article\n1,2,3,4,5,6,7,8\n")
    (tmp_path / "unclosed.csv").write_text(f'{HEADER_LINE}\n1,"2,3')
    (tmp_path / "_hidden.csv").write_text(f"{HEADER_LINE}\n,,,,,,,")
    (tmp_path / "zero.csv").touch()
    output_dir = tmp_path / "out"
    actual = to_tuples(csv_ingest(spark, tmp_path, output_dir))
    assert actual == [("good.Csv", "1", None, "NaN", None, None, None, None, " x")]
    rejected = sorted(
        row["file_name"] for row in read_csv_export(output_dir, "rejected_csv_files")
    )
    assert rejected == ["_hidden.csv", "header.csv", "zero.csv"]
    quarantined_rows = read_csv_export(output_dir, "quarantined_records")
    quarantined_by_file = {row["file_name"]: row["record"] for row in quarantined_rows}
    assert quarantined_by_file == {"good.Csv": "1,2", "unclosed.csv": '1,"2,3'}
