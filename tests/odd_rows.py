"""Edge-case rows for every input table. All rows are synthetic and intentionally corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import DEFAULT_LINE, TABLE_SCHEMAS, read_stored_rows

EDGE_CASE_VALUES = {
    "invoiceno": [None, "", " ", "C1", "\tC1", "c1", "1", "01", "#7", "Ç1"],
    "stockcode": [
        None,
        "",
        "a1",
        "A1",
        "\u00a0A1\u3000",
        "SHIP",
        "\uff21",
        "\U0001f381",
        "NA",
    ],
    "description": [
        *(None, "", "\n", "UNKNOWN_DESCRIPTION", "NA", "null", "\U0001f381" * 40),
        *(
            '12", "BIG"',
            '"',
            '""',
            "IN\\OUT\\",
            '\\"',
            "A\r\nB",
            "A\rB",
            "A\nB",
            "{x}",
            "A\x00B",
        ),
    ],
    "quantity": [
        *("0", "-0.0004", "-2", "+3", ".5", "5.", "1e1", "0.0005"),
        *(None, "NaN", "1,2", "\uff11"),
    ],
    "invoicedate": [
        *(
            None,
            "",
            "2024-02-30",
            "2024-03-10 02:30:00",
            "3/10/2024 2:30",
            "2024-03-10",
        ),
        *(
            "2024-03-10T02:30:00",
            "0001-01-01",
            "9999-12-31 23:59:59",
            "1582-10-10",
            "2024-09-01",
        ),
    ],
    "unitprice": [
        None,
        "0",
        "-1.005",
        "0.00004",
        "0.00005",
        "0.005",
        "2.5499999999999998",
        "300",
    ],
    "customerid": [
        None,
        "",
        " ",
        "UNKNOWN",
        " UNKNOWN",
        "unknown",
        "42.0",
        "+0042",
        "-0.5",
        "T-1",
    ],
    "country": [
        None,
        "",
        " ",
        "ALDERMARK",
        "\x1cAldermark\u2003",
        "\uffee",
        "\U0001f1e6",
    ],
}


def make_edge_case_lines(count: int = 900) -> list[dict]:
    """Generate invoice lines with source positions spanning the full int64 range.

    Every third line duplicates the default line; the rest have one to three edge-case values.
    """
    rng = random.Random(7)
    positions = [-(2**63), 2**63 - 1, -1, 0]
    positions += [rng.randrange(-(2**62), 2**62) for _ in range(count - len(positions))]
    rows = []
    for i, position in enumerate(positions):
        columns = rng.sample(
            sorted(EDGE_CASE_VALUES), 0 if i % 3 == 0 else rng.randint(1, 3)
        )
        received_at = datetime(2024, 3, 9, 9, 5) + timedelta(
            days=rng.choice([0, 1, 30, 120, 400])
        )
        rows.append(
            DEFAULT_LINE
            | {column: rng.choice(EDGE_CASE_VALUES[column]) for column in columns}
            | {
                "src_pos": position,
                "source_file": f"odd_{received_at:%j}",
                "received_at": received_at,
            }
        )
    return rows


def _make_edge_case_corrections(lines: list[dict]) -> list[dict]:
    rng = random.Random(8)
    target_positions = [line["src_pos"] for line in lines[:40]] + [5, 6, 7]
    corrections = [
        rng.choice(lines)
        | {
            "correction_id": -i,
            "src_pos": rng.choice(target_positions),
            "corrected_at": datetime(2025, 1, rng.randint(1, 2)),
            "is_void": rng.random() < 0.3,
        }
        for i in range(1, 120)
    ]
    return corrections + corrections[:10]


def _with_nulls(rows: list[dict], keep: tuple[str, ...] = ()) -> list[dict]:
    """Return copies of the rows with one column nulled in each, plus one row with all nulled.

    Columns in `keep` are never nulled.
    """
    columns = [name for name in rows[0] if name not in keep]
    rows_with_nulls = [
        row | {columns[i % len(columns)]: None} for i, row in enumerate(rows)
    ]
    return rows_with_nulls + [rows[0] | dict.fromkeys(columns)]


def with_edge_case_rows(data_dir: str) -> dict[str, list[dict]]:
    """Return the tables in `data_dir` with edge-case rows appended."""
    tables = {name: read_stored_rows(data_dir, name) for name in TABLE_SCHEMAS}
    lines = make_edge_case_lines()
    tables["invoice_lines"] += lines
    tables["line_corrections"] += _make_edge_case_corrections(lines)
    for name in (
        "archive_transactions",
        "archive_issues",
        "archive_products",
        "archive_customers",
    ):
        rows = tables[name]
        rows += _with_nulls(rows[: len(rows) // 5]) + rows[-3:]
    tables["archive_customers"].append(
        {"customer_id": "42", "cancelled_amount": Decimal("-1")}
    )
    tables["archive_products"].append({"stock_code": "A1"})
    tickets = _with_nulls(tables["support_tickets"][:60], keep=("ticket_id",))
    tickets += [ticket | {"created_date": date(2001, 1, 1)} for ticket in tickets[:12]]
    tables["support_tickets"] += [
        ticket | {"ticket_id": f"ODD-{i}"} for i, ticket in enumerate(tickets)
    ]
    return tables
