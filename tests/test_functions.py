"""Tests for trimming, parsing and decimal arithmetic expressions. All values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import StructType

from tests.helpers import make_df, to_tuples
from tillbook import schemas
from tillbook.functions.columns import to_sql_literals
from tillbook.functions.money import cents, difference, percent, ratio
from tillbook.functions.parsing import parse_decimal, parse_flag, parse_timestamp
from tillbook.functions.periods import month_label, quarter_label
from tillbook.functions.templates import fill_template
from tillbook.functions.text import WHITESPACE, normalize_customer_id, trim_whitespace


def evaluate(spark, expression: str, values, dtype: str = "string") -> dict:
    df = make_df(spark, [{"cell": value} for value in values], {"cell": dtype})
    return dict(to_tuples(df.selectExpr("cell", expression)))


def test_trim_whitespace_matches_python_strip(spark):
    edges = [
        "",
        *WHITESPACE,
        "a",
        "!",
        "~",
        "\x7f",
        "\x00",
        "é",
        "\u200b",
        "à",
        "\U0001f381",
    ]
    values = [
        left + middle + right
        for left in edges
        for right in edges
        for middle in ("", "x y")
    ]
    assert evaluate(spark, trim_whitespace("cell"), values) == {
        v: v.strip() for v in values
    }


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid = {
        "5.": "5",
        "-.5": "-0.5",
        "+3": "3",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0.000499999999999999999999999999999999999999999": "0",
        "1.250000E+00": "1.25",
        "5.e-1": "0.5",
        "0e999": "0",
        "1e-999999999": "0",
        "1e-99999999999999999999": "0",
        "0" * 60 + "7": "7",
        "99999999999.9994": "99999999999.999",
    }
    invalid = [None, "", ".", "e5", "1e", "1,2", "NaN", "Infinity"]
    invalid += ["\uff11\uff12", "1d", "0x1", "\x011"]
    overflowing = [
        "99999999999.9995",
        "1" * 16,
        "1e999999999",
        "1e99999999999999999999",
    ]
    expected = {text: Decimal(number) for text, number in valid.items()}
    expected |= dict.fromkeys(invalid + overflowing)
    assert (
        evaluate(spark, parse_decimal("cell", schemas.QUANTITY_TYPE), expected)
        == expected
    )


def test_parse_timestamp_accepts_only_four_formats(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    expected = {
        "2024-03-10 02:30:00": dst_gap_timestamp,
        "2024-03-10T02:30:00": dst_gap_timestamp,
        "3/10/2024 2:30": dst_gap_timestamp,
        "03/10/2024 02:30": dst_gap_timestamp,
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "13/1/2024 0:00",
        "1/1/0000 0:00",
        "1/1/2024 24:00",
    ]
    invalid += ["2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    unsupported_formats = ["2024", "2024-1-1", "1/1/2024", "now"]
    unsupported_formats += ["2024-01-01 10:00", "2024-01-01T10:00:00Z"]
    expected |= dict.fromkeys(invalid + unsupported_formats)
    assert evaluate(spark, parse_timestamp("cell"), expected) == expected


def test_period_labels_keep_four_digit_years(spark):
    ts = parse_timestamp("cell")
    labels = evaluate(
        spark, f"{month_label(ts)} || ' ' || {quarter_label(ts)}", ["0987-12-31"]
    )
    assert labels == {"0987-12-31": "0987-12 0987-Q4"}


def test_normalizes_numeric_customer_ids(spark):
    expected = {
        "+00120.7": "120",
        "-0.5": "0",
        "17850.": "17850",
        "-7": "-7",
        None: "UNKNOWN",
    }
    expected |= {v: v for v in ("", ".5", "1e3", "TR-1", "1" * 19, "9" * 18, "\uff11")}
    assert evaluate(spark, normalize_customer_id("cell"), expected) == expected


@pytest.mark.parametrize(
    "kind, raised, lowered",
    [
        (
            "string",
            ["True", "true", "1"],
            ["TRUE", "yes", " true", "1.0", "0", "", None],
        ),
        ("int", [1], [0, 2, None]),
        ("boolean", [True], [False, None]),
    ],
)
def test_parse_flag_returns_true_only_for_exact_matches(spark, kind, raised, lowered):
    data_type = StructType.fromDDL(f"cell {kind}")[0].dataType
    expected = dict.fromkeys(raised, True) | dict.fromkeys(lowered, False)
    assert evaluate(spark, parse_flag("cell", data_type), expected, kind) == expected


def round_half_up(value: Fraction) -> Fraction:
    return Fraction(int(abs(value) * 100 + Fraction(1, 2)), 100) * (
        1 if value > 0 else -1
    )


def test_ratio_avoids_double_rounding_near_half_cent(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        count = rng.randint(1, 10 ** rng.randint(0, 12))
        half_cents = rng.randint(-(10**9), 10**9) * 2 + 1
        unscaled_amount = half_cents * 50_000 * count + rng.choice([-1, 0, 1])
        rows.append({"amount": Decimal(f"{unscaled_amount}e-7"), "count": count})
    df = make_df(spark, rows, {"amount": schemas.AMOUNT_TYPE, "count": "bigint"})
    for amount, count, quotient in to_tuples(
        df.selectExpr("*", ratio("amount", "count"))
    ):
        assert quotient == round_half_up(Fraction(amount) / count)


def test_division_by_zero_returns_null_and_difference_preserves_scale(spark):
    sums = ["CAST(1.0049996 AS decimal(38,7))", "CAST(1 AS decimal(38,7))"]
    df = spark.range(1).selectExpr(
        percent("1", "id"), percent("1", "8"), cents(difference(*sums))
    )
    assert to_tuples(df) == [(None, Decimal("12.5"), Decimal(0))]


def test_fill_template_formats_numbers_and_preserves_other_placeholders(spark):
    metrics_df = spark.sql(
        "SELECT 12345L AS n, -1234.5 AS loss, 0.07D AS rate, int(NULL) AS gap, 'x' AS s"
    )
    template = to_sql_literals(
        "{n} {n} ${loss} {rate}% {gap} {s} {other} {{n}} it's \\"
    )
    rendered = metrics_df.selectExpr(
        fill_template(template, metrics_df.schema)
    ).first()[0]
    assert (
        rendered == "12,345 12,345 $-1,234.50 0.07% {gap} {s} {other} {12,345} it's \\"
    )
