"""Calendar period labels for timestamp_ntz values.

These helpers avoid ``date_format``, which converts through the session time zone.
"""

from collections.abc import Collection

from tillbook.functions.columns import to_sql_literals


def month_label(timestamp: str) -> str:
    """Format a timestamp as a month, such as ``2024-03``."""
    return f"substring(CAST(CAST({timestamp} AS date) AS string), 1, 7)"


def quarter_label(timestamp: str) -> str:
    """Format a timestamp as a calendar quarter, such as ``2024-Q1``."""
    return f"concat(lpad(year({timestamp}), 4, '0'), '-Q', quarter({timestamp}))"


def in_months(months: Collection[str | None]) -> str:
    """Build a predicate matching the given invoice months. ``None`` matches undated lines."""
    month_literals = to_sql_literals(*(month or "" for month in months))
    return (
        f"(coalesce(invoice_year_month, '') IN ({month_literals}))"
        if months
        else "false"
    )
