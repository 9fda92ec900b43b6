"""Labels used in the cleaned tables. Dashboards filter on them, so they are a public interface."""

from typing import NamedTuple

# Transaction statuses.
COMPLETED = "Completed"
CANCELLED = "Cancelled/Return"
DATA_ISSUE = "Data Issue"
STATUSES = (COMPLETED, CANCELLED, DATA_ISSUE)

# Placeholders for missing values.
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_DESCRIPTION = "UNKNOWN_DESCRIPTION"

# Customer ID coverage categories.
KNOWN_CUSTOMER_ID = "Known Customer ID"
MISSING_CUSTOMER_ID = "Missing Customer ID"

CANCELLATION_PREFIX = "C"
PRODUCT_CATEGORY = "Retail Product"


class Issue(NamedTuple):
    """A transaction's data quality flag, with its type and description in the issue log."""

    flag: str
    type: str
    description: str


ISSUES = (
    Issue(
        "is_missing_customer_id", "Missing Customer ID", "The line names no customer."
    ),
    Issue(
        "is_missing_description", "Missing Description", "The line has no product text."
    ),
    Issue(
        "is_cancelled_invoice",
        "Cancelled Invoice",
        "The line belongs to a credit invoice.",
    ),
    Issue(
        "is_negative_quantity",
        "Negative Quantity",
        "Units came back or were written off.",
    ),
    Issue("is_zero_quantity", "Zero Quantity", "The line moves no units."),
    Issue(
        "is_zero_or_negative_unit_price",
        "Zero or Negative Unit Price",
        "The line has no readable price above zero.",
    ),
    Issue(
        "is_invalid_invoice_date",
        "Invalid Invoice Date",
        "The line has no readable date.",
    ),
    Issue(
        "is_duplicate_row", "Duplicate Row", "Another line agrees in all eight fields."
    ),
)
