"""Schemas for every table the library reads or exchanges, as column name -> SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Maps source workbook and CSV headers to cleaned column names.
HEADER_TO_COLUMN = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
HEADERS = tuple(HEADER_TO_COLUMN)
RAW_COLUMNS = tuple(header.lower() for header in HEADERS)
LINE_COLUMNS = tuple(HEADER_TO_COLUMN.values())

# Composite key that identifies a delivered file across all outlets.
FILE_KEY = ("file_kind", "file_name")

QUANTITY_TYPE = "decimal(14,3)"
PRICE_TYPE = "decimal(14,4)"
AMOUNT_TYPE = "decimal(29,7)"
MONEY_TYPE = "decimal(20,2)"

RAW_LINES = {"src_pos": "bigint", **dict.fromkeys(RAW_COLUMNS, "string")}

INVOICE_LINES = {**RAW_LINES, "source_file": "string", "received_at": "timestamp_ntz"}

LINE_CORRECTIONS = {
    "correction_id": "bigint",
    "corrected_at": "timestamp_ntz",
    "is_void": "boolean",
    **RAW_LINES,
}

TRANSACTIONS = {
    "raw_row_id": "bigint",
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": QUANTITY_TYPE,
    "invoice_date": "timestamp_ntz",
    "unit_price": PRICE_TYPE,
    "customer_id": "string",
    "has_customer_id": "boolean",
    "country": "string",
    "transaction_status": "string",
    "line_revenue": AMOUNT_TYPE,
    "completed_sales_amount": AMOUNT_TYPE,
    "cancelled_amount": AMOUNT_TYPE,
    "invoice_year": "int",
    "invoice_month": "int",
    "invoice_day": "int",
    "invoice_hour": "int",
    "invoice_year_month": "string",
    "is_cancelled_invoice": "boolean",
    "is_negative_quantity": "boolean",
    "is_zero_quantity": "boolean",
    "is_missing_description": "boolean",
    "is_missing_customer_id": "boolean",
    "is_invalid_invoice_date": "boolean",
    "is_zero_or_negative_unit_price": "boolean",
    "is_duplicate_row": "boolean",
}
FLAG_COLUMNS = tuple(
    name for name, sql_type in TRANSACTIONS.items() if sql_type == "boolean"
)

# External systems encode booleans in different ways, so flags are loaded as strings for validation.
DELIVERED_TRANSACTIONS = {**TRANSACTIONS, **dict.fromkeys(FLAG_COLUMNS, "string")}

PRODUCTS = {
    "stock_code": "string",
    "product_description": "string",
    "product_category": "string",
    "avg_unit_price": MONEY_TYPE,
    "min_unit_price": MONEY_TYPE,
    "max_unit_price": MONEY_TYPE,
    "transaction_line_count": "bigint",
    "completed_line_count": "bigint",
}

CUSTOMERS = {
    "customer_id": "string",
    "country": "string",
    "first_invoice_date": "timestamp_ntz",
    "last_invoice_date": "timestamp_ntz",
    "transaction_line_count": "bigint",
    "completed_sales_amount": MONEY_TYPE,
    "cancelled_amount": MONEY_TYPE,
}

ISSUE_LOG = {
    "raw_row_id": "bigint",
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "customer_id": "string",
    "country": "string",
    "transaction_status": "string",
    "issue_type": "string",
    "issue_description": "string",
}

METRICS = {"metric": "string", "value": MONEY_TYPE}

ANNOUNCED_METRICS = {
    "report_name": "string",
    "metric": "string",
    "metric_value": MONEY_TYPE,
}

SUPPORT_TICKETS = {
    "ticket_id": "string",
    "created_date": "date",
    "reported_by": "string",
    "category": "string",
    "priority": "string",
    "affected_report": "string",
    "issue_summary": "string",
    "reported_symptom": "string",
    "suspected_area": "string",
    "linked_metric": "string",
    "expected_value": "string",
    "observed_value": "string",
    "root_cause_hypothesis": "string",
    "current_status": "string",
    "business_impact": "string",
}

TICKET_PLAYBOOK = {
    "linked_metric": "string",
    "expected_template": "string",
    "observed_template": "string",
    "evidence_template": "string",
    "recommended_action": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
