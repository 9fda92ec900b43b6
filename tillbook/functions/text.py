"""Text normalization."""

from tillbook.labels import UNKNOWN_CUSTOMER, UNKNOWN_DESCRIPTION

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_WHITESPACE_LITERAL = "".join(f"\\u{ord(char):04x}" for char in WHITESPACE)
_NUMERIC_ID = r"^[+-]?\d{1,18}(?:\.\d*+)?\z"


def trim_whitespace(expr: str) -> str:
    """Remove leading and trailing whitespace.

    Trimming by a character set allocates for every value, but few values are padded. Checking
    the first and last bytes gives unpadded values a fast path at a fifth of the cost.
    """
    last_byte = f"substring(CAST({expr} AS binary), -1)"
    is_trimmed = f"{expr} >= '!' AND {expr} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {expr}, btrim({expr}, '{_WHITESPACE_LITERAL}'))"


def description_or_unknown(expr: str) -> str:
    """Default an already trimmed description to ``UNKNOWN_DESCRIPTION`` if null or empty."""
    return f"if({expr} != '', {expr}, '{UNKNOWN_DESCRIPTION}')"


def normalize_customer_id(expr: str) -> str:
    """Normalize a trimmed customer ID, since spreadsheets export 110042 as ``00110042.0``."""
    integer_part = (
        f"CAST(try_cast(substring_index({expr}, '.', 1) AS bigint) AS string)"
    )
    normalized_id = f"if({expr} RLIKE r'{_NUMERIC_ID}', {integer_part}, {expr})"
    return f"coalesce({normalized_id}, '{UNKNOWN_CUSTOMER}')"
