"""Exceptions raised by jobs."""


class InputError(ValueError):
    """A required dataset or column is missing or has an invalid schema."""


class ReconciliationError(RuntimeError):
    """Input rows are missing or duplicated in a job's outputs. Raised after they are written."""
