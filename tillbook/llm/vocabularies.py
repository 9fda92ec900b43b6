"""Load tokenizer files once on the driver. They ship with the tasks, so executors need no copy."""

import os

from pyspark.sql import SparkSession

from tillbook.errors import InputError
from tillbook.sources.files import Location


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any Spark-readable path.

    If ``path`` is None, read ``default_name`` from ``$TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(f"Give the path of {default_name}, or set TOKENIZER_DIR.")
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{default_name}"
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"Missing tokenizer file: {path}")
    return location.read_bytes()
