"""Run a query or job: ``python -m tillbook COMMAND DATA_DIR --output FOLDER``.

The exit status is 0 on success, 1 if a check failed (its results are saved first), and 2 if an
input is missing or malformed.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.commands import get_commands
from tillbook.errors import ReconciliationError, InputError
from tillbook.jobs.loading import LOADED_TABLES
from tillbook.jobs.refresh import STAGES
from tillbook.jobs.validation import count_failures, validate
from tillbook.plans.validation import DATA_SETS, ISSUES, TRANSACTIONS
from tillbook.session import build_session
from tillbook.sources.exchange import COMPRESSIONS, export_csv
from tillbook.streaming.running import Pace

EXIT_FAILED_CHECKS = 1
EXIT_BAD_INPUT = 2

_MAX_DISPLAY_ROWS = 50

# CLI options keyed by parameter name. Defaults come from each command's signature.
_OPTIONS = {
    "database": {"help": "catalog database for the published tables"},
    "stage": {"required": True, "choices": STAGES},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day that the model may not learn from",
    },
    "level_days": {"type": int, "help": "days from which a country's level is taken"},
    "pattern_weeks": {
        "type": int,
        "help": "weeks from which the weekday pattern is taken",
    },
    "min_confidence": {
        "type": float,
        "help": "least confidence at which a customer is suggested",
    },
    "min_invoices": {
        "type": int,
        "help": "least invoices that a pair of products must share",
    },
    "top": {"type": int, "help": "causes to name per dimension before the remainder"},
    "compression": {
        "choices": COMPRESSIONS,
        "help": "of exported lines; by default, by size",
    },
    "data_set": {"choices": LOADED_TABLES, "help": "what the CSV holds"},
    "reports": {"nargs": "+", "help": "the reports wanted; all by default"},
    "investigations": {
        "nargs": "+",
        "help": "the investigations wanted; all by default",
    },
    "published": {"help": "output location of the job that stored the reports"},
    "workbooks": {"help": "folder with the workbooks, if not the data folder"},
    "csv_files": {"help": "folder with the CSV files, if not the data folder"},
}


def _add_command(subparsers, name: str, command: Callable) -> None:
    doc = inspect.getdoc(command)
    params = inspect.signature(command).parameters
    parser = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
    parser.add_argument(
        "data_dir", help="data folder or, for a report, a published location"
    )
    if "output" in params:
        parser.add_argument(
            "--output", required=True, help="folder for what the job writes"
        )
    else:
        parser.add_argument("--output", help="folder to export the result to, as CSV")
    for option in filter(_OPTIONS.__contains__, params):
        flag = f"--{option.replace('_', '-')}"
        parser.add_argument(flag, default=params[option].default, **_OPTIONS[option])
    if "pace" in params:
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take at once"
        )
        parser.add_argument(
            "--interval", help='keep running and look for files, e.g. "5 minutes"'
        )

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        kwargs = {key: value for key, value in vars(args).items() if key in params}
        if "pace" in params:
            kwargs["pace"] = Pace(args.files_per_batch, args.interval)
        result_df = command(spark, **kwargs)
        should_export = args.output and "output" not in params
        return export_csv(result_df, args.output, name) if should_export else result_df

    parser.set_defaults(run=run)


def _add_validate(subparsers) -> None:
    doc = inspect.getdoc(validate)
    parser = subparsers.add_parser(
        "validate", help=doc.splitlines()[0], description=doc
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    for name in DATA_SETS:
        parser.add_argument(
            f"--{name.replace('_', '-')}", required=True, metavar="PATH"
        )
    for name in (TRANSACTIONS, ISSUES):
        parser.add_argument(f"--{name.replace('_', '-')}-sample", metavar="PATH")

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        options = vars(args)
        samples = {
            name: path for name in DATA_SETS if (path := options.get(f"{name}_sample"))
        }
        return validate(
            spark, {name: options[name] for name in DATA_SETS}, args.output, samples
        )

    parser.set_defaults(run=run)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_commands().items():
        _add_command(subparsers, name, command)
    _add_validate(subparsers)
    return parser


def _has_failed_checks(df: DataFrame) -> bool:
    if "failed_checks" in df.columns:
        return not df.filter("failed_checks > 0").isEmpty()
    if "severity" not in df.columns:
        return False
    return count_failures(df) > 0 if "status" in df.columns else not df.isEmpty()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except (InputError, ReconciliationError) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT if isinstance(error, InputError) else EXIT_FAILED_CHECKS
    result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return EXIT_FAILED_CHECKS if _has_failed_checks(result_df) else 0
