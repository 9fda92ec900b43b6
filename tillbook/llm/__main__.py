"""Run a corpus report: ``python -m tillbook.llm REPORT DATA_DIR --output FOLDER``."""

import argparse
import inspect

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources.warehouse import open_warehouse


def main() -> None:
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="folder with the input tables")
            subparser.add_argument(
                "--output", help="location at which to publish the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = build_session(args.master)
    result = args.query(spark, args.data_dir)
    if args.output:
        result = open_warehouse(spark, args.output).publish(args.query.__name__, result)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
