"""Apply one corpus operator to the tables of a data folder, and show or write its report."""

import argparse
import inspect
from collections.abc import Sequence

from payoutlake.llm import queries
from payoutlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected by `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="payoutlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(report) is queries and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder of input tables"
            )
            subparser.add_argument(
                "--output",
                help="a new folder for the report; without it the first rows are shown",
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    result_df = args.report(build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
