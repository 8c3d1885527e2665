"""Run a corpus query on a directory of tables, and show or write the result."""

import argparse
import inspect
from collections.abc import Sequence

from ordersentry.llm import queries
from ordersentry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if job.__module__ == queries.__name__}
    parser = argparse.ArgumentParser(prog="ordersentry.llm", description=__doc__)
    parser.add_argument("query", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result_df = jobs[args.query](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
