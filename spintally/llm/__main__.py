"""Run one corpus query on a data directory, and write its result to a new Parquet directory."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spintally.llm import queries
from spintally.scratch import temporary_workspaces
from spintally.session import build_session

_FUNCTIONS = inspect.getmembers(queries, inspect.isfunction)
QUERIES = {
    name: query for name, query in _FUNCTIONS if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m spintally.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_workspaces():
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
