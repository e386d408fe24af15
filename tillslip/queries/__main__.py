"""Run a predefined query against a directory of input tables, and display or save the result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tillslip.queries import (
    crawling,
    drift,
    estimates,
    ingestion,
    learning,
    maintenance,
    marts,
    matching,
    prices,
    quality,
    streams,
)
from tillslip.session import build_session

MODULES = (
    ingestion,
    drift,
    marts,
    prices,
    quality,
    maintenance,
    crawling,
    streams,
    matching,
    estimates,
    learning,
)


def all_queries() -> list[Callable]:
    """Return the public functions defined in ``MODULES`` that take ``(spark, data_dir)``."""
    public_members = (
        member
        for module in MODULES
        for name, member in vars(module).items()
        if not name.startswith("_")
    )
    module_names = {module.__name__ for module in MODULES}
    functions = (
        member
        for member in public_members
        if inspect.isfunction(member) and member.__module__ in module_names
    )
    return [
        function
        for function in functions
        if "data_dir" in inspect.signature(function).parameters
    ]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillslip.queries", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in all_queries():
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
