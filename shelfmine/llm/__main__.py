"""Command-line entry point: ``python -m shelfmine.llm <name> <input folder>`` runs one of the `queries`."""

import argparse
import inspect
from collections.abc import Sequence

from shelfmine.llm import queries
from shelfmine.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then save its result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="shelfmine.llm", description="Training data from a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="<name>", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("input_dir", help="folder of the input tables")
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the result as Parquet instead of showing it",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        build_session(f"shelfmine {args.query.__name__}"), args.input_dir
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
