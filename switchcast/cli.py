"""Command-line interface: ``python -m switchcast <query> <data> [options]``.

A query's keyword arguments become its options, and ``--as-of`` defaults to the current time.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from switchcast.queries.catalog import QUERIES
from switchcast.session import build_session

# argparse settings for each supported type annotation.
_OPTIONS = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[datetime]": {"type": datetime.fromisoformat, "nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
}


def _add_query_subcommand(subparsers, name: str, query: Callable) -> None:
    command = subparsers.add_parser(name, help=query.__doc__, description=query.__doc__)
    command.add_argument(
        "data_dir", metavar="data", help="a data folder or a .toml locations file"
    )
    command.add_argument("--save", help="write the result to this new Parquet folder")
    command.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )
    for parameter in inspect.signature(query).parameters.values():
        if (
            parameter.default is not parameter.empty
            and parameter.annotation in _OPTIONS
        ):
            default = datetime.now() if parameter.name == "as_of" else parameter.default
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag, default=default, **_OPTIONS[parameter.annotation]
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="switchcast")
    subparsers = parser.add_subparsers(dest="command", metavar="query", required=True)
    for name, query in QUERIES.items():
        _add_query_subcommand(subparsers, name, query)
    options = vars(parser.parse_args(argv))
    name, output_path, num_rows = (
        options.pop(key) for key in ("command", "save", "show")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("switchcast").setLevel(logging.INFO)
    result_df = QUERIES[name](build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
