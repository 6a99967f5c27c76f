"""The command line: `python -m pulsegrid.llm QUERY DATA_DIR OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pulsegrid.llm import queries
from pulsegrid.session import session_builder


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus query in the session that the deployment provides, and save its result."""
    by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("pulsegrid.llm", description=queries.__doc__)
    parser.add_argument("query", choices=by_name, metavar="query", help="%(choices)s")
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument(
        "output", help="a new folder for the result and whatever the query keeps"
    )
    options = parser.parse_args(arguments)
    query = by_name[options.query]
    kept = (
        [f"{options.output}/kept"]
        if "output" in inspect.signature(query).parameters
        else []
    )
    result = query(session_builder().getOrCreate(), options.data_dir, *kept)
    result.write.parquet(f"{options.output}/result")


if __name__ == "__main__":
    main()
