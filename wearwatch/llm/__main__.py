"""Command-line entry point: run one corpus query over a folder of tables and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from wearwatch.llm import queries
from wearwatch.runtime.scratch import scratch_scope
from wearwatch.runtime.session import build_session
from wearwatch.sources.folder import Folder


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the named query to ``<output>/result`` and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="wearwatch.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data", help="the folder of the corpus tables")
            subparser.add_argument(
                "output",
                help="the folder for the result, and for the archive if there is one",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    output = Folder(build_session(args.master), args.output)
    query_kwargs = (
        {"output": (output / "archive").path}
        if "output" in inspect.signature(args.query).parameters
        else {}
    )
    with scratch_scope():
        result_df = output.publish(
            "result", args.query(output.spark, args.data, **query_kwargs)
        )
    result_df.show()


if __name__ == "__main__":
    main()
