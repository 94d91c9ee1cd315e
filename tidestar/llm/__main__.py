"""Run one of the corpus jobs over a folder of tables, and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tidestar.llm import jobs
from tidestar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidestar.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir")
            subparser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
