"""Run one job from the command line and write its result.

    python -m harvestlake <job> <data_dir> <output> [--format parquet] [--show 20]
        [--option store=/data/price_store] [--option top_n=3]

``data_dir`` holds the input tables as ``<name>.parquet``. The result is
written to ``output`` in the given format; ``output`` must not exist yet. Each
``--option name=value`` is passed to the job's parameter of that name; numbers,
booleans and tuples are written as in Python.

    python -m harvestlake import_csv <exports> <data_dir>/order_export.parquet --option table=order_export

Import jobs turn exported files into the tables that the other jobs read.

    python -m harvestlake <stream> <inbox> <output> --option checkpoint=/chk/spend
        [--option every="5 minutes"]

A stream processes the files that arrived in ``inbox`` since its last run and
stops or, with ``every``, keeps running. Its output is added to ``output``.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from harvestlake.plans.catalog_of_jobs import FILE_JOBS, JOBS
from harvestlake.plans.streams import STREAMS
from harvestlake.session import build_session


def _option(text: str) -> tuple[str, object]:
    """A name and its value, which is a text unless it reads as a Python literal."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="harvestlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS | FILE_JOBS | STREAMS))
    parser.add_argument("data_dir", help="folder of the tables, exported files, or the inbox of a stream")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    parser.add_argument("--option", type=_option, action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    options = dict(args.option)
    if args.job in STREAMS and "checkpoint" not in options:
        parser.error("a stream needs --option checkpoint=<folder>")

    existing = SparkSession.getActiveSession()
    spark = existing or build_session()
    if args.job in STREAMS:
        STREAMS[args.job](spark, args.data_dir, args.output, **options).awaitTermination()
    else:
        result = (JOBS | FILE_JOBS)[args.job](spark, args.data_dir, **options)
        result.write.mode("errorifexists").format(args.format).save(args.output)
        if args.show:
            spark.read.format(args.format).load(args.output).show(args.show, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
