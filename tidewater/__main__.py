"""Command line: run one job over a folder of raw tables and write its result.

    python -m tidewater list
    python -m tidewater JOB TABLES_DIR OUTPUT [--format parquet] [--master local[8]]
                        [--set zone_root=/lake/zones]
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from tidewater import jobs


def available_jobs() -> dict[str, object]:
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding {table}.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a text parameter of the job; may be repeated")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("tidewater").setLevel(logging.INFO)
    known = available_jobs()
    if args.job == "list":
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path (see 'list')")
    from tidewater.session import build_session
    spark = build_session(f"tidewater {args.job}", args.master)
    result = known[args.job](spark, args.tables_dir, **dict(x.split("=", 1) for x in args.set))
    result.write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
