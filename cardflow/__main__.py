"""Run one query from the command line.

    python -m cardflow <query> <data_dir> [--show N] [--out PATH]

``data_dir`` holds the input tables as ``<name>.parquet``. Without
``--out`` the first rows are printed; with it the result is written as
Parquet to PATH. ``python -m cardflow --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardflow import jobs
from cardflow.session import build_session


def available() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != "cardflow.jobs":
            continue
        if inspect.isclass(fn) or name == "layers":
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"]:
            out[getattr(fn, "__name__", name)] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query or missing data_dir: {args.query}")
    spark = build_session(args.master)
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
