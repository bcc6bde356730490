"""Command line: list the jobs or run one and store its result.

    python -m marketlens list
    python -m marketlens run gap_rating /data/tables /data/out/gap_rating [--format csv]

A job is any public function of a ``marketlens.plans`` module whose first
two parameters are ``spark`` and ``root``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import marketlens.plans


def jobs() -> dict:
    """Job name to function, for every public (spark, root) function of the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(marketlens.plans.__path__):
        module = importlib.import_module(f"marketlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the input tables")
    run.add_argument("out", help="folder for the result; it must not exist yet")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    found = jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate()
    result = found[args.job](spark, args.root)
    if args.format == "csv":
        from marketlens.sources.writers import write_delimited

        write_delimited(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
