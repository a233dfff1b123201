"""Run one ledger job from the command line and write its result.

    python -m eurotally list_clients /data/ledger /out/list_clients
    spark-submit --py-files eurotally.zip eurotally/__main__.py results_summary /data/ledger /out/summary

The job reads its tables from the folder given and writes the result as
Parquet (or ``--format json|csv``) to the output folder, which must not exist yet.
``python -m eurotally --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from eurotally.plans import admin, audit, changelog, feeds, ledger, registry, streams
from eurotally.session import build_session

MODULES = [ledger, registry, feeds, changelog, admin, audit, streams]


def jobs() -> dict:
    """Every public job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module.__name__ and not name.startswith("_") \
                    and name not in ("transactions_of", "summed_transactions_of"):
                found[name] = func
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eurotally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, func in sorted(available.items()):
            summary = (func.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    spark = build_session()
    result = available[args.job](spark, args.tables)
    result.write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
