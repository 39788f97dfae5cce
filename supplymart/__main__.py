"""Command line: run a build or any job over a folder of raw tables.

    python -m supplymart rebuild /data/raw
    python -m supplymart run worst_outlets /data/raw --show 20
    python -m supplymart run fill_rate_by_outlet /data/raw --out /data/exports/fill_rate
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from supplymart.plans import analysis, builds, changes, core, freight, listings, reports
from supplymart.session import build_session
from supplymart.streaming import closed_days, ingest, upsert

_MODULES = [core, freight, reports, listings, analysis, changes, builds, ingest, closed_days, upsert]


def jobs() -> dict:
    """Every public job of the form ``(spark, base_dir) -> DataFrame``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplymart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    rebuild = sub.add_parser("rebuild", help="run the core, freight, listing and price-gap builds")
    rebuild.add_argument("base_dir")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("base_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", default=None, help="write the result as Parquet here (replaced)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    if args.command == "rebuild":
        builds.rebuild_all_marts(spark, args.base_dir).show(100, truncate=False)
        return 0
    df = jobs()[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
