"""Run one job from the command line.

    python -m adrank top_products /data/tables --out /data/out/top_products
    python -m adrank latest_recommendations /data/tables --show 20 --param advertiser_id=ABC

Without ``--out`` the result is shown; ``--out`` must name a folder that does
not exist yet. ``--param name=value`` passes a job
parameter; ``--master`` sets the Spark master for a local run.
"""

from __future__ import annotations

import argparse
import inspect

from adrank import jobs
from adrank.session import build_session


def available_jobs() -> dict:
    """Job name to function, for every ``*_job`` in ``adrank.jobs``."""
    return {
        name[: -len("_job")]: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if name.endswith("_job") and not name.startswith("_")
    }


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m adrank", description="Run an adrank job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    params = {}
    known = inspect.signature(registry[args.job]).parameters
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in known:
            parser.error(f"{args.job} has no parameter {name}")
        # Numbers are read as the default's type; everything else, ids above all, stays text.
        kind = type(known[name].default)
        params[name] = kind(value) if kind in (int, float) else value
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
