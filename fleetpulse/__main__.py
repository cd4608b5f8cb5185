"""Command line: run one job over a folder of tables.

    python -m fleetpulse --list
    python -m fleetpulse window_metrics /data/bus --out /data/results/window_metrics
    python -m fleetpulse snapshot_at_instant /data/bus --param date=2026-09-07 --param clock=07:30

Without ``--out`` the first rows are printed. Outputs and checkpoints of jobs
that keep tables go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetpulse.plans import batch, streams


def jobs() -> dict:
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                # A "_job" suffix only avoids a clash with an operator of the same name.
                base = name.removesuffix("_job")
                found[base if base != name and hasattr(module, base) else name] = fn
    return found


def typed_params(job, given: list[str]) -> dict:
    """``name=value`` texts as the types that the job declares for them."""
    declared = inspect.signature(job).parameters
    found = {}
    for name, value in (p.split("=", 1) for p in given):
        kinds = str(declared[name].annotation).split(" | ") if name in declared else []
        found[name] = int(value) if "int" in kinds else float(value) if "float" in kinds else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter name=value")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    params = typed_params(table[args.job], args.param)
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
