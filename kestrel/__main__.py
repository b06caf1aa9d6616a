"""Command line: list the jobs, or run one over a data folder.

    python -m kestrel list
    python -m kestrel run trips.trip_hourly_stats --data-dir /data/lake \\
        --work-dir hdfs:///shared/kestrel [--out /data/out/hourly] [--show 20]

A job is any function of a ``kestrel.plans`` or ``kestrel.streaming``
module whose first two parameters are ``spark`` and ``data_dir``.  Without
``--out`` the first rows are printed; with it the result is written as
Parquet, replacing the target.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from typing import Callable

JOB_MODULES = ["plans.fleet", "plans.fleet_loads", "plans.movement", "plans.posts", "plans.trips", "plans.api_ingest",
               "plans.devices", "plans.utilisation", "streaming.sentiment", "streaming.telemetry"]


def jobs() -> dict[str, Callable]:
    """Job name (``<module>.<function>``) -> function."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"kestrel.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{module_name.split('.')[-1]}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--work-dir", help="shared folder for written tables (spark.checkpoint.dir)")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m kestrel list'", file=sys.stderr)
        return 2
    from kestrel.config import build_session
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.work_dir:
        conf["spark.checkpoint.dir"] = args.work_dir
    spark = build_session(master=args.master, conf=conf)
    if args.work_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.work_dir)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
