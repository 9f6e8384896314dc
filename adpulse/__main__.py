"""Run one job over a folder of stored tables and write its result.

    python -m adpulse top_ads_excluding_heavy /data/ads /data/out/top_ads
    python -m adpulse --list

Jobs are the public ``(spark, base_dir)`` functions of the ``adpulse.plans``
modules.  The result is written as Parquet; the session's own master and
settings apply unless ``--master`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import adpulse.plans


def available_jobs() -> dict[str, object]:
    """Public job functions of ``adpulse.plans``, by name."""
    jobs = {}
    for info in pkgutil.iter_modules(adpulse.plans.__path__):
        module = importlib.import_module(f"adpulse.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--mode", default="errorifexists", help="write mode (overwrite, append, ...)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if not (args.job and args.base_dir and args.out):
        parser.error("job, base_dir and out are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from adpulse.session import build_session

    spark = build_session(args.master, f"adpulse-{args.job}")
    jobs[args.job](spark, args.base_dir).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
