"""Run one job from the command line, e.g. with spark-submit.

    python -m lakeshore list
    python -m lakeshore racing.driver_standings_job /data/lake --show 20
    spark-submit lakeshore/__main__.py trips.clean_trips_job /data/lake --out /data/curated/trips_clean

A job is named ``<module>.<function>`` where the module is one of the job
modules (``racing``, ``trips``, ``streaming.jobs``, ...) and the function
takes ``(spark, data_dir)``. The result is written as Parquet to ``--out``
(which must not exist yet) or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["plans.events", "plans.ingest", "plans.modeling", "plans.racing", "plans.racing_detail",
               "plans.retail", "plans.trip_changes", "plans.trip_reports", "plans.trips", "streaming.jobs"]


def available_jobs() -> dict[str, object]:
    """Every ``<module>.<name>_job`` function of the job modules, by name."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"lakeshore.{name}")
        short = name.removeprefix("plans.")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.endswith("_job") and fn.__module__ == module.__name__:
                jobs[f"{short}.{fname}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="lakeshore", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:55s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see 'list'")

    from lakeshore.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
