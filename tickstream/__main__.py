"""Run one batch job over a data folder: ``python -m tickstream JOB DATA_DIR [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``python -m tickstream --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tickstream.plans import (archive_jobs, dashboard_jobs, frame_jobs, log_jobs, metrics_jobs,
                              serving_jobs)

_MODULES = (metrics_jobs, log_jobs, frame_jobs, serving_jobs, archive_jobs, dashboard_jobs)


def jobs() -> dict:
    """Every ``*_job`` function of the plans, by job name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickstream", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet at this new path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    from tickstream.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
