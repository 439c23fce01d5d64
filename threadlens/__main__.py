"""Run one job from the command line.

    python -m threadlens --list
    python -m threadlens title_word_scores /data/forum --output /reports --show 20

The job reads ``<data_dir>/<table>.parquet``; ``--output`` sets the root under
which jobs save their reports and extracts, and ``--run`` names the run, whose
reports are then written once; without it every job writes to fresh folders.
"""

from __future__ import annotations

import argparse
import inspect

from threadlens import jobs
from threadlens.session import OUTPUT_ROOT_KEY, RUN_KEY, build_session


def available_jobs() -> dict[str, str]:
    """Job name to its one-line description."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadlens", description="Run a threadlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--output", default=None, help="root folder for saved output")
    parser.add_argument("--run", default=None, help="name of the run")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    catalog = available_jobs()
    if args.list or not args.job:
        for name, doc in sorted(catalog.items()):
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("data_dir is required")
    given = {OUTPUT_ROOT_KEY: args.output, RUN_KEY: args.run}
    spark = build_session(args.master, conf={key: value for key, value in given.items() if value})
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
