"""Run one job from the command line and write its result.

    python -m docharvest JOB TABLES_DIR --out PATH [--format parquet] [--param key=value ...]

Under ``spark-submit`` the session comes from the submit configuration; run
directly, a local session is built.  Job parameters are passed as strings
(``--param sender='<agent@example.com>' --param run_date=2026-06-30``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from docharvest.plans import history_jobs, listing_jobs, mail_jobs, market_jobs, page_jobs, property_jobs, snapshot_jobs

MODULES = (listing_jobs, snapshot_jobs, page_jobs, history_jobs, market_jobs, property_jobs, mail_jobs)


def jobs() -> dict:
    """Every public job: functions taking ``(spark, tables_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _params(fn, pairs: list[str]) -> dict:
    """``key=value`` strings, converted to the type of the job's default."""
    signature = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep or key not in signature:
            raise SystemExit(f"--param needs key=value with a parameter of the job, got {pair!r}")
        default = signature[key].default
        out[key] = int(value) if isinstance(default, int) and not isinstance(default, bool) else value
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="docharvest", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"docharvest-{args.job}").getOrCreate()
    job = available[args.job]
    result = job(spark, args.tables_dir, **_params(job, args.param))
    result.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
