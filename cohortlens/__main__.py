"""Run one job from the command line.

    python -m cohortlens <job> <raw_dir> [--out PATH] [--show N]

``raw_dir`` holds the raw tables as ``<table>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing earlier contents); otherwise
the first rows are printed.  Jobs that validate or test end with status 1 if
any check failed.  ``python -m cohortlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m cohortlens", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("raw_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(job_names()))
        return 0
    if a.job not in job_names() or not a.raw_dir:
        p.error(f"unknown job {a.job!r} or missing raw_dir; use --list")
    spark = SparkSession.builder.appName(f"cohortlens-{a.job}").getOrCreate()
    df = getattr(jobs, a.job)(spark, a.raw_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return report_status(df) if a.job.startswith(("validate_", "build_and_test_")) else 0


def report_status(results: DataFrame) -> int:
    """Print the number of results by status; 1 if any has failed."""
    counts = {r["status"]: r["count"] for r in results.groupBy("status").count().collect()}
    print(", ".join(f"{status}: {n}" for status, n in sorted(counts.items())))
    return int(any(status.upper() == "FAIL" for status in counts))


if __name__ == "__main__":
    sys.exit(main())
