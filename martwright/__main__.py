"""Run a job from the command line.

    python -m martwright refresh_reports --root s3a://lake/raw --target s3a://lake/marts --database marts
    python -m martwright orphan_references --root s3a://lake/raw --out s3a://lake/checks/orphans
    spark-submit --py-files martwright.zip martwright/__main__.py bad_dates --root /data/raw

Without ``--out`` the first rows of the result are shown. The session comes
from the environment (``spark-submit`` settings or a local default); jobs that
write need ``spark.checkpoint.dir`` to name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martwright.plans import jobs


def runnable_jobs() -> dict:
    """Every public job of :mod:`martwright.plans.jobs` that takes (spark, root, ...)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder or URI holding the raw tables")
    parser.add_argument("--target", help="folder or URI the job stores into (writing jobs)")
    parser.add_argument("--database", help="catalog database for published tables (writing jobs)")
    parser.add_argument("--out", help="store the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"martwright-{args.job}").getOrCreate()
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.target:
        for name in ("target_root", "quarantine", "path"):
            if name in params:
                kwargs[name] = args.target
    if "database" in params and args.database:
        kwargs["database"] = args.database
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
