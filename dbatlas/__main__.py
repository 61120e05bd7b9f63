"""Command line: run one job over a snapshot folder.

    python -m dbatlas table_summary /data/snapshot --show 20
    python -m dbatlas full_documentation_run /data/snapshot
    python -m dbatlas duplicate_indexes /data/snapshot --out /data/audits/duplicate_indexes

Results are shown, or written as Parquet with ``--out``. Without a cluster
session the job runs on a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dbatlas import jobs
from dbatlas.session import local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dbatlas", description="Document and audit database catalog snapshots on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="snapshot folder (catalog relations and plain tables)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
