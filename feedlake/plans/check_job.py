"""The integrity check job: read the status lake, judge it, keep the report.

Run as ``python -m feedlake.plans.check_job --lake ROOT --history PATH``;
the process exits with status 1 when an error-severity check fails, so a
scheduler can alert on it, and 0 otherwise (warnings never block).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import integrity as IC
from feedlake.session import freeze, use_utc
from feedlake.sources import lake as K


def integrity_check_job(
    spark: SparkSession, status_paths: str | Iterable[str], history_path: str, as_of: dt.datetime | None = None
) -> tuple[DataFrame, bool]:
    """Compute the five checks over the status lake, append the report, return (check rows, passed)."""
    use_utc(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    checks = freeze(IC.run_integrity_checks(K.read_status(spark, status_paths), as_of))
    IC.append_report(IC.report(checks, as_of), history_path)
    verdict = checks.select("report_passed").limit(1).collect()
    passed = bool(verdict[0][0]) if verdict else True
    return checks, passed


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, action="append", help="status lake root or file (repeatable)")
    parser.add_argument("--history", required=True, help="report history folder (JSON lines)")
    parser.add_argument("--as-of", help="judge freshness at this ISO time (default: now)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("feedlake-checks").getOrCreate()
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
    checks, passed = integrity_check_job(spark, args.lake, args.history, as_of)
    for row in checks.orderBy("ordinal").collect():
        print(f"[{row.label}] {row.name}: observed={row.observed} ({row.detail})")
    return 0 if passed else 1


if __name__ == "__main__":
    sys.exit(main())
