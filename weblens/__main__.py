"""Command line: ``python -m weblens <job> <log path> <lookup path> <output folder> [<manifest>]``.

With a delivery manifest, a warning tells of log files that are not complete.

Exit status 0 on success, 2 on a usage error, 1 when the run fails.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from weblens.plans.reports import UsageError, run_report
from weblens.session import build_session


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) not in (4, 5):
        print("usage: python -m weblens <CountryRequestCount|CountryURLCount|URLCountryList> "
              "<log path> <lookup path> <output folder> [<manifest>]", file=sys.stderr)
        return 2
    session = spark or build_session("weblens-report")
    try:
        run_report(session, *args[:4], manifest_path=args[4] if len(args) == 5 else None).count()
    except UsageError as err:
        print(err, file=sys.stderr)
        return 2
    except Exception as err:
        print(f"report failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
