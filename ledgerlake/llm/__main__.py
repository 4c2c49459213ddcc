"""Run one of the corpus reports on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlake.llm.queries import REPORTS
from ledgerlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m ledgerlake.llm", description=__doc__
    )
    parser.add_argument("report", choices=list(reports))
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the report's other tables",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    options = parser.parse_args(argv)
    report_df = reports[options.report](
        SparkSession.getActiveSession() or build_session(), options.data
    )
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show()


if __name__ == "__main__":
    main()
