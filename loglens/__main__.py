"""Run the batch access-log job from the command line.

    spark-submit --py-files loglens.zip -m loglens lines  --input s3://logs/lines/ --run s3://shared/run-1
    python -m loglens text     --input /logs/2026/03/ --run /shared/run-2
    python -m loglens archives --input /tables/log_archives/ --run /shared/run-3
    python -m loglens fields   --input /tables/log_fields/ --run /shared/run-4

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of the submitting command.  The report is printed as one
JSON line and written under ``<run>/report``.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from loglens.plans import jobs

JOBS = {
    "lines": jobs.access_log_job,
    "text": jobs.access_log_job_from_text,
    "archives": jobs.access_log_job_from_archives,
    "fields": jobs.fields_to_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Access-log batch job on Spark.")
    parser.add_argument("source", choices=sorted(JOBS), help="kind of input")
    parser.add_argument("--input", required=True, help="input table or text folder")
    parser.add_argument("--run", required=True, help="folder for staged/, report/ and work tables")
    parser.add_argument("--format", default="parquet", help="storage format of the staged table")
    parser.add_argument("--partition-by", nargs="*", default=None, help="staged columns to lay the table out by")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"loglens-{args.source}").getOrCreate()
    result = JOBS[args.source](spark, args.input, args.run, args.format, args.partition_by)
    row = result.report.first()
    print(json.dumps(row.asDict(recursive=True), sort_keys=True, default=str))


if __name__ == "__main__":
    main()
