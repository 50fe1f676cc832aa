"""Command line: build communications, responses and the report from a folder of CRM tables.

    python -m touchline --tables /data/crm --out /data/report [--start-stage 1] [--name-filters]

Runs on the session that ``spark-submit`` or the environment provides; with
no master configured it starts a local one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchline.config import DEFAULT_CONFIG
from touchline.plans.pipeline import run_response_report
from touchline.sources.tables import CrmTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder for the communications, responses and report tables")
    parser.add_argument("--start-stage", type=int, default=0, choices=(0, 1, 2), help="resume from this stage")
    parser.add_argument("--name-filters", action="store_true", help="keep only kids/adult dolphin/casatka requests")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("touchline").getOrCreate()
    config = DEFAULT_CONFIG.with_name_filters() if args.name_filters else DEFAULT_CONFIG
    report = run_response_report(CrmTables.load(spark, args.tables), args.out, args.start_stage, config)
    totals = report.groupBy("crm_prod_nm").agg({"request_cnt": "sum", "issue_cnt": "sum"}).orderBy("crm_prod_nm")
    totals.show(truncate=False)


if __name__ == "__main__":
    main()
