"""Command line: run the warehouse jobs or a report with spark-submit.

    spark-submit --py-files churnmart.zip churnmart/__main__.py ingest  --sources DIR --warehouse DIR
    spark-submit ... churnmart/__main__.py promote --sources DIR --warehouse DIR [--linked]
    spark-submit ... churnmart/__main__.py report  --sources DIR --name churn_kpis --out DIR

or ``python -m churnmart ...`` on a machine with the package installed.
"""

from __future__ import annotations

import argparse
import json

from churnmart.plans import customers, jobs, quality, reports, staging
from churnmart.session import build_session
from churnmart.sources.warehouse import Warehouse

REPORTS = {
    "churn_kpis": reports.churn_kpis_report,
    "churn_trend": reports.churn_trend_report,
    "revenue_lost": reports.revenue_lost_report,
    "revenue_lost_by_state": reports.revenue_lost_by_state_report,
    "tenure_analysis": reports.tenure_analysis_report,
    "customer_segments": reports.customer_segments_report,
    "churn_by_demographics": reports.churn_by_demographics_report,
    "churn_by_location": reports.churn_by_location_report,
    "churn_rollup_location": reports.churn_rollup_location_report,
    "top_churn_cities": reports.top_churn_cities_report,
    "service_usage": reports.service_usage_report,
    "churn_by_service_bundle": reports.churn_by_service_bundle_report,
    "monthly_distinct_kpis": reports.monthly_distinct_kpis_report,
    "customer_current_state": customers.customer_current_state_report,
    "churn_events": customers.churn_events_report,
    "cohort_retention": customers.cohort_retention_report,
    "customer_history": customers.customer_history_report,
    "monthly_net_adds": customers.monthly_net_adds_report,
    "churn_reasons": customers.churn_reasons_report,
    "churn_by_satisfaction": customers.churn_by_satisfaction_report,
    "stg_churn_clean": staging.stg_churn_clean_report,
    "column_mapping": staging.column_mapping_report,
    "source_status": staging.source_status_report,
    "quarantine_rows": quality.quarantine_rows_report,
    "source_profile": quality.source_profile_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "promote"):
        p = sub.add_parser(name)
        p.add_argument("--sources", required=True, help="folder of source tables")
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
        p.add_argument("--snapshot-date", help="date for a flat extract without snapshot dates")
        p.add_argument("--dates", type=int, nargs="+", help="snapshot dates to promote, as yyyyMMdd (all staged ones by default)")
        p.add_argument("--linked", action="store_true", help="fill all five fact keys (promote)")
    r = sub.add_parser("report")
    r.add_argument("--sources", required=True)
    r.add_argument("--name", required=True, choices=sorted(REPORTS))
    r.add_argument("--out", required=True, help="folder for the report as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "ingest":
        report = jobs.ingest(Warehouse(spark, args.warehouse), args.sources, snapshot_date=args.snapshot_date)
        print(json.dumps({"rows": report.rows, "notes": report.notes}, default=str))
    elif args.command == "promote":
        report = jobs.promote(Warehouse(spark, args.warehouse), args.sources, dates=args.dates, linked=args.linked)
        print(json.dumps({"rows": report.rows}, default=str))
    else:
        REPORTS[args.name](spark, args.sources).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
