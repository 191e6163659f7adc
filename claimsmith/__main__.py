"""Command line for scheduled runs (the cluster master and resources come
from spark-defaults or ``PYSPARK_SUBMIT_ARGS``):

    python -m claimsmith daily --landing /landing --archive /archive \\
        --tables /warehouse/claims --catalog /data/catalog
    python -m claimsmith report payout_and_fees --catalog /data/catalog --out /reports/payout

``daily`` ingests new landing files, loads the typed claims table and the
star schema and writes the payout report; ``report`` runs one report job
over a catalog folder and writes it as Parquet.
"""

from __future__ import annotations

import argparse

from claimsmith.catalog import table
from claimsmith.plans import daily, ingest, monitoring, reports, warehouse
from claimsmith.session import build_session

REPORTS = {
    "payout_and_fees": reports.run_payout_and_fees,
    "provider_payout_report": reports.run_provider_payout_report,
    "status_summary": reports.run_status_summary,
    "patient_claim_summary": reports.run_patient_claim_summary,
    "star_payout_report": warehouse.run_star_payout_report,
    "monthly_payout_by_hospital_type": warehouse.run_monthly_payout_by_hospital_type,
    "provider_denial_rates": monitoring.run_provider_denial_rates,
    "late_file_arrivals": monitoring.run_late_file_arrivals,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="ingest, load, build the warehouse, report")
    d.add_argument("--landing", required=True)
    d.add_argument("--archive", required=True)
    d.add_argument("--tables", required=True, help="folder for the pipeline's tables and state")
    d.add_argument("--catalog", required=True, help="catalog folder with patients, providers, landing_files")
    r = sub.add_parser("report", help="run one report over a catalog folder")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--catalog", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        root = args.tables.rstrip("/")
        loc = daily.DailyLocations(
            ingest=ingest.IngestLocations(landing=args.landing, archive=args.archive,
                                          table=f"{root}/raw_claims", audit=f"{root}/ingest_audit",
                                          checkpoint=f"{root}/_state/ingest"),
            claims=f"{root}/claims", warehouse=f"{root}/warehouse")
        report = daily.daily_run(spark, loc, table(spark, args.catalog, "patients"),
                                 table(spark, args.catalog, "providers"),
                                 table(spark, args.catalog, "landing_files"))
        report.write.mode("overwrite").parquet(f"{root}/reports/payout_and_fees")
    else:
        REPORTS[args.name](spark, args.catalog).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
