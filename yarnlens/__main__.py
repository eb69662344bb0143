"""Command line for the daily jobs, for ``spark-submit`` or ``python -m yarnlens``.

    python -m yarnlens extract --logs s3a://b/logs --out s3a://b/blockevents --date 2024-03-07
    python -m yarnlens memory-report --extracted s3a://b/blockevents --out s3a://b/memory \\
        --date 2024-03-07 --family dxg --endpoints 45
    python -m yarnlens runtime-report --app-stats s3a://b/stats.json --extraction s3a://b/extraction.csv \\
        --market s3a://b/market.csv --stations s3a://b/stations.csv --out s3a://b/runtimes --date 2024-03-07
    python -m yarnlens report --tables s3a://b/tables --name memory_ranking --out s3a://b/ranking

The memory report reads what ``extract`` stored (``--extracted``), an event table
(``--events``) or pipe-delimited records (``--records``, one date).  The run-time
report reads raw files or, with ``--tables``, landed record tables.  Both write to
``<out>/<date>`` (``<out>/all`` without a date) and never replace a report.

``report`` runs any named report of :mod:`yarnlens.plans.catalog` over a
folder of landed record tables and writes it as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from yarnlens.functions import patterns


#: Raw inputs of the run-time report: YARN's JSON report and the CSV files of the three stages.
RUNTIME_FILES = ("app-stats", "extraction", "market", "stations")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yarnlens")
    sub = parser.add_subparsers(dest="command", required=True)

    extract = sub.add_parser("extract", help="extract one load date's block events from log folders")
    extract.add_argument("--logs", required=True, help="folder holding <date>/<family>/ log folders")
    extract.add_argument("--out", required=True)
    extract.add_argument("--date", required=True)
    extract.add_argument("--families", nargs="+", default=list(patterns.DEFAULT_FAMILIES))
    extract.add_argument("--run-date", default=None)

    memory = sub.add_parser("memory-report", help="memory report over stored events")
    source = memory.add_mutually_exclusive_group(required=True)
    source.add_argument("--extracted", help="the --out of the extract command")
    source.add_argument("--events", help="a partitioned event table")
    source.add_argument("--records", help="folder holding <date>/<family>/storage2/ record files")
    memory.add_argument("--out", required=True)
    memory.add_argument("--date", default=None)
    memory.add_argument("--family", default="dxg")
    memory.add_argument("--endpoints", type=int, default=45)
    memory.add_argument("--legacy-units", action="store_true")

    runtime = sub.add_parser("runtime-report", help="run-time report for one date")
    runtime.add_argument("--tables", help="folder of landed record tables, instead of the four files")
    for name in RUNTIME_FILES:
        runtime.add_argument(f"--{name}")
    runtime.add_argument("--out", required=True)
    runtime.add_argument("--date", default=None)

    report = sub.add_parser("report", help="any named report over landed tables")
    report.add_argument("--tables", required=True)
    report.add_argument("--name", required=True)
    report.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "memory-report" and args.records and not args.date:
        parser.error("--records needs --date")
    if args.command == "runtime-report":
        files = [getattr(args, name.replace("-", "_")) for name in RUNTIME_FILES]
        if not (all(files) and not args.tables or args.tables and not any(files)):
            parser.error("name either --tables or all of --" + ", --".join(RUNTIME_FILES))
    from yarnlens.plans import catalog, jobs
    from yarnlens.session import build_session
    from yarnlens.sources import timings
    from yarnlens.sources.app_stats import read_app_stats
    from yarnlens.sources.block_events import read_stored_block_events
    from yarnlens.sources.text import read_json_records, read_line_records, read_table

    spark = build_session(f"yarnlens-{args.command}")
    if args.command == "extract":
        events = jobs.daily_log_extract_from_folders(spark, args.logs, args.out, args.date,
                                                     args.families, args.run_date)
        print(f"{events.count()} events for {args.date}")
    elif args.command == "memory-report":
        if args.extracted:
            events = jobs.extracted_events(spark, args.extracted)
        elif args.events:
            events = read_stored_block_events(spark, args.events)
        else:
            events = jobs.event_records_of_date(spark, args.records, args.date, args.family)
        out = f"{args.out}/{args.date or 'all'}"
        peaks = jobs.memory_report(events, out, args.date, args.family, args.endpoints, args.legacy_units)
        peaks.write.mode("errorifexists").parquet(f"{out}/peak_endpoints")
    elif args.command == "runtime-report":
        if args.tables:
            stats, *stages = (read_table(spark, args.tables, name)
                              for name in ("app_stats", "extraction_times", "market_times", "station_times"))
        else:
            stats, *stages = read_json_records(spark, files[0]), *(read_line_records(spark, f) for f in files[1:])
        extraction, market, stations = stages
        out = f"{args.out}/{args.date or 'all'}"
        summary = jobs.runtime_report_job(
            read_app_stats(stats), timings.read_extraction_times(extraction), timings.read_market_times(market),
            timings.read_station_times(stations), out, args.date)
        summary.write.mode("errorifexists").parquet(f"{out}/app_summary")
    else:
        getattr(catalog, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
