"""Command-line entry points for the operational jobs.

    python -m basketlens land-stream SOURCE_DIR OUTPUT_DIR CHECKPOINT_DIR [--trigger SECONDS]
    python -m basketlens load-days LANDED_ROOT DATABASE TABLE TABLE_LOCATION QUARANTINE_DIR
    python -m basketlens reload-day LANDED_ROOT DATABASE.TABLE YYYY-MM-DD
    python -m basketlens attach-days LANDED_ROOT DATABASE TABLE TABLE_LOCATION
    python -m basketlens compact-days LANDED_ROOT [--target-mb MB]

``land-stream`` runs until stopped when ``--trigger`` is given, else it
processes what is there and stops. The other commands print the resulting
row count.
"""

from __future__ import annotations

import argparse

from .session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land-stream", help="land raw event lines by event day")
    land.add_argument("source_dir")
    land.add_argument("output_dir")
    land.add_argument("checkpoint_dir")
    land.add_argument("--trigger", type=int, default=None, help="seconds between batches")
    land.add_argument("--files-per-batch", type=int, default=10)
    load = sub.add_parser("load-days", help="load landed days into the warehouse table")
    for name in ("landed_root", "database", "table", "table_location", "quarantine_dir"):
        load.add_argument(name)
    reload = sub.add_parser("reload-day", help="replace one day partition")
    for name in ("landed_root", "table", "day"):
        reload.add_argument(name)
    attach = sub.add_parser("attach-days", help="attach landed day directories in place")
    for name in ("landed_root", "database", "table", "table_location"):
        attach.add_argument(name)
    refresh = sub.add_parser("refresh-summary", help="load new landed files and renew their days' summary")
    for name in ("landed_root", "store"):
        refresh.add_argument(name)
    compact = sub.add_parser("compact-days", help="rewrite small landed files into large ones")
    compact.add_argument("landed_root")
    compact.add_argument("--target-mb", type=int, default=128)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"basketlens-{args.command}")
    from .plans import daily_summary, warehouse
    from .streaming import ingest
    if args.command == "land-stream":
        lines = ingest.read_event_files(spark, args.source_dir, args.files_per_batch)
        trigger = {"processingTime": f"{args.trigger} seconds"} if args.trigger else None
        ingest.await_all(ingest.land_lines_by_day(lines, args.output_dir, args.checkpoint_dir,
                                                  trigger=trigger))
        return
    if args.command == "load-days":
        table = warehouse.create_warehouse_table(spark, args.database, args.table,
                                                 args.table_location)
        result = warehouse.load_day_partitions(spark, args.landed_root, table,
                                               args.quarantine_dir)
    elif args.command == "reload-day":
        result = warehouse.reload_day_partition(spark, args.landed_root, args.table, args.day)
    elif args.command == "refresh-summary":
        result = daily_summary.refresh_daily_summary(spark, args.landed_root, args.store)
    elif args.command == "attach-days":
        result = warehouse.attach_day_partitions(spark, args.landed_root, args.database,
                                                 args.table, args.table_location)
    else:
        result = warehouse.compact_day_partitions(spark, args.landed_root,
                                                  args.target_mb * 1024 * 1024)
    print(result.count())


if __name__ == "__main__":
    main()
