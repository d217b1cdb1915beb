"""Command line: the three report requests, dump loading and setup extraction.

    python -m ringback report count 1800 --tables /data/tables
    python -m ringback report changedir 1800 --tables /data/tables --out /data/out/changedir
    python -m ringback report all 1800 --tables /data/tables --out /data/out/all
    python -m ringback load --dumps /data/dumps/incoming --store /data/store [--force NAME ...] [--repair]
    python -m ringback extract --tables /data/tables --out /data/dumps/incoming

``--tables`` is a folder holding the tables as ``<name>.parquet``.  The call
table for reports is ``call_records`` there, or the call store given with
``--store``.
"""

from __future__ import annotations

import argparse
import sys

from ringback.operators import changedir
from ringback.plans import exports, files, load, messages
from ringback.session import build_session
from ringback.sources import dumps, tables


def _report(args, spark) -> int:
    n = changedir.threshold_seconds(args.seconds)
    if args.store:
        calls = load.read_call_table(spark, load.CallStore(args.store))
    else:
        calls = tables.call_records(spark, args.tables)
    if args.request == "count":
        print(changedir.changedir_count(calls, n).first()["flagged"])
        return 0
    if not args.out:
        print("--out is needed for this request", file=sys.stderr)
        return 2
    report = changedir.changedir_flagged(calls, n) if args.request == "changedir" else changedir.all_except_changedir(calls, n)
    exports.export_report_csv(report, args.out, sort=args.sorted)
    print(f"written to {args.out}")
    return 0


def _load(args, spark) -> int:
    lines = dumps.scan_text_lines(spark, args.dumps, suffix=args.suffix)
    store = load.CallStore(args.store)
    if args.force:
        res = load.force_reload(spark, lines, store, args.force, repair=args.repair)
        for name in res.missing_files:
            print(f"not found: {name}", file=sys.stderr)
    else:
        res = load.load_dump_files(spark, lines, store, repair=args.repair)
    res.counters(spark).show(truncate=False)
    res.rejected_files(spark).show(truncate=False)
    return 0


def _extract(args, spark) -> int:
    out = messages.extract_call_setup_dumps(spark, args.tables)
    files.write_named_text_files(out, args.out, "source_file", ["line_number"], "value")
    print(f"written to {args.out}")
    return 0


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ringback", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="count, export flagged calls, or export all other calls")
    r.add_argument("request", choices=["count", "changedir", "all"])
    r.add_argument("seconds", help="threshold N in whole seconds")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables")
    src.add_argument("--store")
    r.add_argument("--out")
    r.add_argument("--sorted", action="store_true", help="write lines ordered by time and caller")

    ld = sub.add_parser("load", help="load new dump files into a call store")
    ld.add_argument("--dumps", required=True, help="folder of dump files")
    ld.add_argument("--store", required=True)
    ld.add_argument("--suffix", default=dumps.DEFAULT_SUFFIX)
    ld.add_argument("--force", nargs="*", help="reload these files even if already loaded")
    ld.add_argument("--repair", action="store_true", help="repair lines with seven or eight fields")

    ex = sub.add_parser("extract", help="write call-setup dump files from decoded messages")
    ex.add_argument("--tables", required=True)
    ex.add_argument("--out", required=True)

    args = p.parse_args(argv)
    try:
        if args.command == "report":
            changedir.threshold_seconds(args.seconds)
    except ValueError as e:
        print(str(e), file=sys.stderr)
        return 2
    spark = build_session()
    return {"report": _report, "load": _load, "extract": _extract}[args.command](args, spark)


if __name__ == "__main__":
    sys.exit(main())
