"""Run one query from the command line.

    python -m ticketlens QUERY TABLES_DIR [--show N] [--write PATH] [--format parquet|json|csv]
    python -m ticketlens --list
    python -m ticketlens --csv EXPORT_FOLDER --out REPORT_PATH [--flavour chunked|memory]
                         [--staging auto|forced|off] [--format parquet|json|csv]
                         [--column application=Component ...]

``TABLES_DIR`` holds ``tickets.parquet``, ``ticket_updates.parquet`` and
``export_files.parquet``. Jobs that keep tables (staging, merges, streams,
reports) write below ``spark.checkpoint.dir``; pass ``--checkpoint-dir`` when
the session does not name one.
"""

from __future__ import annotations

import argparse
import inspect

from ticketlens import jobs
from ticketlens.plans import report
from ticketlens.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ticketlens")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result to this path instead of printing")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--csv", help="folder of CSV exports to report on")
    parser.add_argument("--out", help="where the report tables go (with --csv)")
    parser.add_argument("--flavour", default="chunked", choices=["chunked", "memory"])
    parser.add_argument("--staging", default="auto", choices=["auto", "forced", "off"])
    parser.add_argument("--column", action="append", default=[], metavar="COLUMN=HEADER",
                        help="header of a ticket column where it is not the usual one (with --csv)")
    args = parser.parse_args(argv)
    if args.csv:
        extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
        spark = build_session(args.master, extra=extra)
        index = report.report_from_exports(spark, args.csv, args.out, args.flavour, args.staging,
                                           args.format, columns=dict(c.split("=", 1) for c in args.column))
        index.show(100, truncate=False)
        return
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, extra=extra)
    df = queries[args.query](spark, args.tables_dir)
    if args.write:
        df.write.mode("overwrite").format(args.format).save(args.write)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
