"""Command line: run one job over a data folder, or a full refresh.

    python -m civicflow jobs
    python -m civicflow run agency_performance /data/folder --show 20
    python -m civicflow run channel_trends /data/folder --out /data/out/channel_trends
    python -m civicflow refresh /data/folder /warehouse/civicflow --schema civicflow
    python -m civicflow update /data/folder /warehouse/civicflow --as-of "2026-08-03 08:00:00"

``run`` writes the job's rows as Parquet with ``--out`` (a new folder) or
prints the first rows with ``--show``.  ``refresh`` runs the clean-table
refresh and the summaries into the tables of ``--schema`` under the given
root, and prints the row count of every table it wrote.  ``update`` is the
scheduled run: it extracts the source requests created since the last update of
that root, appends them to its raw table and refreshes everything.  Both
measure open ages at ``--as-of``, by default the current time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from dataclasses import replace

from civicflow.config import RunConfig
from civicflow.plans import jobs, refresh
from civicflow.plans.tables import TableStore
from civicflow.plans.workspace import Workspace
from civicflow.session import build_session
from civicflow.sources.raw import read_table


def job_names() -> list[str]:
    """Names of the jobs in :mod:`civicflow.plans.jobs`."""
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="civicflow")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    run = commands.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the rows as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for name, text in (("refresh", "refresh the clean table and the summaries"),
                       ("update", "extract new requests, then refresh everything")):
        command = commands.add_parser(name, help=text)
        command.add_argument("data_dir")
        command.add_argument("root", help="folder holding the published tables")
        command.add_argument("--schema", default="civicflow")
        command.add_argument("--as-of", default=now, help="time of the run, as 'yyyy-MM-dd HH:mm:ss' in UTC")
    commands.choices["refresh"].add_argument(
        "--incremental", action="store_true", help="merge only newly ingested raw rows into the clean table")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in job_names():
            print(f"{name:30s} {(getattr(jobs, name).__doc__ or '').strip()}")
        return
    spark = build_session("civicflow", master=args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    fetches = read_table(spark, args.data_dir, jobs.FETCHES)
    if args.command == "update":
        workspace = Workspace(spark, args.root, args.schema)
        report = refresh.scheduled_run(spark, read_table(spark, args.data_dir, jobs.FEED), workspace, fetches, args.as_of)
        print(f"{report.ingest.records} new records in {report.ingest.pages} pages, cursor now {report.ingest.new_cursor}")
    else:
        store = TableStore(spark, args.root, schema=args.schema)
        report = refresh.refresh_all(spark, read_table(spark, args.data_dir, jobs.RAW), fetches, store,
                                     replace(RunConfig().at(args.as_of), incremental_clean=args.incremental))
    for name, rows in report.tables.items():
        print(f"{name:28s} {rows}")


if __name__ == "__main__":
    main()
