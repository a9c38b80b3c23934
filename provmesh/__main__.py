"""Run one named job over a folder of tables and write its result as Parquet.

    python -m provmesh gold_view /data/tables /data/out/gold_view
    python -m provmesh --list

Or load a folder of delivered JSON Lines files through to the gold tables under a root folder:

    python -m provmesh landing_folder_to_gold /data/in --street-words /data/street_words.parquet --root /data/lake
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from provmesh import queries
from provmesh.plans.ingest import landing_folder_to_gold
from provmesh.session import build_session


def jobs() -> dict:
    """Public job functions of :mod:`provmesh.queries` taking (spark, data_dir)."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="provmesh", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as Parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--root", default=None, help="where jobs keep the tables that they update or replace")
    parser.add_argument("--street-words", help="table of street words and their abbreviations, as Parquet")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date(2025, 1, 15))
    parser.add_argument("--build-id", default="local-demo-001")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    load = args.job == landing_folder_to_gold.__name__
    if load and not (args.data_dir and args.street_words and args.root):
        parser.error("give the folder of files, --street-words and --root")
    if not load and (args.job not in available or not args.data_dir or not args.output):
        parser.error("give a job name (see --list), a data folder and an output path")
    running = SparkSession.getActiveSession()
    spark = running or build_session(master=args.master, app_name=f"provmesh-{args.job}")
    if load:
        landing_folder_to_gold(spark, args.data_dir, spark.read.parquet(args.street_words), args.root, args.run_date, args.build_id)
    else:
        if args.root:
            spark.conf.set("provmesh.output.root", args.root)
        available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    if not running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
