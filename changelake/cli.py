"""Command line for the scheduled jobs, for ``spark-submit changelake/cli.py <job> ...``.

Jobs:

- ``rank-hour``: publish the top-ten wikis of the hour before ``--execution-ts``
  into the ranking table (the hourly scheduled job).
- ``rank-range``: rank every lake hour in ``[--from, --to)`` and replace
  those hours' partitions (catch-up after missed runs).
- ``backfill``: publish the rankings of lake hours the table lacks.
- ``rerank-late``: replace the rankings of hours that received topic messages
  after their run.
- ``land``: run the landing stream from the topic into the lake.
- ``ingest``: run the ingest stream from a folder of captured feed files.
- ``compact``: rewrite a lake into a new root with fewer files per hour.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from changelake import session as S
from changelake.jobs import lake as lake_jobs
from changelake.jobs import ranking as ranking_jobs
from changelake.jobs import topic as topic_jobs
from changelake.sources.feed import stream_captures
from changelake.sources.lake import read_lake
from changelake.sources.topic import read_topic, stream_topic
from changelake.streaming.ingest import start_ingest
from changelake.streaming.landing import LANDING_INTERVAL, start_landing


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="changelake")
    sub = p.add_subparsers(dest="job", required=True)

    def ranking_args(q):
        q.add_argument("--lake", required=True, help="lake root")
        q.add_argument("--database", default="default")
        q.add_argument("--table", default=ranking_jobs.RANKING_TABLE)
        q.add_argument("--location", help="location of the ranking table, if it must be declared")

    q = sub.add_parser("rank-hour")
    ranking_args(q)
    q.add_argument("--execution-ts", required=True, help="ISO 8601 run argument")
    q.add_argument("--mode", choices=["partition", "replace"], default="partition")
    q = sub.add_parser("rank-range")
    ranking_args(q)
    q.add_argument("--from", dest="start", help="first hour, yyyyMMddHH")
    q.add_argument("--to", dest="end", help="hour after the last, yyyyMMddHH")
    q = sub.add_parser("backfill")
    ranking_args(q)

    q = sub.add_parser("rerank-late")
    q.add_argument("--servers", help="Kafka servers; without them --records is the topic folder")
    q.add_argument("--records")
    q.add_argument("--topic", default="wiki")
    q.add_argument("--database", default="default")
    q.add_argument("--table", default=ranking_jobs.RANKING_TABLE)
    q.add_argument("--location", help="location of the ranking table, if it must be declared")

    q = sub.add_parser("land")
    q.add_argument("--servers", required=True)
    q.add_argument("--topic", default="wiki")
    q.add_argument("--lake", required=True)
    q.add_argument("--checkpoint", required=True)
    q.add_argument("--interval", default=LANDING_INTERVAL)
    q.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    q.add_argument("--max-offsets", type=int)

    q = sub.add_parser("ingest")
    q.add_argument("--captures", required=True, help="folder of captured feed files (text)")
    q.add_argument("--servers", help="Kafka servers; without them --records is the topic folder")
    q.add_argument("--records")
    q.add_argument("--topic", default="wiki")
    q.add_argument("--quarantine", required=True)
    q.add_argument("--checkpoint", required=True)
    q.add_argument("--line-sep", default="\n\n")

    q = sub.add_parser("compact")
    q.add_argument("--lake", required=True)
    q.add_argument("--new-root", required=True)
    q.add_argument("--rows-per-file", type=int)
    q.add_argument("--table", help="catalog table to re-point to the new root")
    return p


def _table(args) -> str:
    return f"{args.database}.{args.table}"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or S.build_session(f"changelake-{args.job}")
    S.use_utc(spark)
    if args.job == "rank-hour":
        ranking_jobs.publish_hourly_ranking(spark, read_lake(spark, args.lake), args.execution_ts,
                                            database=args.database, table=args.table,
                                            location=args.location, mode=args.mode)
    elif args.job in ("rank-range", "backfill"):
        name = ranking_jobs.ranking_table_in(spark, args.database, args.table, args.location)
        lake = read_lake(spark, args.lake)
        if args.job == "rank-range":
            ranking_jobs.publish_hour_range(spark, lake, name, args.start, args.end)
        else:
            ranking_jobs.backfill_missing_hours(spark, lake, name)
    elif args.job == "rerank-late":
        name = ranking_jobs.ranking_table_in(spark, args.database, args.table, args.location)
        records = read_topic(spark, args.topic, servers=args.servers, records_path=args.records)
        topic_jobs.republish_late_hours(spark, records, name)
    elif args.job == "land":
        records = stream_topic(spark, args.topic, servers=args.servers, max_per_trigger=args.max_offsets)
        start_landing(records, args.lake, args.checkpoint, available_now=args.available_now,
                      interval=args.interval).awaitTermination()
    elif args.job == "ingest":
        frames = stream_captures(spark, args.captures, args.line_sep)
        start_ingest(frames, args.topic, args.checkpoint, args.quarantine, servers=args.servers,
                     records_dir=args.records, available_now=True).awaitTermination()
    elif args.job == "compact":
        lake_jobs.compact_lake(spark, read_lake(spark, args.lake), args.new_root,
                               rows_per_file=args.rows_per_file, table=args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())

