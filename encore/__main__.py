"""Command line: rebuild the star schema or run a named report.

    python -m encore rebuild --input s3a://bucket/raw --output s3a://bucket/star [--log-layout nested]
    python -m encore report plays_per_song_level --data /data/music --output /data/reports/plays

``rebuild`` reads the delivered JSON trees (``song_data/*/*/*/*.json`` and
``log_data``) and replaces the five star tables under the output root;
``report`` runs one named job over a folder of typed source tables and writes
its result as Parquet to a new output folder (an existing one is an error).
Session settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the cluster's defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from encore.plans import activity_jobs, catalog_jobs, delivery_jobs, fact_jobs, star_jobs, table_jobs
from encore.plans.pipelines import rebuild_from_json
from encore.sources.storage import write_table

_MODULES = [star_jobs, activity_jobs, catalog_jobs, fact_jobs, table_jobs, delivery_jobs]


def _job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no report named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run a rebuild or a report."""
    parser = argparse.ArgumentParser(prog="encore")
    sub = parser.add_subparsers(dest="command", required=True)
    rebuild = sub.add_parser("rebuild", help="JSON deliveries to the five star tables")
    rebuild.add_argument("--input", required=True)
    rebuild.add_argument("--output", required=True)
    rebuild.add_argument("--log-layout", choices=["flat", "nested", "any"], default="flat")
    report = sub.add_parser("report", help="run one named job and store its result")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    if args.command == "rebuild":
        rebuild_from_json(spark, args.input, args.output, args.log_layout).show(truncate=False)
    else:
        write_table(_job(args.name)(spark, args.data), args.output, mode="errorifexists")


if __name__ == "__main__":
    main()
