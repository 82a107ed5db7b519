"""Command line: run the catalog job, or any named job, and store its result.

    python -m shelfspark catalog --base-dir /data/catalog --out /shared/catalog-run
    python -m shelfspark json --lines /landing/2026-04-12.json --out /shared/json-run
    python -m shelfspark job status_cube --base-dir /data/catalog --out /shared/reports/status_cube

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever ``spark-submit`` or the environment provide.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfspark.plans import catalog, discovery, history, refresh, reports, star, state
from shelfspark.sources import landing, tables

_JOB_MODULES = (catalog, star, refresh, state, history, reports, discovery)


def find_job(name: str):
    """The job function called ``name`` in the plans modules."""
    for module in _JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfspark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("catalog", help="raw listings to the star schema, with profile, audit and CSV export")
    run.add_argument("--base-dir", required=True)
    run.add_argument("--out", required=True)
    drop = sub.add_parser("json", help="JSON lines to the star schema and its CSV tables, with the built-in brand dictionary")
    drop.add_argument("--lines", required=True, help="a file or folder with one JSON object a line")
    drop.add_argument("--out", required=True)
    one = sub.add_parser("job", help="run one named job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--base-dir", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfspark-{args.command}").getOrCreate()
    if args.command != "job":
        if args.command == "json":
            result = star.run_json_catalog(spark, landing.read_json_lines(spark, args.lines), args.out)
        else:
            result = star.run_catalog_job(spark, tables.listings(spark, args.base_dir),
                                          tables.brand_aliases(spark, args.base_dir), args.out)
        for name, path in result.csv_paths.items():
            print(f"{name}\t{path}")
    else:
        find_job(args.name)(spark, args.base_dir).write.parquet(args.out)
        print(args.out)


if __name__ == "__main__":
    main()
