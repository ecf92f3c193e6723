"""Command line: ``python -m grantscope <tables_dir> [--out ROOT]`` publishes a new current release."""

from __future__ import annotations

import argparse

from grantscope.plans.release import CurrentRelease
from grantscope.session import get_session
from grantscope.sources.published import published_tables
from grantscope.sources.store import shared_root
from grantscope.sources.tables import RawTables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Rebuild the grant ledger and all its outputs, and make them current.")
    p.add_argument("tables_dir", help="folder holding the raw tables")
    p.add_argument("--published", action="store_true", help="the folder holds the published text files, not Parquet")
    p.add_argument("--out", help="output root (default: the session's spark.checkpoint.dir)")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = p.parse_args(argv)
    spark = get_session(args.master)
    raw = published_tables(spark, args.tables_dir) if args.published else RawTables.load(spark, args.tables_dir)
    release = CurrentRelease(spark, f"{(args.out or shared_root(spark)).rstrip('/')}/current")
    release.publish(raw).orderBy("metric").show(100, truncate=False)
    print(f"Current release: {release.place}")
    for folder in release.superseded():
        print(f"Superseded, can be removed: {folder}")


if __name__ == "__main__":
    main()
