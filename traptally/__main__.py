"""Run one job from the command line and write its result.

    python -m traptally consensus.consensus_summary_report /data/export /data/out/summary
    python -m traptally engagement.user_session_profile /data/export /data/out/profile --format csv

The job is ``<module>.<function>`` inside ``traptally.plans`` or
``traptally.streaming`` (``streaming.jobs.stream_hourly_activity``), taking
``(spark, data_dir)``. Jobs that checkpoint or stream need
``spark.checkpoint.dir``; pass it with ``--conf`` when the cluster does not set it.
"""

from __future__ import annotations

import argparse
import importlib

from traptally.session import build_session
from traptally.sources import files


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "traptally" if module.startswith("streaming") else "traptally.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m traptally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function>, e.g. consensus.consensus_summary_report")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; unset on a cluster")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, f"traptally {args.job}", conf=conf)
    result = resolve(args.job)(spark, args.data_dir)
    if args.format == "csv":
        files.write_csv(result, args.out)
    else:
        result.write.parquet(args.out)


if __name__ == "__main__":
    main()
