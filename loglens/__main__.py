"""Run one job from the command line and write its result as Parquet.

    python -m loglens plans.logs.parse_access_log /data/tables /data/out/parsed
    python -m loglens streaming.jobs.windowed_traffic_counts /data/tables /data/out/windows

The job is named by its module path under ``loglens`` and its function name;
it receives the session and the table folder. Spark settings come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib

from loglens.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit(f"jobs live under loglens.plans or loglens.streaming, got {name!r}")
    return getattr(importlib.import_module(f"loglens.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under loglens, e.g. plans.logs.parse_access_log")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output folder")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session()
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
