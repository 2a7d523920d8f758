"""Command line: run one job over a folder of tables and store its result.

    python -m seaward <job> <tables_dir> <output_dir> [--master local[*]] [--param key=value ...]

``job`` is a function name from ``seaward.plans`` (for example ``route_rollup``,
``triage_alerts`` or ``streaming_route_rollup``); parameters are passed as keyword
arguments, with integers and true/false converted.  The result is written as Parquet to
``output_dir``, replacing what was there.  Without ``--master`` the session takes its
master from ``spark-submit`` or the cluster defaults.
"""

from __future__ import annotations

import argparse
import importlib

from seaward.session import build_session

MODULES = ["reports", "alerts", "triage", "runs", "dashboard", "updates", "loading", "streams"]


def find_job(name: str):
    for module in MODULES:
        found = getattr(importlib.import_module(f"seaward.plans.{module}"), name, None)
        if callable(found) and not name.startswith("_"):
            return found
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m seaward", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = find_job(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
