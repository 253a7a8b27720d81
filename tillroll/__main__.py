"""Run one analysis job from the command line.

    python -m tillroll loyalty.run_total_spend /data/diner
    python -m tillroll delivery.run_ingredient_usage /data/pizza --output /reports/usage

The job is named as ``<plan module>.<function>`` inside ``tillroll.plans``
(``loyalty``, ``delivery``, ``sales``, ``arrays``) or ``streaming.<function>``
for the stream jobs.  Without ``--output`` the first rows are shown; with it
the full result is written as Parquet to that path.
"""

from __future__ import annotations

import argparse
import importlib

from tillroll.session import build_session


def _resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "tillroll.streaming.jobs" if module == "streaming" else f"tillroll.plans.{module}"
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="for example loyalty.run_total_spend")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = _resolve(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
