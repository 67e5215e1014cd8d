"""Command line: ``python -m topictally GOAL TABLES_DIR OUT_DIR [--catch-up]``.

Starts the pipeline named GOAL (case-insensitive) and runs it until stopped,
or with ``--catch-up`` until everything present has been consumed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topictally.plans.goals import GOALS, start


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="topictally", description=__doc__)
    ap.add_argument("goal", help=f"one of {', '.join(GOALS)} (any case)")
    ap.add_argument("tables_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--catch-up", action="store_true", help="stop once the input present now is consumed")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"topictally-{a.goal.lower()}").getOrCreate()
    trigger = {"availableNow": True} if a.catch_up else None
    q = start(spark, a.goal, a.tables_dir, a.out_dir, trigger)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
