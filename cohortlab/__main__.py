"""Run one job from the command line and write its result as Parquet.

    python -m cohortlab JOB BASE_DIR OUT_PATH [--master local[8]]

JOB is the name of a job function in ``cohortlab.plans`` or ``cohortlab.streaming``
(for example ``build_longevity_cohort`` or ``dashboard_kpis``); BASE_DIR holds the
landed tables.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["cohortlab.plans.survey", "cohortlab.plans.profiles", "cohortlab.plans.splits",
           "cohortlab.plans.features", "cohortlab.plans.history", "cohortlab.plans.requests",
           "cohortlab.plans.mortality", "cohortlab.plans.reports", "cohortlab.plans.models",
           "cohortlab.plans.unsupervised", "cohortlab.plans.serving", "cohortlab.streaming.scoring_stream",
           "cohortlab.streaming.dashboard_stream"]


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="cohortlab", description="Run one cohortlab job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("out_path")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    from cohortlab.session import build_session

    spark = build_session(args.master)
    find_job(args.job)(spark, args.base_dir).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
