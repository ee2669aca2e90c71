"""Run one job from the command line.

    python -m strata <job> <tables_dir> [--output PATH] [--show N]

With ``--output`` the result is written there as Parquet (the folder must not
exist); otherwise the first rows are printed. Under ``spark-submit`` the cluster
settings of the submission apply.
"""

from __future__ import annotations

import argparse

from strata.jobs import JOBS
from strata.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="job",
                        help="a job name from strata/jobs.py, such as yearly_summary or full_refresh")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(f"strata-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
