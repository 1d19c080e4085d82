"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files trendkit.zip trendkit/__main__.py count_mentions_by_source \\
        hdfs:///warehouse/trends hdfs:///reports/mentions_by_source
    python -m trendkit --list

Jobs are the ``(spark, data_dir)`` functions of the ``trendkit.plans`` modules.
"""

from __future__ import annotations

import argparse
import sys

from trendkit.plans import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("out", nargs="?", help="output folder (Parquet, must not exist)")
    parser.add_argument("--files", help="folder for files that the job writes besides its result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = all_jobs()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out) or args.job not in table:
        parser.error("give a job from --list, a data folder and an output folder")
    from trendkit.session import build_session

    spark = build_session(f"trendkit-{args.job}")
    files = {"out": args.files} if args.files else {}
    table[args.job](spark, args.data_dir, **files).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
