"""Run one job over a folder of base tables and write its result as Parquet.

    python -m panelcast <job> <tables_dir> <out_dir> [--denylist REGEX] [--run-date DATE]
    python -m panelcast --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def _job_names() -> list[str]:
    from . import jobs
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n != "models"
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("out_dir", nargs="?")
    p.add_argument("--denylist", help="regular expression of display-unsafe names")
    p.add_argument("--run-date", type=dt.date.fromisoformat, help="Sunday of the week to load (YYYY-MM-DD)")
    p.add_argument("--list", action="store_true", help="list the jobs")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(_job_names()))
        return 0
    if not (a.job and a.tables_dir and a.out_dir) or a.job not in _job_names():
        p.print_usage()
        return 2
    from pyspark.sql import SparkSession

    from . import jobs
    from .sources.tables import remove_stages
    spark = SparkSession.builder.appName(f"panelcast-{a.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    fn = getattr(jobs, a.job)
    kwargs = {"pattern": a.denylist} if a.denylist and "pattern" in inspect.signature(fn).parameters else {}
    if a.run_date and "run_date" in inspect.signature(fn).parameters:
        kwargs["run_date"] = a.run_date
    fn(spark, a.tables_dir, **kwargs).write.mode("errorifexists").parquet(a.out_dir)
    remove_stages(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
