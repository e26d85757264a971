"""Run one job: ``python -m chatlake JOB DATA_DIR [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chatlake import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and list(inspect.signature(f).parameters)[:2]
                  == ["spark", "data_dir"])


def main() -> None:
    parser = argparse.ArgumentParser(prog="chatlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    spark = (SparkSession.builder.appName(f"chatlake-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    getattr(jobs, args.job)(spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
