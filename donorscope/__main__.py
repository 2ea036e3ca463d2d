"""Run one job from the command line.

    python -m donorscope JOB DATA_DIR [--master local[8]] [--show 20] [--output PATH]

JOB is the name of an entry point in ``donorscope.jobs`` (for example
``refresh_report_tables``, ``eligibility_by_age_group`` or ``stream_ingest_forms``);
DATA_DIR holds the input tables. The result is shown, or written as Parquet to a new
folder with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from donorscope.session import build_session

JOB_MODULES = ["forms", "reports", "models", "segments", "loads", "streams"]


def find_job(name: str):
    """The entry point called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"donorscope.jobs.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[str]:
    """Names of all entry points, sorted."""
    names = []
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"donorscope.jobs.{module_name}")
        names += [n for n, f in vars(module).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == module.__name__
                  and list(f.__code__.co_varnames[:2]) == ["spark", "data_dir"]
                  and f.__annotations__.get("return") == "DataFrame"]
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    args_list = list(argv) if argv is not None else None
    if args_list == ["--list"] or (args_list is None and sys.argv[1:] == ["--list"]):
        print("\n".join(job_names()))
        return
    parser = argparse.ArgumentParser(prog="donorscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, args.partitions)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
