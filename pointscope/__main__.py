"""Run one job over a folder of tables and write its result as parquet.

    python -m pointscope outlier_report_points /data/feed /data/out/report

On a cluster, ship the package and submit this file::

    spark-submit --py-files pointscope.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        pointscope/__main__.py outlier_report_points /data/feed /data/out/report

The output path must not exist yet. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pointscope.plans import (
    clustering_jobs,
    csv_jobs,
    exploration_jobs,
    feed_jobs,
    linkage_jobs,
    outlier_jobs,
    profile_jobs,
    scaling_jobs,
    sketch_jobs,
    vector_jobs,
)
from pointscope.streaming import jobs as stream_jobs

JOB_MODULES = [
    scaling_jobs,
    outlier_jobs,
    profile_jobs,
    feed_jobs,
    linkage_jobs,
    clustering_jobs,
    csv_jobs,
    vector_jobs,
    sketch_jobs,
    exploration_jobs,
    stream_jobs,
]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` function defined in a jobs module, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pointscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.data_dir or not args.output:
        parser.error("give a job name from --list, a data folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pointscope-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
