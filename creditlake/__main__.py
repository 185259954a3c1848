"""Run one job from the command line.

    python -m creditlake <job> <tables-folder> [--show N] [--save PATH]
    python -m creditlake results_from_csv <csv-path> --out PATH
    spark-submit --py-files creditlake.zip creditlake/__main__.py <job> <tables-folder>

``<tables-folder>`` holds ``loan_records.parquet``, ``loan_scores.parquet`` and
``intake_lines.parquet``. Jobs that store layers or exports write under the
folder named by the session setting ``creditlake.output.dir`` (default: the
warehouse folder). ``--save`` also writes the job's result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from creditlake.plans import layer_jobs, model_jobs, portfolio_jobs, record_jobs, score_jobs

JOBS = {
    name: getattr(module, name)
    for module in (record_jobs, layer_jobs, model_jobs, portfolio_jobs, score_jobs)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(getattr(module, name), "__code__", None) is not None
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "root")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*JOBS, "results_from_csv"]))
    parser.add_argument("tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--save", help="also write the result as Parquet here")
    parser.add_argument("--out", help="where results_from_csv stores layers and published tables")
    args = parser.parse_args(argv)
    if args.job == "results_from_csv" and not args.out:
        parser.error("results_from_csv needs --out")

    spark = SparkSession.builder.appName(f"creditlake-{args.job}").getOrCreate()
    if args.job == "results_from_csv":
        result = model_jobs.results_from_csv(spark, args.tables, args.out)
    else:
        result = JOBS[args.job](spark, args.tables)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
